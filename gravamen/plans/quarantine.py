"""Split raw complaints into valid staged rows and quarantined rows with rejection reasons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.functions.strings import blank_to_null
from gravamen.operators.joins import broadcast_if_small
from gravamen.operators.staging import stage_complaints
from gravamen.quality.deliveries import find_rejected_rows
from gravamen.storage.scratch import checkpoint
from gravamen.storage.table import Table


@dataclass(frozen=True)
class Quarantine:
    """A table of accepted, staged rows and a table of rejected rows in their raw form."""

    accepted: Table
    rejected: Table

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Quarantine:
        return cls(
            Table(spark, f"{folder}/accepted"), Table(spark, f"{folder}/quarantined")
        )

    def split(self, raw: DataFrame) -> None:
        """Overwrite both tables, routing each raw row to exactly one of them."""
        rejected = broadcast_if_small(checkpoint(find_rejected_rows(raw)))
        self.rejected.replace(raw.join(rejected, "raw_row_id"))
        self.accepted.replace(
            stage_complaints(raw.join(rejected, "raw_row_id", "left_anti"))
        )

    def destinations(self) -> DataFrame:
        """Return each raw row's destination and any rejection reasons."""
        accepted = self.accepted.read().selectExpr(
            "raw_row_id", "complaint_id", "'accepted' AS destination", "NULL AS reasons"
        )
        rejected = self.rejected.read().select(
            "raw_row_id", blank_to_null("complaint_id"), F.lit("quarantined"), "reasons"
        )
        return accepted.union(rejected)
