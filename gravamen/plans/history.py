"""SCD Type 2 history of complaints, so that past reports can be reproduced."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravamen.functions.strings import content_hash
from gravamen.operators.dedup import last_per_key
from gravamen.operators.staging import CONTENT_COLUMNS
from gravamen.storage.batch_log import BatchLog

_VERSION_COLUMNS = ("version_no", "valid_from", "valid_to", "is_current")


class ComplaintHistory:
    """The stored versions of all complaints, and the source records they were derived from.

    A late-arriving load may fall between two identical records, making the later one a new version.
    All source records are therefore retained, which lets loads be applied in any order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.versions = BatchLog(spark, f"{folder}/versions")
        self._deliveries = BatchLog(spark, f"{folder}/deliveries")

    def read(self) -> DataFrame:
        """Return each complaint's versions from the latest batch that included it."""
        versions_df = self.versions.read().drop("batch")
        latest_revisions = versions_df.groupBy("complaint_id").agg(
            F.max("revision").alias("revision")
        )
        return versions_df.join(
            latest_revisions, latest_revisions.columns, "left_semi"
        ).drop("revision")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each complaint that was valid at ``timestamp``."""
        is_expired = F.coalesce(F.col("valid_to") <= timestamp, F.lit(False))
        return self.read().filter((F.col("valid_from") <= timestamp) & ~is_expired)

    def apply(self, staged: DataFrame, batch_name: str) -> None:
        """Append a named batch of staged rows, rewriting versions only for the affected complaints.

        Reapplying the same rows is idempotent, even under a different batch name.
        """
        self._deliveries.append(staged.filter("complaint_id IS NOT NULL"), batch_name)
        source_df = self._deliveries.read()
        revision = len(self.versions) + 1
        if revision > 1:
            affected_ids = (
                self._deliveries.read_batch(batch_name)
                .select("complaint_id")
                .distinct()
            )
            source_df = source_df.join(affected_ids, "complaint_id", "left_semi")
        recomputed_df = complaint_versions(source_df).withColumn(
            "revision", F.lit(revision)
        )
        self.versions.append(recomputed_df, batch_name)


def complaint_versions(staged: DataFrame) -> DataFrame:
    """Return the staged rows that change a complaint's content, each with its validity interval.

    Duplicates within a load are reduced before the shuffle, so a window holds one row per load.
    """
    window = Window.partitionBy("complaint_id").orderBy("ingested_at")
    deduplicated_df = last_per_key(
        staged, ["complaint_id", "ingested_at"], ["raw_row_id"]
    )
    changes = (
        deduplicated_df.withColumn("content", content_hash(staged, CONTENT_COLUMNS))
        .withColumn("before", F.lag("content").over(window))
        .filter("content IS DISTINCT FROM before")
    )
    valid_to = F.lead("ingested_at").over(window)
    version_exprs = (
        F.row_number().over(window),
        F.col("ingested_at"),
        valid_to,
        valid_to.isNull(),
    )
    return changes.withColumns(dict(zip(_VERSION_COLUMNS, version_exprs))).select(
        *CONTENT_COLUMNS, "raw_row_id", *_VERSION_COLUMNS
    )
