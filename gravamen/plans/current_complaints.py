"""A current-state table with the latest version of every complaint."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.operators.dedup import last_per_key
from gravamen.operators.versions import classify_changes, latest_deliveries, latest_hits
from gravamen.storage.batch_log import BatchLog
from gravamen.storage.scratch import checkpoint
from gravamen.storage.table import Table

log = logging.getLogger(__name__)


class CurrentComplaints:
    """One row per complaint, with its version timestamp and the last action applied to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._loaded = Table(spark, f"{path}/loaded")

    def read(self) -> DataFrame:
        base_df = self._loaded.read()
        merge_log = self._merges()
        if not merge_log.exists():
            return base_df
        changes = merge_log.read().drop("batch")
        unchanged_df = base_df.join(
            changes.select("complaint_id"), "complaint_id", "left_anti"
        )
        return last_per_key(changes, ["complaint_id"], ["version_at"]).unionByName(
            unchanged_df
        )

    def load(self, raw: DataFrame) -> None:
        """Fully reload the table from the latest raw record for each complaint."""
        self._loaded.replace(
            latest_deliveries(raw).withColumn("last_action", F.lit("loaded"))
        )

    def merge(self, hits: DataFrame) -> dict[str, int]:
        """Upsert search hits atomically and return the inserted, updated and ignored counts.

        Only strictly newer versions are applied, so the merge is idempotent.
        """
        changes = checkpoint(classify_changes(self.read(), latest_hits(hits)))
        counts = {"inserted": 0, "updated": 0, "ignored": 0}
        counts.update(changes.groupBy("last_action").count().collect())
        if counts["inserted"] or counts["updated"]:
            merge_log = self._merges()
            merge_log.append(
                changes.filter("last_action != 'ignored'"), str(len(merge_log) + 1)
            )
        log.info("Merged search hits: %s", counts)
        return counts

    def _merges(self) -> BatchLog:
        """Return the log of changes merged since the last full load."""
        log_path = f"{self._loaded.path}_merges/{self._loaded.version().number}"
        return BatchLog(self._loaded.spark, log_path)
