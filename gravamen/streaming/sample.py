"""Incrementally maintain the extract's sample from a stream of archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gravamen.operators.population import (
    RECORD_INDEX,
    RECORD_ORDER,
    filter_eligible_records,
)
from gravamen.operators.sampling import DEFAULT_SEED
from gravamen.periods import CompleteMonths
from gravamen.plans.running_sample import RunningSample
from gravamen.sources.archives import BulkExport
from gravamen.storage.batch_log import BatchLog
from gravamen.storage.table import Table
from gravamen.streaming.job import StreamingJob, set_aside


class SampleStream(StreamingJob):
    """Maintains a uniform sample across all archives so far. A restart reads only uncommitted ones."""

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.folder}/sample")

    @property
    def unusable(self) -> BatchLog:
        """The validation results of rejected archives, which yielded no records."""
        return BatchLog(self.spark, f"{self.folder}/unusable_archives")

    def start(
        self,
        archives: DataFrame,
        period: CompleteMonths,
        size: int,
        seed: int = DEFAULT_SEED,
    ) -> StreamingQuery:
        sample = RunningSample(self.table, RECORD_ORDER, size, seed)

        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            lazy_export = BulkExport.of(batch_df, ["complaint_id", "date_received"])
            with lazy_export.stored_briefly() as export:
                set_aside(
                    export.verdicts().filter("status != 'ok'"), self.unusable, batch_id
                )
                sample.add(
                    filter_eligible_records(export.records(), period).select(
                        *RECORD_INDEX
                    ),
                    batch_id,
                )

        return self._start_batches(archives, write_batch, self.table)

    def read(self) -> DataFrame:
        sample = self.table.read()
        return sample.select(
            "complaint_id", "sample_key", *RECORD_ORDER, "received_month"
        )
