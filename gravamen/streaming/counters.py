"""Stateful streaming aggregations. Each micro-batch appends only the totals that it updated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gravamen.functions.sql import aliased_exprs
from gravamen.operators.narratives import (
    add_urgency_categories,
    filter_usable_narratives,
)
from gravamen.operators.staging import enrich_complaints, stage_complaints
from gravamen.reports.common import fill_unknown, normalize_labels
from gravamen.storage.batch_log import BatchLog
from gravamen.streaming.job import StreamingJob, get_latest_updates

LATE_AFTER_HOURS = 30 * 24
_MICROS_PER_HOUR = 3_600_000_000


class _CounterStream(StreamingJob):
    keys: tuple[str, ...]

    @property
    def updates(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/totals")

    def read(self) -> DataFrame:
        return get_latest_updates(self.updates, self.keys)

    def _count(self, rows: DataFrame, **aggregates: str) -> StreamingQuery:
        totals = rows.groupBy(*self.keys).agg(*aliased_exprs(**aggregates))
        return self._start_batches(
            totals, self.updates.append, self.updates, mode="update"
        )


class DailyVolumeStream(_CounterStream):
    """Counts complaints per received date and product. Late rows are counted, however old."""

    keys = ("received_date", "product")

    def start(self, raw: DataFrame) -> StreamingQuery:
        complaints = fill_unknown(
            normalize_labels(enrich_complaints(stage_complaints(raw))), "product"
        )
        ingest_lag_expr = "unix_micros(ingested_at) - unix_micros(received_at)"
        return self._count(
            complaints.filter("received_date IS NOT NULL"),
            complaint_count="count(*)",
            untimely_responses="sum(untimely_response_flag)",
            narratives="sum(narrative_flag)",
            late_rows=f"count_if({ingest_lag_expr} > {LATE_AFTER_HOURS * _MICROS_PER_HOUR})",
        )


class UrgentAlertStream(_CounterStream):
    """Emits one alert per complaint and urgency category. Duplicates update the existing alert.

    ``raised_at`` is the timestamp of the first matching micro-batch and is stable across replays.
    """

    keys = ("complaint_id", "category")

    def start(self, raw: DataFrame) -> StreamingQuery:
        complaints = stage_complaints(raw).filter("complaint_id IS NOT NULL")
        narratives = filter_usable_narratives(complaints, "complaint_narrative")
        matches = add_urgency_categories(narratives, "complaint_narrative").selectExpr(
            "complaint_id",
            "ingested_at",
            "explode_outer(categories) AS category",
            "current_timestamp() AS batch_time",
        )
        return self._count(
            matches.filter("category IS NOT NULL"),
            deliveries="count(*)",
            first_ingested_at="min(ingested_at)",
            raised_at="min(batch_time)",
        )
