"""Incremental monthly product summary that rewrites only months with new or late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.functions.sql import literal, aliased_exprs
from gravamen.reports.common import fill_unknown, normalize_labels
from gravamen.storage.batch_log import BatchLog
from gravamen.storage.table import Table

_GROUP_KEYS = ("received_month", "product")


class MonthlySummary:
    """Complaint counts per month and product, partitioned by month under ``folder``.

    Distinct company counts are not additive across loads, so each batch's per-company counts are
    stored alongside the summary. Affected months are recomputed from those counts without
    rereading earlier complaints.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.summary = Table(spark, f"{folder}/summary", partition_by="received_month")
        self._by_company = BatchLog(spark, f"{folder}/by_company")

    def apply(self, enriched: DataFrame, batch: str) -> list[date]:
        """Add a named batch of complaints and return the affected months.

        Idempotent per batch name, so reapplying the batch completes an interrupted refresh.
        """
        self._by_company.append(_company_counts(enriched, batch), batch)
        company_counts = self._by_company.read()
        is_current_batch = f"added_by = {literal(batch)}"
        batch_months = (
            self._by_company.read_batch(batch).select("received_month").distinct()
        )
        months = sorted(month for (month,) in batch_months.collect())
        if not self.summary.has_batch(batch):
            grouped = company_counts.filter(
                F.col("received_month").isin(months)
            ).groupBy(*_GROUP_KEYS)
            summary = grouped.agg(
                *aliased_exprs(
                    complaint_count="sum(complaints)",
                    untimely_responses="sum(untimely)",
                    distinct_companies="count(DISTINCT company)",
                    batch_rows=f"sum(IF({is_current_batch}, complaints, 0))",
                    written_by=literal(batch),
                )
            )
            self.summary.replace_partitions(summary, batch)
        return months

    def read(self) -> DataFrame:
        """Return the summary with the latest batch's row counts and a flag for months it rewrote."""
        is_rewritten = f"written_by = {literal(self.summary.version().batch or '')}"
        return self.summary.read().selectExpr(
            *_GROUP_KEYS,
            "complaint_count",
            "untimely_responses",
            "distinct_companies",
            f"IF({is_rewritten}, batch_rows, 0) AS new_rows",
            f"{is_rewritten} AS month_rewritten",
        )


def _company_counts(enriched: DataFrame, batch: str) -> DataFrame:
    return (
        fill_unknown(normalize_labels(enriched), "product")
        .filter("received_month IS NOT NULL")
        .groupBy(*_GROUP_KEYS, "company")
        .agg(
            *aliased_exprs(
                complaints="count(*)",
                untimely="sum(untimely_response_flag)",
                added_by=literal(batch),
            )
        )
        .sortWithinPartitions("received_month")
    )
