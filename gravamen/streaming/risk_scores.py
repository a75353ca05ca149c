"""Incrementally update company risk scores from a stream of complaints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gravamen.functions.numbers import rounded_percent
from gravamen.functions.sql import aliased_exprs
from gravamen.operators.marts import DISTINCT_COUNT_KEYS
from gravamen.operators.scoring import ScoreCard, company_risk_score
from gravamen.operators.staging import enrich_complaints, stage_complaints
from gravamen.operators.star import with_dimension_keys
from gravamen.storage.table import Table
from gravamen.streaming.job import StreamingJob

_REACH_KEYS = {
    name: key for name, key in DISTINCT_COUNT_KEYS.items() if key != "company_key"
}
# Dimensions aggregated per company: name variant, product, issue and state.
_FACETS = {"name": "company"} | _REACH_KEYS


class RiskScoreStream(StreamingJob):
    """Republishes all company scores after each batch, since any row can affect their scaling.

    Earlier complaints are never reread. An aggregate table, with one row per company and name,
    product, issue or state, is enough to keep the distinct counts exact.
    """

    @property
    def scores(self) -> Table:
        return Table(self.spark, f"{self.folder}/scores")

    def start(self, raw: DataFrame, card: ScoreCard = ScoreCard()) -> StreamingQuery:
        complaints = with_dimension_keys(enrich_complaints(stage_complaints(raw)))
        stack_args = ", ".join(
            f"'{facet}', {column}" for facet, column in _FACETS.items()
        )
        increments = complaints.filter("company IS NOT NULL").selectExpr(
            "company_key",
            f"stack({len(_FACETS)}, {stack_args}) AS (facet, member)",
            "1L AS complaints",
            "CAST(untimely_response_flag AS BIGINT) AS untimely",
        )
        return self._start_batches(
            increments, partial(self._store, card=card), self.scores
        )

    def read(self) -> DataFrame:
        return self.scores.read()

    def _store(self, increments: DataFrame, batch_id: str, card: ScoreCard) -> None:
        counts_table = Table(self.spark, f"{self.folder}/tallies")
        if counts_table.version().batch != batch_id:
            combined = (
                counts_table.read().unionByName(increments)
                if counts_table.exists()
                else increments
            )
            merged = combined.groupBy("company_key", "facet", "member").agg(
                *aliased_exprs(complaints="sum(complaints)", untimely="sum(untimely)")
            )
            counts_table.replace(merged, batch=batch_id)
        self.scores.replace(_compute_scores(counts_table.read(), card), batch=batch_id)


def _compute_scores(facet_counts: DataFrame, card: ScoreCard) -> DataFrame:
    distinct_count_exprs = {
        name: f"count(member) FILTER (WHERE facet = '{name}')" for name in _REACH_KEYS
    }
    name_filter = "FILTER (WHERE facet = 'name')"
    companies = (
        facet_counts.groupBy("company_key")
        .agg(
            *aliased_exprs(
                company_name=f"min(member) {name_filter}",
                complaint_count=f"sum(complaints) {name_filter}",
                untimely=f"sum(untimely) {name_filter}",
                **distinct_count_exprs,
            )
        )
        .withColumn(
            "untimely_response_pct", rounded_percent("untimely", "complaint_count")
        )
    )
    return company_risk_score(companies, card).selectExpr(
        "company_key",
        "company_name",
        "complaint_count",
        "untimely_response_pct",
        *distinct_count_exprs,
        "risk_score",
        "risk_tier",
    )
