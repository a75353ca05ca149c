"""Track the latest state of each complaint from a stream of search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gravamen.functions.sql import prevent_filter_pushdown, aliased_exprs
from gravamen.functions.strings import blank_to_null
from gravamen.sources.search import HIT_ORDER, deduplicate_responses, parse_hits
from gravamen.storage.batch_log import BatchLog
from gravamen.streaming.job import StreamingJob, get_latest_updates, set_aside

TRACKED_FIELDS = ("company", "product", "company_response", "timely")


class ComplaintStateStream(StreamingJob):
    """Tracks each complaint's latest fields, first and last fetch times, and response count.

    The state store records which hit each row came from, so a late response never overwrites a
    newer one. Each batch writes only the complaints it contains and never reads earlier output.
    """

    @property
    def updates(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/complaints")

    @property
    def unreadable(self) -> BatchLog:
        """The quarantine log of responses that could not be parsed."""
        return BatchLog(self.spark, f"{self.folder}/unreadable")

    def start(self, responses: DataFrame) -> StreamingQuery:
        states = _aggregate_complaint_states(deduplicate_responses(responses))
        return self._start_batches(states, self._store, self.updates, mode="update")

    def read(self) -> DataFrame:
        return get_latest_updates(self.updates, ["complaint_id"]).selectExpr(
            "complaint_id",
            *(f"latest.{name}" for name in TRACKED_FIELDS),
            "first_fetched_at",
            "latest.fetched_at AS last_fetched_at",
            "responses",
        )

    def _store(self, states: DataFrame, batch_id: str) -> None:
        states.persist()
        try:
            malformed = states.filter("unreadable IS NOT NULL").select("unreadable.*")
            set_aside(malformed, self.unreadable, batch_id)
            self.updates.append(
                states.filter("unreadable IS NULL").drop("unreadable"), batch_id
            )
        finally:
            states.unpersist()


def _aggregate_complaint_states(responses: DataFrame) -> DataFrame:
    """Aggregate hits into one row per complaint, plus one row per ``unreadable`` response."""
    # Responses are deduplicated, so counting a complaint's first hit in each gives its response count.
    ids_expr = "transform(hits, hit -> trim(hit._source.complaint_id))"
    is_first_expr = "array_position(ids, trim(hit._source.complaint_id)) = place + 1"
    hits = (
        responses.withColumn(
            "hits",
            prevent_filter_pushdown(parse_hits(["complaint_id", *TRACKED_FIELDS])),
        )
        .withColumn("ids", F.expr(ids_expr))
        .selectExpr("*", "posexplode_outer(hits) AS (place, hit)")
        .selectExpr(
            "IF(ids IS NULL, struct(response_id, fetched_at, body_json), NULL) AS unreadable",
            "response_id",
            "fetched_at",
            "place + 1 AS hit_no",
            f"{is_first_expr} AS is_first",
            "hit._source.*",
        )
        .withColumns(
            {name: blank_to_null(name) for name in ("complaint_id", *TRACKED_FIELDS)}
        )
        .filter("complaint_id IS NOT NULL OR unreadable IS NOT NULL")
    )
    return hits.groupBy("complaint_id", "unreadable").agg(
        *aliased_exprs(
            latest=f"max(struct({', '.join(HIT_ORDER + TRACKED_FIELDS)}))",
            first_fetched_at="min(fetched_at)",
            responses="count_if(is_first)",
        )
    )
