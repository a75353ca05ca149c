"""Stage and deduplicate a stream of raw complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gravamen.functions.strings import content_hash
from gravamen.operators.frames import create_empty_df
from gravamen.operators.staging import CONTENT_COLUMNS, stage_complaints
from gravamen.schemas import RAW_COMPLAINTS
from gravamen.streaming.job import StreamingJob


class StagedComplaintStream(StreamingJob):
    """Appends each distinct version of a complaint once, and quarantines invalid rows.

    Both outputs are partitions of one file sink, so each batch is read once and committed to both
    atomically. The state store holds one content hash per version, not its text.
    """

    def start(self, raw: DataFrame) -> StreamingQuery:
        # Include the row ID in the hash of quarantined rows so that deduplication keeps them all.
        routed = _stage_and_route(raw).withColumn(
            "apart", F.expr("IF(reason IS NULL, NULL, raw_row_id)")
        )
        deduplicated = (
            routed.withColumn(
                "digest", content_hash(routed, [*CONTENT_COLUMNS, "apart"])
            )
            .dropDuplicates(["digest"])
            .drop("digest", "apart")
        )
        writer = deduplicated.writeStream.format("parquet").partitionBy("destination")
        return self._start(writer.option("path", f"{self.folder}/rows"))

    def read(self) -> DataFrame:
        """Return the staged complaint versions."""
        return self._stored("staged").selectExpr(*CONTENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their lineage, raw date and rejection ``reason``."""
        return self._stored("quarantined")

    def _stored(self, destination: str) -> DataFrame:
        schema = _stage_and_route(create_empty_df(self.spark, RAW_COMPLAINTS)).schema
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/rows")
        return df.filter(F.col("destination") == destination).drop("destination")


def _stage_and_route(raw: DataFrame) -> DataFrame:
    reason_expr = """nullif(concat_ws(',',
        IF(complaint_id IS NULL, 'missing_id', NULL),
        IF(received_at IS NULL, 'bad_received_date', NULL)), '')"""
    return (
        stage_complaints(raw, "date_received")
        .withColumn("reason", F.expr(reason_expr))
        .withColumn(
            "destination", F.expr("IF(reason IS NULL, 'staged', 'quarantined')")
        )
    )
