"""Stream-stream join of complaints with their narrative features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gravamen.functions.sql import literal
from gravamen.operators.frames import create_empty_df
from gravamen.operators.joins import compute_salt_counts
from gravamen.operators.marts import (
    NARRATIVE_FACT_COLUMNS,
    select_narrative_mart_columns,
)
from gravamen.operators.staging import (
    enrich_complaints,
    stage_complaints,
    stage_features,
    cast_features,
)
from gravamen.operators.star import with_dimension_keys
from gravamen.schemas import FEATURE_ROWS, RAW_COMPLAINTS
from gravamen.storage.files import Folder
from gravamen.streaming.job import StreamingJob

OUTPUT_COLUMNS = (
    "raw_row_id",
    "complaint_id",
    "company_key",
    "product_key",
    "geography_key",
    "received_date",
    "topic_id",
    "sentiment_score",
    "sentiment_label",
    "urgency_flag",
)
_SALTS_FILE = "salts.json"


class NarrativeMartStream(StreamingJob):
    """Appends each complaint row once its features are available, regardless of arrival order.

    This is a stream-stream join without a watermark, since either side may be arbitrarily late.
    The state store holds only the projected columns, not the narrative text.
    """

    def start(
        self,
        raw: DataFrame,
        raw_features: DataFrame,
        salts: int = 1,
        typical_raw: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start or resume the join.

        Spark doesn't handle skew in stateful joins, so the join key is salted to spread a
        complaint's rows over several tasks, at the cost of one copy of its feature row per salt.
        Hot keys in the representative ``typical_raw`` table get as many salts as they need, and
        all other keys get ``salts``. State is keyed by salt, so the salt counts are saved on the
        first start and reused on every restart.
        """
        folder = Folder(self.spark, self.folder)
        if not folder.exists(_SALTS_FILE):
            hot_key_salts = []
            if typical_raw is not None:
                ids = stage_complaints(typical_raw).select("complaint_id").dropna()
                hot_key_salts = compute_salt_counts(ids).collect()
            folder.create_json(_SALTS_FILE, {"salts": salts, "hot": hot_key_salts})
        writer = _join_features(
            raw, raw_features, **folder.read_json(_SALTS_FILE)
        ).writeStream
        return self._start(
            writer.format("parquet").option("path", f"{self.folder}/pairs")
        )

    def read(self) -> DataFrame:
        empty_inputs = create_empty_df(self.spark, RAW_COMPLAINTS), create_empty_df(
            self.spark, FEATURE_ROWS
        )
        schema = _join_features(*empty_inputs, salts=1, hot=()).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/pairs")


def _join_features(
    raw: DataFrame, raw_features: DataFrame, salts: int, hot: Sequence
) -> DataFrame:
    when_clauses = (
        f"WHEN {literal(key)} THEN {max(key_salts, salts)}" for key, key_salts in hot
    )
    salt_count_expr = (
        f"CASE complaint_id {' '.join(when_clauses)} ELSE {salts} END" if hot else salts
    )
    complaints = with_dimension_keys(
        enrich_complaints(stage_complaints(raw))
    ).selectExpr(
        "raw_row_id",
        *NARRATIVE_FACT_COLUMNS,
        f"pmod(hash(raw_row_id), {salt_count_expr}) AS salt",
    )
    features = stage_features(cast_features(raw_features)).selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS salt"
    )
    joined = complaints.join(features, ["complaint_id", "salt"])
    return select_narrative_mart_columns(joined, "raw_row_id").selectExpr(
        *OUTPUT_COLUMNS
    )
