"""Select the latest version of each complaint from raw records or search hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.functions.dates import parse_timestamp
from gravamen.functions.strings import blank_to_null
from gravamen.operators.dedup import last_per_key
from gravamen.operators.ranking import top_rows
from gravamen.schemas import COMPLAINT_FIELDS
from gravamen.sources.search import HIT_ORDER

PREVIEW_FIELDS = ("product", "company", "submitted_via", "timely", "has_narrative")


def trim_and_drop_missing_ids(rows: DataFrame) -> DataFrame:
    """Trim the complaint fields present, convert blanks to null, and drop rows without an ID."""
    trimmed_columns = {
        name: blank_to_null(name) for name in rows.columns if name in COMPLAINT_FIELDS
    }
    return rows.withColumns(trimmed_columns).filter("complaint_id IS NOT NULL")


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """Return each complaint's latest record, trimmed, with its ingestion time as ``version_at``."""
    return _latest_per_complaint(raw, ["ingested_at", "raw_row_id"])


def latest_hits(hits: DataFrame) -> DataFrame:
    """Return each complaint's latest search hit, trimmed, with its fetch time as ``version_at``."""
    return _latest_per_complaint(hits, list(HIT_ORDER))


def classify_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``last_action`` to each change: inserted, updated if strictly newer, else ignored.

    Only the target's IDs and version timestamps are read.
    """
    target_versions = target.selectExpr("complaint_id", "version_at AS known_at")
    action = """CASE WHEN known_at IS NULL THEN 'inserted'
                     WHEN version_at > known_at THEN 'updated'
                     ELSE 'ignored' END AS last_action"""
    return changes.join(target_versions, "complaint_id", "left").selectExpr(
        *changes.columns, action
    )


def most_recent_complaints(hits: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recently received complaints, using the latest search hit for each."""
    valid_hits = hits.select(
        blank_to_null("complaint_id").alias("complaint_id"),
        "date_received",
        *PREVIEW_FIELDS,
        *HIT_ORDER,
    ).filter("complaint_id IS NOT NULL")
    parsed_hits = (
        last_per_key(valid_hits, ["complaint_id"], HIT_ORDER)
        .withColumn("received_at", parse_timestamp("date_received"))
        .filter("received_at IS NOT NULL")
    )
    recent_hits = top_rows(
        parsed_hits, [F.desc("received_at"), "complaint_id"], limit, "list_no"
    )
    return recent_hits.select("complaint_id", "list_no", "received_at", *PREVIEW_FIELDS)


def _latest_per_complaint(rows: DataFrame, order_by: list[str]) -> DataFrame:
    trimmed_df = trim_and_drop_missing_ids(
        rows.selectExpr(*COMPLAINT_FIELDS, *order_by)
    )
    return last_per_key(trimmed_df, ["complaint_id"], order_by).selectExpr(
        *COMPLAINT_FIELDS, f"{order_by[0]} AS version_at"
    )
