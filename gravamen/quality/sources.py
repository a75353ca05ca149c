"""Reconcile the raw table against its source systems."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.functions.dates import parse_date
from gravamen.functions.strings import blank_to_null, parse_flag
from gravamen.operators.dedup import first_per_key, last_per_key
from gravamen.operators.population import RECORD_ORDER
from gravamen.sources.search import HIT_ORDER

_LABELS = ("company", "company_response", "issue", "product", "state")
REQUIRED_FIELDS = ("complaint_id", *_LABELS, "timely", "date_received")
_COMPARED_COLUMNS = sorted([*_LABELS, "is_timely_response", "received_date"])


def reconcile_sources(
    raw_df: DataFrame, export_df: DataFrame, hits_df: DataFrame
) -> DataFrame:
    """Return one status row per source and complaint: ``not_loaded``, ``differs`` or ``agrees``.

    The latest raw record is compared with the first export record and the latest search hit.
    Labels are compared case-insensitively, and ``differing_fields`` lists the mismatched columns.
    """
    latest_raw_df = _deduplicate_complaints(
        raw_df, last_per_key, ["ingested_at", "raw_row_id"]
    )
    bulk_df = _deduplicate_complaints(export_df, first_per_key, RECORD_ORDER)
    search_df = _deduplicate_complaints(hits_df, last_per_key, HIT_ORDER)
    sources_df = bulk_df.selectExpr(
        "'bulk' AS source_name", "complaint_id", "content"
    ).union(search_df.selectExpr("'search'", "complaint_id", "content"))
    diff_exprs = (
        f"IF(content.{name} <=> loaded.{name}, NULL, '{name}')"
        for name in _COMPARED_COLUMNS
    )
    diff_list_expr = f"IF(raw_row_id IS NULL, NULL, nullif(concat_ws(',', {', '.join(diff_exprs)}), ''))"
    status_expr = """CASE WHEN raw_row_id IS NULL THEN 'not_loaded'
                     WHEN differing_fields IS NULL THEN 'agrees' ELSE 'differs' END AS status"""
    loaded_df = latest_raw_df.selectExpr(
        "complaint_id", "raw_row_id", "content AS loaded"
    )
    return (
        sources_df.join(loaded_df, "complaint_id", "left")
        .withColumn("differing_fields", F.expr(diff_list_expr))
        .selectExpr(
            "source_name", "complaint_id", "raw_row_id", status_expr, "differing_fields"
        )
    )


def _deduplicate_complaints(
    rows: DataFrame, dedup_fn: Callable, order_by: Sequence[str]
) -> DataFrame:
    content = F.struct(
        *(F.lower(blank_to_null(name)).alias(name) for name in _LABELS),
        parse_flag("timely", "yes", "no").alias("is_timely_response"),
        parse_date("date_received").alias("received_date"),
    )
    key = blank_to_null("complaint_id").alias("complaint_id")
    keyed_df = rows.select(key, *order_by, content.alias("content")).dropna(
        subset=["complaint_id"]
    )
    return dedup_fn(keyed_df, ["complaint_id"], order_by)
