"""Quality gates that decide whether data can be published."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gravamen.errors import GateFailed
from gravamen.functions.dates import parse_timestamp, utc_date
from gravamen.functions.sql import aliased_exprs
from gravamen.functions.strings import strip_to_null
from gravamen.operators.frames import create_local_df
from gravamen.quality.profiling import value_counts
from gravamen.sources.snapshots import SnapshotContent, read_snapshots, snapshot_history

log = logging.getLogger(__name__)


def id_counts(key: str = "complaint_id") -> list[Column]:
    """Return aggregates that break ``total_rows`` down into distinct, null and duplicate IDs."""
    return aliased_exprs(
        total_rows="count(*)",
        unique_ids=f"count(DISTINCT {key})",
        missing_ids=f"count(*) - count({key})",
        repeated_ids=f"count({key}) - count(DISTINCT {key})",
    )


def sample_gate(
    sample: DataFrame, expected_rows: int, expected_months: int
) -> DataFrame:
    """Check a sample's row count, ID uniqueness and month coverage, returning one summary row."""
    return sample.agg(
        *id_counts(),
        utc_date(F.min("received_at")).alias("earliest_date"),
        utc_date(F.max("received_at")).alias("latest_date"),
        *aliased_exprs(distinct_months="count(DISTINCT received_month)"),
    ).selectExpr(
        f"{expected_rows} AS sample_size",
        "total_rows",
        "unique_ids",
        "total_rows - unique_ids AS repeated_ids",
        "earliest_date",
        "latest_date",
        "distinct_months",
        f"total_rows = {expected_rows} AND unique_ids = {expected_rows} AND distinct_months = {expected_months} AS passed",
    )


def enforce_sample_gate(result: Row, expected_months: int, strict: bool) -> None:
    """Log a warning for a failed :func:`sample_gate` result, or raise if ``strict``."""
    if not result.passed:
        _fail_or_warn(
            f"the sample should hold {result.sample_size} complaints from {expected_months} months, but has "
            f"{result.total_rows} rows, {result.unique_ids} IDs and {result.distinct_months} months",
            strict,
        )


def date_gate(
    raw: DataFrame, strict: bool = False, date_formats: Sequence[str] = ()
) -> Row:
    """Count non-blank dates that fail to parse. Warn if there are any, or raise if ``strict``."""
    unparseable_counts = [
        F.count_if(
            (F.trim(column) != "") & parse_timestamp(column, date_formats).isNull()
        ).alias(column)
        for column in ("date_received", "date_sent_to_company")
    ]
    counts = raw.agg(*unparseable_counts).first()
    if any(counts):
        _fail_or_warn(f"some dates are unreadable: {counts.asDict()}", strict)
    return counts


def preload_gate(
    files: DataFrame,
    expected_rows: int | None = None,
    content: SnapshotContent | None = None,
) -> DataFrame:
    """Return one row per snapshot with its ID counts and first rejection reason (``refusal``).

    Pass ``content`` if the files have already been read.
    """
    content = content or read_snapshots(files)
    id_stats = (
        content.records.select("snapshot_name", "complaint_id")
        .withColumn("complaint_id", strip_to_null("complaint_id"))
        .groupBy("snapshot_name")
        .agg(*id_counts())
    )
    missing_columns = content.missing_fields.groupBy("snapshot_name").agg(
        *aliased_exprs(
            missing_columns="array_join(array_sort(collect_set(field)), ',')"
        )
    )
    rejection_reason = f"""CASE
        WHEN missing_columns IS NOT NULL THEN 'missing_columns'
        WHEN missing_ids > 0 THEN 'missing_ids'
        WHEN repeated_ids > 0 THEN 'repeated_ids'
        WHEN total_rows != {"NULL" if expected_rows is None else expected_rows} THEN 'wrong_count'
    END"""
    return (
        snapshot_history(files)
        .join(id_stats, "snapshot_name", "left")
        .join(missing_columns, "snapshot_name", "left")
        .fillna(0)
        .withColumn("refusal", F.expr(rejection_reason))
    )


def postload_gate(written: DataFrame, rows: int, unique_ids: int | None = None) -> None:
    """Raise unless the written row and ID counts match. ``unique_ids`` defaults to ``rows``."""
    expected = (rows, rows if unique_ids is None else unique_ids)
    actual = written.agg(*id_counts()).first()
    if (actual.total_rows, actual.unique_ids) != expected:
        raise GateFailed(
            f"expected {expected[0]} rows with {expected[1]} IDs, "
            f"but {actual.total_rows} rows with {actual.unique_ids} IDs were written"
        )


def feature_counts(features: DataFrame) -> Row:
    """Return the ID counts and distinct topic count of typed features."""
    return features.agg(
        *id_counts(), *aliased_exprs(distinct_topics="count(DISTINCT topic_id)")
    ).first()


def feature_gate(features: DataFrame) -> DataFrame:
    """Return counts and label frequencies of typed features by section. Raise on duplicate IDs."""
    counts = feature_counts(features).asDict()
    if counts["repeated_ids"]:
        raise GateFailed(f"{counts['repeated_ids']} feature rows repeat a complaint ID")
    counts["rows"] = counts.pop("total_rows")
    totals = create_local_df(
        features.sparkSession,
        [(section, None, total) for section, total in counts.items()],
        "section string, item string, total long",
    )
    label_counts = value_counts(
        features, ["sentiment_label", "urgency_flag", "topic_name"]
    )
    return totals.union(label_counts.filter("value IS NOT NULL"))


def _fail_or_warn(reason: str, strict: bool) -> None:
    if strict:
        raise GateFailed(reason)
    log.warning("Going on although %s", reason)
