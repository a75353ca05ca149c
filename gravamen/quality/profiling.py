"""Data profiling: descriptive statistics without pass/fail criteria."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravamen.functions.dates import parse_date
from gravamen.functions.sql import identifier, literal, aliased_exprs
from gravamen.functions.strings import content_hash
from gravamen.operators.frames import create_local_df, union_all
from gravamen.operators.joins import lookup_join_stored
from gravamen.operators.staging import CONTENT_COLUMNS, LINEAGE_COLUMNS
from gravamen.storage.scratch import checkpoint, scratch_table

_REQUIRED_FIELDS = (
    "complaint_id",
    "product",
    "issue",
    "company",
    "date_received",
    "timely",
)
_PREFIX_LENGTH = 64


def profile_raw_quality(raw: DataFrame) -> DataFrame:
    """Return one row counting duplicate IDs and missing and unexpected values in the raw data.

    IDs are compared as stored, and each null ID counts as a duplicate.
    """
    missing_counts = {
        f"missing_{name}": f"count_if({name} IS NULL OR trim({name}) = '')"
        for name in _REQUIRED_FIELDS
    }
    return raw.agg(
        *aliased_exprs(
            total_rows="count(*)",
            unique_complaint_ids="count(DISTINCT complaint_id)",
            duplicate_complaint_ids="count(*) - count(DISTINCT complaint_id)",
            **missing_counts,
            unexpected_timely_values="count_if(trim(timely) != '' AND timely NOT IN ('Yes', 'No'))",
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each ``value`` per column, cast to string and including nulls."""
    return (
        _cells(df, columns)
        .groupBy("column_name", "value")
        .agg(*aliased_exprs(frequency="count(*)"))
    )


def top_values(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return each column's top :func:`value_counts`, breaking ties by value with nulls last.

    Spark applies the rank limit in every task before the shuffle.
    """
    column_window = Window.partitionBy("column_name")
    rank_window = column_window.orderBy(F.desc("frequency"), F.asc_nulls_last("value"))
    ranked = value_counts(df, columns).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("place") <= limit).drop("place")


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``null_count`` for each ``column_name``."""
    counts = df.agg(
        *aliased_exprs(
            **{name: f"count_if({identifier(name)} IS NULL)" for name in columns}
        )
    )
    return counts.unpivot([], list(columns), "column_name", "null_count")


def dataset_profile(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return one row with the row count, duplicate key count and range of parseable dates.

    All null keys are treated as the same key.
    """
    return df.select(F.col(key).alias("id"), parse_date(date_column).alias("day")).agg(
        *aliased_exprs(
            row_count="count(*)",
            repeated_ids="count(*) - count(DISTINCT id) - least(count_if(id IS NULL), 1)",
            earliest="min(day)",
            latest="max(day)",
        )
    )


def search_profile(hits: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Profile search hits by section and item. ``hits`` is scanned four times."""
    overview = dataset_profile(hits, "complaint_id", "date_received").selectExpr(
        """stack(4, 'rows', NULL, row_count,
                    'repeated_ids', NULL, repeated_ids,
                    'earliest', CAST(earliest AS STRING), NULL,
                    'latest', CAST(latest AS STRING), NULL)"""
    )
    sections = [
        overview,
        null_profile(hits, fields).selectExpr("'missing'", "*"),
        value_counts(hits, ["timely", "submitted_via", "has_narrative"]),
        top_values(hits, ["product", "company"]),
    ]
    return union_all(
        section.toDF("section", "item", "hit_count") for section in sections
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank and distinct counts, maximum length and mode for each string column.

    Long values are grouped by prefix and digest. A column is scanned again to fetch the full text
    only if its most frequent value may have been truncated.
    """
    counts = scratch_table(
        _with_prefix_and_digest(df, columns)
        .selectExpr("*", "length(value) AS n", "trim(value) = '' AS blank")
        .groupBy("column_name", "head", "digest", "n", "blank")
        .agg(*aliased_exprs(frequency="count(*)")),
        "value-counts",
    )
    non_null_filter = "FILTER (WHERE head IS NOT NULL)"
    metrics = aliased_exprs(
        row_count="sum(frequency)",
        null_count="sum(IF(head IS NULL, frequency, 0))",
        blank_count="sum(IF(blank, frequency, 0))",
        distinct_count="count(head)",
        max_length="max(n)",
        top_value=f"min_by(head, struct(-frequency, head)) {non_null_filter}",
        top_count=f"coalesce(max(frequency) {non_null_filter}, 0)",
    )
    profile = counts.groupBy("column_name").agg(*metrics)
    stats_by_column = {row.column_name: row for row in profile.collect()}
    rows = []
    for name in columns:
        *leading_fields, top_value, top_count = stats_by_column.get(
            name, (name, 0, 0, 0, 0, None, None, 0)
        )
        if top_value and len(top_value) == _PREFIX_LENGTH:
            has_top_prefix = (F.col("column_name") == name) & (
                F.col("head") == top_value
            )
            top_digests = counts.filter(
                has_top_prefix & (F.col("frequency") == top_count)
            ).select("digest")
            full_values = lookup_join_stored(
                _with_prefix_and_digest(df, [name]).filter(has_top_prefix),
                top_digests,
                "digest",
            )
            top_value = full_values.agg(F.min("value")).first()[0]
        rows.append((*leading_fields, top_value, top_count))
    return create_local_df(df.sparkSession, rows, profile.schema.toDDL())


def repeated_ids(staged: DataFrame) -> DataFrame:
    """Return each duplicated complaint ID with its number of loads and distinct versions.

    A first pass over just the IDs finds the few duplicates. Their contents are compared by hash
    to avoid shuffling narratives.
    """
    rows_with_id = staged.filter("complaint_id IS NOT NULL")
    duplicate_ids = checkpoint(
        rows_with_id.groupBy("complaint_id")
        .agg(*aliased_exprs(row_count="count(*)"))
        .filter("row_count > 1")
    )
    hashed_df = rows_with_id.select(
        "complaint_id",
        *LINEAGE_COLUMNS,
        content_hash(staged, CONTENT_COLUMNS).alias("content"),
    )
    return (
        lookup_join_stored(hashed_df, duplicate_ids, "complaint_id")
        .groupBy("complaint_id", "row_count")
        .agg(
            *aliased_exprs(
                load_count="count(DISTINCT source_file)",
                version_count="count(DISTINCT content)",
                first_ingested_at="min(ingested_at)",
                last_ingested_at="max(ingested_at)",
            )
        )
    )


def _with_prefix_and_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    digest = f"IF(length(value) > {_PREFIX_LENGTH}, unhex(md5(value)), X'') AS digest"
    return _cells(df, columns).selectExpr(
        "*", f"left(value, {_PREFIX_LENGTH}) AS head", digest
    )


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(name)}, CAST({identifier(name)} AS STRING)" for name in columns
    )
    return df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)")
