"""Shared query inputs derived from the landing tables."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.operators import narratives, staging, star
from gravamen.operators.cells import aggregate_complaint_cells
from gravamen.operators.frames import select_required
from gravamen.operators.terms import collect_stop_words, with_words
from gravamen.plans.warehouse import FEATURES, RAW, Warehouse
from gravamen.schemas import FEATURE_FIELDS, NARRATIVE
from gravamen.sources.tables import read_table, read_table_with_inferred_schema, spread
from gravamen.storage.scratch import new_scratch_path

# Default reporting date for queries.
RUN_DATE = date(2026, 9, 15)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_complaints")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_complaints(raw(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.enrich_complaints(staged(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.complaint_fact(enriched(spark, data_dir))


def cells(spark: SparkSession, data_dir: str, *extra_group_columns: str) -> DataFrame:
    """Aggregate the complaints by their label columns and any ``extra_group_columns``."""
    return aggregate_complaint_cells(enriched(spark, data_dir), *extra_group_columns)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature rows and cast them to the target table's types."""
    return staging.cast_features(read_table(spark, data_dir, "feature_rows"))


def sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the warehouse's two source tables, keyed by name."""
    return {RAW: raw(spark, data_dir), FEATURES: features(spark, data_dir)}


def new_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    schema: str | None = None,
) -> Warehouse:
    """Create a warehouse over the landing tables with inferred schemas, in scratch space by default."""
    features_df = read_table_with_inferred_schema(spark, data_dir, "feature_rows")
    sources = {
        RAW: read_table_with_inferred_schema(spark, data_dir, "raw_complaints"),
        FEATURES: staging.cast_features(
            select_required(features_df, FEATURE_FIELDS, "feature_rows")
        ),
    }
    return Warehouse(
        warehouse_dir or new_scratch_path(spark, "warehouse"), sources, schema
    )


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bulk_archives")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_responses")


def texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Return the row ID, narrative and any ``extra_columns`` for raw rows with a narrative."""
    narratives_df = raw(spark, data_dir).filter(f"{NARRATIVE} IS NOT NULL")
    return spread(
        narratives_df.select("raw_row_id", *extra_columns, NARRATIVE), "raw_row_id"
    )


def documents(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Tokenize usable narratives into content ``words``, keeping the row ID and ``extra_columns``."""
    stop_words = collect_stop_words(read_table(spark, data_dir, "stop_words"))
    cleaned_df = narratives.clean_narratives(texts(spark, data_dir, *extra_columns))
    return with_words(cleaned_df, stop_words).select(
        "raw_row_id", *extra_columns, "words"
    )


def ingested_before(day: date) -> Column:
    """Return a predicate matching rows ingested before the start of ``day`` in UTC."""
    return F.col("ingested_at") < F.lit(datetime.combine(day, time(), timezone.utc))
