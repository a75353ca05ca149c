"""Build a snapshot's sampling population from exported records and prepare raw table rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.functions.dates import parse_date, parse_timestamp, utc_date
from gravamen.functions.sql import aliased_exprs
from gravamen.functions.strings import has_text, strip_to_null
from gravamen.operators.dedup import first_per_key
from gravamen.operators.frames import create_local_df, union_all
from gravamen.periods import CompleteMonths
from gravamen.schemas import NARRATIVE

# A record's position in the bulk export. Deduplication keeps the first record of each complaint.
RECORD_ORDER = ("archive_id", "record_no")
# The columns needed to sample records, validate the sample and look up the full records.
RECORD_INDEX = ("complaint_id", *RECORD_ORDER, "received_at", "received_month")


def filter_complete_months(
    records: DataFrame, period: CompleteMonths, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Keep records received in ``period`` and add ``received_at`` and ``received_month``."""
    return (
        records.withColumn(
            "received_at", parse_timestamp("date_received", date_formats)
        )
        .withColumn("received_month", F.trunc(utc_date("received_at"), "month"))
        .filter(F.col("received_month").isin(period.month_starts))
    )


def is_received_in(period: CompleteMonths, date_formats: Sequence[str] = ()) -> Column:
    """Return a predicate equivalent to the filter in :func:`filter_complete_months`."""
    return F.trunc(parse_date("date_received", date_formats), "month").isin(
        period.month_starts
    )


def drop_blank_ids(records: DataFrame, key: str = "complaint_id") -> DataFrame:
    """Trim whitespace from the ID and drop records whose ID is null or blank."""
    return records.withColumn(key, strip_to_null(key)).dropna(subset=[key])


def filter_eligible_records(
    records: DataFrame, period: CompleteMonths, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Keep records received in ``period`` that have an ID, including duplicates."""
    return drop_blank_ids(filter_complete_months(records, period, date_formats))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first record of each complaint in export order."""
    return first_per_key(records, ["complaint_id"], RECORD_ORDER)


def chronological_order() -> list[Column]:
    """Return sort keys: received time (nulls last), then ID as a string, so "10" precedes "9"."""
    return [F.asc_nulls_last("received_at"), F.asc("complaint_id")]


def month_distribution(
    population: DataFrame, sample: DataFrame, period: CompleteMonths
) -> DataFrame:
    """Compute population and sample counts and percentages for every month of ``period``."""
    calendar = create_local_df(
        population.sparkSession,
        [(month,) for month in period.month_starts],
        "received_month date",
    )
    tagged = union_all(
        df.selectExpr("received_month AS month_start_date", f"'{origin}' AS origin")
        for origin, df in dict(
            calendar=calendar, population=population, sample=sample
        ).items()
    )
    monthly_counts = tagged.groupBy("month_start_date").agg(
        *aliased_exprs(
            population_count="count_if(origin = 'population')",
            sample_count="count_if(origin = 'sample')",
        )
    )
    percent_template = "coalesce(try_divide(100 * {0}, sum({0}) OVER ()), 0D)"
    return monthly_counts.selectExpr(
        "month_start_date",
        "population_count",
        percent_template.format("population_count") + " AS population_pct",
        "sample_count",
        percent_template.format("sample_count") + " AS sample_pct",
    )


def flag_narrative(records: DataFrame) -> DataFrame:
    """Add ``has_narrative`` as the string "true" or "false" to match the raw table schema."""
    return records.withColumn("has_narrative", has_text(NARRATIVE).cast("string"))


def add_lineage(
    records: DataFrame, source_file: str, ingested_at: datetime
) -> DataFrame:
    """Add a unique row ID, source file and ingestion time. IDs are stable only once written."""
    return records.withColumns(
        {
            "raw_row_id": F.monotonically_increasing_id() + 1,
            "source_file": F.lit(source_file),
            "ingested_at": F.lit(ingested_at),
        }
    )
