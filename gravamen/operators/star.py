"""The star schema: six dimensions and the complaint fact, all built from enriched complaints."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame

from gravamen.functions.dates import date_key
from gravamen.functions.keys import (
    dimension_key,
    coalesce_unknown,
    composite_dimension_key,
)
from gravamen.functions.sql import aliased_exprs

# The columns of the fact table, in order.
FACT_COLUMNS = (
    "complaint_id",
    "company_key",
    "product_key",
    "issue_key",
    "received_date_key",
    "geography_key",
    "submission_channel_key",
    "state",
    "zip_code",
    "submitted_via",
    "company_response",
    "company_public_response",
    "complaint_narrative",
    "tags",
    "has_narrative",
    "narrative_flag",
    "is_timely_response",
    "timely_response_flag",
    "untimely_response_flag",
    "received_at",
    "received_date",
    "received_month",
    "received_year",
    "received_month_number",
    "received_quarter",
    "sent_to_company_at",
    "sent_to_company_date",
    "days_to_send_to_company",
    "source_file",
    "ingested_at",
)


def company_dimension(enriched: DataFrame) -> DataFrame:
    """Return one row per company, ignoring case, using the name variant that sorts first."""
    # A string minimum uses a sort-based aggregate, so deduplicate the names first. Use min_by
    # because Spark would optimize away a distinct before a plain min.
    distinct_names = enriched.select("company").filter("company IS NOT NULL").distinct()
    return distinct_names.groupBy(dimension_key("company").alias("company_key")).agg(
        *aliased_exprs(company_name="min_by(company, company)")
    )


def product_dimension(enriched: DataFrame) -> DataFrame:
    """Return one row per distinct product and sub-product pair. Case variants share a key."""
    return _build_hierarchy_dimension(enriched, "product", "sub_product")


def issue_dimension(enriched: DataFrame) -> DataFrame:
    """Return one row per distinct issue and sub-issue pair. Case variants share a key."""
    return _build_hierarchy_dimension(enriched, "issue", "sub_issue")


def geography_dimension(enriched: DataFrame) -> DataFrame:
    """Return one row per distinct state value, mapping missing values to UNKNOWN."""
    return _build_code_dimension(
        enriched, "state", key="geography_key", label="state_code"
    )


def channel_dimension(enriched: DataFrame) -> DataFrame:
    """Return one row per distinct submission channel value, mapping missing values to UNKNOWN."""
    return _build_code_dimension(
        enriched,
        "submitted_via",
        key="submission_channel_key",
        label="submission_channel",
    )


def date_dimension(enriched: DataFrame) -> DataFrame:
    """Return every day from the first to the last received date, with ISO week and weekday."""
    days = (
        enriched.agg(
            *aliased_exprs(
                first_day="min(received_date)", last_day="max(received_date)"
            )
        )
        .selectExpr(
            "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day"
        )
        .selectExpr("date_from_unix_date(day) AS day")
    )
    return days.select(
        date_key("day").alias("date_key"),
        *aliased_exprs(
            calendar_date="day",
            year="year(day)",
            quarter="quarter(day)",
            month_number="month(day)",
            month_name="date_format(trunc(day, 'month'), 'MMMM')",
            month_short_name="monthname(day)",
            month_start_date="trunc(day, 'month')",
            week_of_year="weekofyear(day)",
            day_of_month="dayofmonth(day)",
            day_name="date_format(day, 'EEEE')",
            day_of_week_number="weekday(day) + 1",
            is_weekend="weekday(day) >= 5",
        ),
    )


def with_dimension_keys(enriched: DataFrame) -> DataFrame:
    """Add the keys of the six dimensions.

    Keys are derived from each row's own values, which avoids joins, shuffles and key skew,
    and also works on streaming DataFrames.
    """
    return enriched.withColumns(key_columns())


def complaint_fact(enriched: DataFrame) -> DataFrame:
    """Return exactly one fact row per enriched complaint, with its dimension keys."""
    return with_dimension_keys(enriched).selectExpr(*FACT_COLUMNS)


def _build_hierarchy_dimension(
    enriched: DataFrame, parent: str, child: str
) -> DataFrame:
    pairs = enriched.select(parent, child).filter(f"{parent} IS NOT NULL").distinct()
    keyed_df = pairs.select(composite_dimension_key(parent, child), parent, child)
    return keyed_df.toDF(f"{parent}_key", f"{parent}_name", f"{child}_name")


def _build_code_dimension(
    enriched: DataFrame, column: str, key: str, label: str
) -> DataFrame:
    codes = enriched.select(coalesce_unknown(column).alias(label)).distinct()
    return codes.select(dimension_key(label).alias(key), label)


@cache
def key_columns() -> dict[str, Column]:
    """Return the expressions that derive each dimension key from an enriched row."""
    return {
        "company_key": dimension_key("company"),
        "product_key": composite_dimension_key("product", "sub_product"),
        "issue_key": composite_dimension_key("issue", "sub_issue"),
        "received_date_key": date_key("received_date"),
        "geography_key": dimension_key(coalesce_unknown("state")),
        "submission_channel_key": dimension_key(coalesce_unknown("submitted_via")),
    }
