"""Transform raw string columns into the typed staged and enriched layers of the warehouse.

Nearly every job starts with these projections. Column expressions are immutable and each takes
several JVM calls to build, so they are cached per process.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.functions.dates import parse_date, parse_timestamp, utc_date
from gravamen.functions.numbers import parse_integer, parse_number
from gravamen.functions.strings import blank_to_null, parse_flag
from gravamen.schemas import FEATURE_FIELDS, NARRATIVE

TEXT_COLUMNS = (
    "complaint_id",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company",
    "state",
    "zip_code",
    "submitted_via",
    "company_response",
    "company_public_response",
    "complaint_narrative",
    "tags",
)
# Business columns that describe the complaint, excluding ingestion metadata.
CONTENT_COLUMNS = (
    *TEXT_COLUMNS,
    "has_narrative",
    "is_timely_response",
    "received_at",
    "sent_to_company_at",
)
LINEAGE_COLUMNS = ("source_file", "ingested_at")
STAGED_COLUMNS = ("raw_row_id", *CONTENT_COLUMNS, *LINEAGE_COLUMNS)

_CALENDAR_FIELDS = (
    "received_date",
    "sent_to_company_date",
    "trunc(received_date, 'month') AS received_month",
    "year(received_date) AS received_year",
    "month(received_date) AS received_month_number",
    "quarter(received_date) AS received_quarter",
)
_ROUTING_DAYS = (
    "datediff(sent_to_company_date, received_date) AS days_to_send_to_company"
)
_INDICATOR_COLUMNS = (
    "IF(has_narrative, 1, 0) AS narrative_flag",
    "IF(is_timely_response, 1, 0) AS timely_response_flag",
    "IF(NOT is_timely_response, 1, 0) AS untimely_response_flag",
)


def stage_complaints(
    raw: DataFrame, *carried: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per raw row, passing ``carried`` columns through unchanged.

    Strings are trimmed and blanks become null. Unparseable flags and dates also become null;
    no rows are dropped. ``date_formats`` are tried after the default formats.
    """
    typed_df = raw.withColumns(_typed_complaint_columns(tuple(date_formats)))
    return typed_df.selectExpr(*STAGED_COLUMNS, *carried)


def enrich_complaints(staged: DataFrame, *carried: str) -> DataFrame:
    """Add UTC calendar fields, the routing delay in calendar days, and 0/1 flags for aggregation.

    Null timeliness sets both timeliness flags to 0. ``carried`` columns pass through unchanged.
    """
    return staged.withColumns(_utc_date_columns()).selectExpr(
        "raw_row_id",
        *CONTENT_COLUMNS,
        *_CALENDAR_FIELDS,
        _ROUTING_DAYS,
        *_INDICATOR_COLUMNS,
        *LINEAGE_COLUMNS,
        *carried,
    )


def cast_features(
    raw_features: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Cast the columns of a feature file and add the same load timestamp to every row.

    Invalid dates and numbers become null, except for the urgency flag, which defaults to 0.
    """
    load_timestamp = F.lit(loaded_at or datetime.now(timezone.utc))
    typed_df = raw_features.withColumns(
        {**_typed_feature_columns(), "loaded_at": load_timestamp}
    )
    return typed_df.selectExpr(*FEATURE_FIELDS, "loaded_at")


def stage_features(features: DataFrame) -> DataFrame:
    """Trim the text of loaded features. A blank label or topic name stays an empty string."""
    return features.withColumns(
        {name: blank_to_null(name) for name in ("company", "product", "state")}
        | {name: F.trim(name) for name in ("sentiment_label", "topic_name")}
    )


@cache
def _typed_complaint_columns(date_formats: tuple[str, ...]) -> dict[str, Column]:
    return {name: blank_to_null(name) for name in TEXT_COLUMNS} | {
        "complaint_narrative": blank_to_null(NARRATIVE),
        "has_narrative": parse_flag("has_narrative", "true", "false"),
        "is_timely_response": parse_flag("timely", "yes", "no"),
        "received_at": parse_timestamp("date_received", date_formats),
        "sent_to_company_at": parse_timestamp("date_sent_to_company", date_formats),
    }


@cache
def _utc_date_columns() -> dict[str, Column]:
    return {
        "received_date": utc_date("received_at"),
        "sent_to_company_date": utc_date("sent_to_company_at"),
    }


@cache
def _typed_feature_columns() -> dict[str, Column]:
    return {
        "date_received": parse_date("date_received"),
        "month_start_date": parse_date("month_start_date"),
        "sentiment_score": parse_number("sentiment_score"),
        "topic_id": parse_integer("topic_id"),
        "urgency_flag": F.coalesce(parse_integer("urgency_flag"), F.lit(0)),
        "narrative_word_count": parse_integer("narrative_word_count"),
    }
