"""Detect the date format of each delivery so that a format change doesn't drop records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.errors import BadSettings
from gravamen.functions.dates import DATE_FORMATS, parse_timestamp_with_format, utc_date
from gravamen.functions.strings import blank_to_null
from gravamen.operators.joins import lookup_join_stored

# Maps each source string column to its parsed date column.
DATE_COLUMNS = {
    "date_received": "received_date",
    "date_sent_to_company": "sent_to_company_date",
}

# Maps format names, in priority order, to Spark datetime patterns; None is the default format.
DateFormatsByName = Mapping[str, str | None]


def detect_date_formats(
    records: DataFrame, by: str, formats: DateFormatsByName = DATE_FORMATS
) -> DataFrame:
    """Return the format (``date_form``) that parses the most dates in each ``by`` group.

    Ties go to the first format listed. ``unreadable_dates`` counts the dates that the chosen
    format can't parse. ``forms_tied`` flags that another format parsed as many, as happens with
    slash-separated dates whose days are all 12 or less.
    """
    if not formats:
        raise BadSettings("at least one date form is needed")

    def count_non_null(transform) -> Column:
        return sum(F.count(transform(column)) for column in DATE_COLUMNS)

    parsed_counts = [
        count_non_null(lambda column: parse_timestamp_with_format(column, pattern))
        for pattern in formats.values()
    ]
    counts = records.groupBy(by).agg(
        F.array(*parsed_counts).alias("readable"),
        count_non_null(blank_to_null).alias("dates"),
    )
    max_parsed = F.array_max("readable")
    best_format = F.element_at(
        F.lit(list(formats)), F.array_position("readable", max_parsed).cast("int")
    )
    return counts.select(
        by,
        best_format.alias("date_form"),
        (F.col("dates") - max_parsed).alias("unreadable_dates"),
        (F.size(F.array_remove("readable", max_parsed)) < len(formats) - 1).alias(
            "forms_tied"
        ),
    )


def convert_dates(
    records: DataFrame,
    detected_formats: DataFrame,
    by: str,
    formats: DateFormatsByName = DATE_FORMATS,
) -> DataFrame:
    """Add each group's ``date_form`` and use it to parse both date columns to UTC dates.

    ``detected_formats`` should already be materialized.
    """

    def parse_date_column(column: str) -> Column:
        candidates = (
            F.when(
                F.col("date_form") == name, parse_timestamp_with_format(column, pattern)
            )
            for name, pattern in formats.items()
        )
        return utc_date(F.coalesce(*candidates))

    with_format = lookup_join_stored(
        records, detected_formats.select(by, "date_form"), by
    )
    return with_format.withColumns(
        {target: parse_date_column(source) for source, target in DATE_COLUMNS.items()}
    )
