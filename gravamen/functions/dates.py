"""UTC date and timestamp expressions, independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Spark's cast also accepts values such as "2025" or "2025-1-5", which are invalid here.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?)?\z"
)

# Known export date formats and their Spark patterns; None selects the default ISO parser.
DATE_FORMATS = {"iso": None, "month_first": "MM/dd/yyyy", "day_first": "dd/MM/yyyy"}


def parse_timestamp(text: Column | str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time and offset, returning null for invalid input.

    Surrounding spaces are ignored. The time defaults to midnight and the offset to UTC.
    ``fallback_formats`` accepts ``DATE_FORMATS`` keys or Spark patterns without a time zone.
    """
    trimmed = F.trim(text)
    length = F.octet_length(trimmed)
    epoch_days = F.unix_date(trimmed.try_cast("date")).cast("long")
    zone_suffix = F.when(length == len("yyyy-MM-dd HH:mm:ss"), "Z").otherwise("")
    iso_timestamp = F.when(
        trimmed.rlike(_ISO_TIMESTAMP_PATTERN),
        F.when(
            length == len("yyyy-MM-dd"),
            F.timestamp_seconds(epoch_days * SECONDS_PER_DAY),
        ).otherwise(F.concat(trimmed, zone_suffix).try_cast("timestamp")),
    )
    patterns = filter(None, (DATE_FORMATS.get(fmt, fmt) for fmt in fallback_formats))
    return F.coalesce(
        iso_timestamp,
        *(parse_timestamp_with_format(text, pattern) for pattern in patterns),
    )


def parse_timestamp_with_format(text: Column | str, pattern: str | None) -> Column:
    """Parse text as UTC using a single Spark pattern, or as ISO if ``pattern`` is None."""
    if pattern is None:
        return parse_timestamp(text)
    trimmed = F.trim(text)
    if re.fullmatch("(?:yyyy|MM|dd|[-/.])+", pattern):
        # Reject signed years, years longer than four digits and year 0, which Spark accepts.
        date_regex = re.sub(
            "[yMd]", "[0-9]", re.escape(pattern).replace("yyyy", "(?!0000)yyyy")
        )
        trimmed = F.when(trimmed.rlike(rf"\A{date_regex}\z"), trimmed)
    return F.try_to_timestamp(F.concat(trimmed, F.lit(" Z")), F.lit(f"{pattern} X"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def parse_date(text: Column | str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse text with :func:`parse_timestamp` and return its UTC date."""
    return utc_date(parse_timestamp(text, fallback_formats))


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_index(date_col: Column | str) -> Column:
    """Return a sequential calendar month index for use in month-based ranges."""
    return F.year(date_col) * 12 + F.month(date_col)
