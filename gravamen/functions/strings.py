"""Expressions for trimming and comparing strings.

Warehouse layers trim ASCII spaces only. File ingestion strips all Unicode whitespace because
exported IDs are padded with tabs and non-breaking spaces.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.functions.sql import identifier

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITESPACE)), F.lit(""))


def has_text(text: Column | str) -> Column:
    """Return whether the value contains a non-whitespace character; false for null."""
    return F.coalesce(F.rlike(text, F.lit(r"(?U)\S")), F.lit(False))


def parse_flag(text: Column | str, true_value: str, false_value: str) -> Column:
    """Parse a boolean, ignoring case and surrounding spaces; unrecognized values become null.

    ``true_value`` and ``false_value`` must be lowercase.
    """
    normalized = F.lower(F.trim(text))
    return F.when(normalized == true_value, True).when(normalized == false_value, False)


def content_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Compute a 32-byte SHA-256 hash of non-nested columns of ``df`` for row comparison.

    Values are length-prefixed, so the encoding is unambiguous and null differs from every value.
    Timestamps are encoded as epoch microseconds to be independent of the session time zone.
    """
    dtypes, parts = dict(df.dtypes), []
    for name in columns:
        column_sql = identifier(name)
        value_sql = (
            f"unix_micros({column_sql})" if dtypes[name] == "timestamp" else column_sql
        )
        string_sql = f"CAST({value_sql} AS STRING)"
        parts += [
            f"coalesce(CAST(octet_length({string_sql}) AS STRING), 'null')",
            string_sql,
        ]
    return F.expr(f"unhex(sha2(concat_ws(':', {', '.join(parts)}), 256))")
