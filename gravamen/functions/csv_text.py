"""Parse CSV content stored in a string column.

``from_csv`` parses a single record with a fixed schema. Source files contain many records, some
multiline, and each file has its own header, so two regexes extract the records and fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gravamen.functions.sql import identifier, literal, sql_literals

# Null markers that export tools write for missing values.
NULL_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All quantifiers are possessive, so matching runs in linear time without growing the stack.
_QUOTED_PART_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_CELL_PATTERN = _QUOTED_PART_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
_NEXT_RECORD_PATTERN = literal(
    rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
)
_NEXT_CELL_PATTERN = literal(rf",({_QUOTED_PART_PATTERN}[^,]*+)")


def csv_records(text_col: str) -> Column:
    """Split file content into records, header first, dropping the BOM and empty lines."""
    return F.expr(
        f"array_remove(regexp_extract_all({identifier(text_col)}, {_NEXT_RECORD_PATTERN}, 1), '')"
    )


def parse_csv_header(text_col: str) -> Column:
    """Return the unquoted fields of a file's first record."""
    fields_sql = _cells(
        f"regexp_extract({identifier(text_col)}, {_NEXT_RECORD_PATTERN}, 1)"
    )
    return F.expr(f"transform({fields_sql}, cell -> {_csv_value_sql('cell')})")


def split_csv_record(record_col: str) -> Column:
    """Split a record into raw fields for :func:`parse_csv_value`."""
    return F.expr(_cells(identifier(record_col)))


def parse_csv_value(field_col: str) -> Column:
    """Unquote a raw field, returning null if its value is in ``NULL_VALUES``."""
    return F.expr(_csv_value_sql(identifier(field_col)))


def null_if_missing(field_col: str, null_values: Sequence[str] = NULL_VALUES) -> Column:
    """Replace an already unquoted field with null if it is empty or a null marker."""
    field_sql = identifier(field_col)
    return F.expr(f"IF({_is_in_sql(field_sql, ['', *null_values])}, NULL, {field_sql})")


def _cells(record_sql: str) -> str:
    return f"regexp_extract_all(concat(',', {record_sql}), {_NEXT_CELL_PATTERN}, 1)"


def _csv_value_sql(field_sql: str) -> str:
    null_values = [*NULL_VALUES, *(f'"{value}"' for value in NULL_VALUES)]
    return f"""CASE
        WHEN {_is_in_sql(field_sql, null_values)} THEN NULL
        WHEN startswith({field_sql}, '"') AND endswith({field_sql}, '"')
            THEN replace(substring({field_sql}, 2, length({field_sql}) - 2), '""', '"')
        ELSE {field_sql}
    END"""


def _is_in_sql(field_sql: str, values: Sequence[str]) -> str:
    # Check the length first to avoid hashing long narratives for the IN lookup.
    max_bytes = max(len(value.encode()) for value in values)
    return f"octet_length({field_sql}) <= {max_bytes} AND {field_sql} IN ({sql_literals(values)})"
