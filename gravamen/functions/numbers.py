"""Expressions for parsing numbers and for rounding without floating-point errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def parse_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a double; null if invalid, NaN or infinite."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    return F.when(
        trimmed.rlike(_NUMBER_PATTERN), F.when(F.abs(number) < float("inf"), number)
    )


def parse_integer(text: Column | str) -> Column:
    """Parse a whole number such as "3" or "3.0" as a 32-bit integer; otherwise return null."""
    number = parse_number(text)
    return F.when(number == F.rint(number), number.try_cast("int"))


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` to two decimals, or null if the denominator is 0.

    Both arguments are integer SQL expressions. Ties round away from zero. Rounding uses integer
    arithmetic because, for example, 201 of 20,000 is exactly 1.005% but slightly less as a double.
    """
    basis_points = f"(20000L * abs({numerator}) + ({denominator})) DIV nullif(2L * ({denominator}), 0)"
    return F.expr(f"CAST(sign({numerator}) AS BIGINT) * ({basis_points}) / 100")


def rounded_mean(column: str, scale: int) -> Column:
    """Average a double column using decimal arithmetic, rounding ties away from zero.

    Decimal sums are independent of row order. Groups with values that overflow the decimal
    type fall back to a floating-point average.
    """
    decimal_sql = f"try_cast({column} AS DECIMAL(24, 16))"
    return F.expr(f"""IF(count({decimal_sql}) = count({column}),
               CAST(round(avg({decimal_sql}), {scale}) AS DOUBLE),
               round(avg({column}), {scale}))""")
