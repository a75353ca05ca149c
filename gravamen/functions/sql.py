"""Helpers for building expressions, mostly as Spark SQL strings."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    Spark inlines an expression into a downstream filter when it pushes the filter down, which
    evaluates the expression twice. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(value))


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    # Escape quotes and backslashes, plus ${...} to prevent Spark's variable substitution.
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"


def sql_literals(values: Iterable[str | int]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))
