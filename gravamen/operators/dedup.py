"""Deduplicate rows by key.

Uses aggregates rather than windows: partial aggregation runs before the shuffle, so each task
shuffles at most one row per key regardless of the number of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gravamen.functions.sql import identifier, aliased_exprs


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order`` columns."""
    return _select_row_per_key("min_by", df, keys, order)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by the ``order`` columns."""
    return _select_row_per_key("max_by", df, keys, order)


def _select_row_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(identifier(name) for name in df.columns if name not in keys)
    order_cols = ", ".join(map(identifier, order))
    row_sql = f"{agg_func}(struct({value_cols}), struct({order_cols}))"
    deduplicated = df.groupBy(*keys).agg(*aliased_exprs(_row=row_sql))
    return deduplicated.selectExpr(
        *(
            identifier(name) if name in keys else f"_row.{identifier(name)}"
            for name in df.columns
        )
    )
