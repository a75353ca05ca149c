"""Compute totals, ranks and row numbers without shuffling a whole group into one partition.

A window over all companies, or over one product's companies, would run in a single task. These
operators apply windows only to inputs of bounded size and join the result back. Most read their
input twice, so callers should checkpoint an input that is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravamen.functions.numbers import rounded_percent
from gravamen.functions.sql import aliased_exprs
from gravamen.operators.joins import lookup_join
from gravamen.storage.scratch import checkpoint


def with_totals(
    df: DataFrame, by: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates to every row, computed globally or per non-null ``by`` group."""
    if by:
        return lookup_join(df, df.groupBy(*by).agg(*aliased_exprs(**aggregates)), by)
    totals = df.agg(F.struct(*aliased_exprs(**aggregates))).scalar()
    return df.withColumn("_totals", totals).selectExpr("*", "_totals.*").drop("_totals")


def add_volume_rank(
    df: DataFrame,
    measure: str,
    output_col: str,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add a descending dense rank by a count and, optionally, a ``total`` for computing shares.

    A dense rank only needs the distinct count values. Counts that sum to N take at most
    sqrt(2N) distinct values: under 1.5 million for a trillion complaints.
    """
    window = Window.partitionBy(*by)
    window_cols = {
        output_col: F.dense_rank().over(window.orderBy(F.desc(measure))).cast("long")
    }
    if total:
        window_cols[total] = F.sum("_held").over(window)
    subtotals = df.groupBy(*by, measure).agg(*aliased_exprs(_held=f"sum({measure})"))
    ranks = subtotals.withColumns(window_cols).drop("_held")
    return lookup_join(df, ranks, [*by, measure])


def top_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. ``order`` must be a total order."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn(output_col, row_number)


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order`` must be a total order.

    Each range partition of the sort numbers its own rows, offset by the row count of the
    preceding partitions. Computing the offsets needs only one row per partition.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    offsets = (
        sorted_df.groupBy("_range")
        .agg(*aliased_exprs(size="count(*)", last_place="max(_place)"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - last_place AS _offset"
        )
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), "_range")
    return with_offsets.withColumn(output_col, F.expr("_place + _offset")).drop(
        "_range", "_place", "_offset"
    )


def add_period_change(df: DataFrame, period_col: str, measure: str) -> DataFrame:
    """Add ``previous``, ``change`` and ``growth_pct`` relative to the prior period with data.

    ``df`` must have one row per period, which keeps the unpartitioned window small.
    """
    return (
        df.withColumn("previous", F.lag(measure).over(Window.orderBy(period_col)))
        .withColumn("change", F.expr(f"{measure} - previous"))
        .withColumn("growth_pct", rounded_percent("change", "previous"))
    )


def histogram_quantiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    frequency_col: str,
    percentiles: Mapping[str, int],
    **aggregates: str,
) -> DataFrame:
    """Compute exact quantiles and other ``aggregates`` per group from one row per group and value.

    Each quantile is the smallest value with at least that percentage of the group at or below
    it; null values are ignored. Cost scales with the number of distinct values, not source rows.
    """
    window = Window.partitionBy(*by)
    non_null_count = F.sum(F.expr(f"IF({value_col} IS NULL, 0, {frequency_col})"))
    cumulative = histogram.withColumns(
        {
            "_reached": non_null_count.over(window.orderBy(value_col)),
            "_all": non_null_count.over(window),
        }
    )
    quantiles = {
        name: f"min({value_col}) FILTER (WHERE 100 * _reached >= {percentile} * _all)"
        for name, percentile in percentiles.items()
    }
    return cumulative.groupBy(*by).agg(*aliased_exprs(**aggregates, **quantiles))
