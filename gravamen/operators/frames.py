"""General DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gravamen.errors import MissingColumnsError


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any ``columns`` missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks the columns {', '.join(missing)}"
        )


def select_required(
    df: DataFrame, columns: Sequence[str], dataset_name: str
) -> DataFrame:
    """Select ``columns`` in order, raising ``MissingColumnsError`` if any are missing."""
    require_columns(df, columns, dataset_name)
    return df.select(*columns)


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to a lower-case ``candidate`` until it collides with no column in ``dfs``."""
    existing = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from driver-side rows, such as settings or model weights.

    Converting through Arrow embeds the rows in the plan, so reading them starts no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.read.schema(schema).parquet()
