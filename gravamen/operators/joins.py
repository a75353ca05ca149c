"""Skew-resistant joins that broadcast small tables and salt hot keys otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gravamen.functions.sql import identifier
from gravamen.operators.frames import unique_column_name
from gravamen.storage.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 32
_CELL_OVERHEAD_BYTES = 12

# Keys are salted so that each salt bucket holds at most a quarter of one task's share of the rows.
_PARTS_PER_TASK = 4
_SAMPLED_ROWS_PER_PART = 50


@dataclass(frozen=True)
class RelationSize:
    """A relation's row count and estimated in-memory size as a hash table."""

    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= MAX_BROADCAST_BYTES


def measure_size(df: DataFrame) -> RelationSize:
    """Measure a materialized DataFrame. Spark's own estimate is based on compressed file size."""
    column_sizes = (
        _byte_size_sql(identifier(field.name), field.dataType) for field in df.schema
    )
    row_size = " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *column_sizes])
    return RelationSize(
        *df.selectExpr("count(*)", f"coalesce(sum({row_size}), 0)").first()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit."""
    return F.broadcast(df) if measure_size(df).fits_broadcast else df


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    size: RelationSize | None = None,
) -> DataFrame:
    """Inner or left join ``rows``, which may be skewed, to a ``lookup`` table with unique keys.

    The lookup is checkpointed and measured; pass ``size`` if it is already materialized or bounded.
    A small lookup is broadcast. Otherwise hot keys, including null, are salted, and only their
    lookup rows are replicated for each salt. Hot key detection affects partition balance only,
    never the result. String keys must use the default collation.
    """
    if how not in ("inner", "left"):
        raise ValueError(
            "copied table rows would show in any join but an inner or left one"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if size is None:
        lookup = checkpoint(lookup)
        size = measure_size(lookup)
    if size.fits_broadcast:
        return rows.join(F.broadcast(lookup), keys, how)

    hash_col, salt_count_col, salt_col = (
        unique_column_name(name, rows, lookup) for name in ("_key", "_salts", "_salt")
    )
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    hot_keys = F.broadcast(
        compute_salt_counts(rows.select(key_hash)).toDF(hash_col, salt_count_col)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        with_counts = (
            df.withColumn(hash_col, key_hash)
            .join(hot_keys, hash_col, "left")
            .drop(hash_col)
        )
        return with_counts.withColumn(
            salt_count_col, F.coalesce(salt_count_col, F.lit(1))
        )

    # Salt by input partition ID, which is stable across task retries, unlike a random number.
    salted = with_salt_count(rows).withColumn(
        salt_col, F.spark_partition_id() % F.col(salt_count_col)
    )
    replicated = with_salt_count(lookup).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1))
    )
    # The merge hint stops Spark from auto-broadcasting the lookup based on its small file size.
    joined = salted.drop(salt_count_col).join(
        replicated.drop(salt_count_col).hint("merge"), [*keys, salt_col], how
    )
    return joined.drop(salt_col)


def lookup_join_stored(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` without checkpointing ``lookup``, which must be cheap to read twice."""
    return lookup_join(rows, lookup, on, how, measure_size(lookup))


def compute_salt_counts(
    keys: DataFrame, num_tasks: int | None = None, total: int | None = None
) -> DataFrame:
    """Return the hot keys in a single-column DataFrame and the number of salt buckets for each.

    The bucket counts sum to a small multiple of ``num_tasks`` (by default the number of shuffle
    partitions), which bounds the result size. Pass ``total`` if the row count is known.
    """
    num_tasks = num_tasks or int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = _PARTS_PER_TASK * num_tasks * _SAMPLED_ROWS_PER_PART
    fraction = min(1.0, sample_size / max(keys.count() if total is None else total, 1))
    counts = keys.toDF("key").sample(fraction=fraction, seed=0).groupBy("key").count()
    salt_count = F.ceil(F.col("count") / _SAMPLED_ROWS_PER_PART).cast("int")
    return checkpoint(
        counts.select("key", salt_count.alias("salts")).filter("salts > 1")
    )


def _byte_size_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the size of ``expr`` in bytes."""
    terms = [str(_CELL_OVERHEAD_BYTES)]
    if isinstance(kind, (StringType, BinaryType)):
        terms.append(f"coalesce(octet_length({expr}), 0)")
    elif isinstance(kind, StructType):
        terms += (
            _byte_size_sql(f"{expr}.{identifier(field.name)}", field.dataType)
            for field in kind
        )
    elif isinstance(kind, ArrayType):
        element_size = _byte_size_sql("item", kind.elementType)
        terms.append(
            f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {element_size}), 0)"
        )
    return " + ".join(terms)
