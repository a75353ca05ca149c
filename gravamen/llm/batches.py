"""Helpers for running vectorized code over a text column in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gravamen.functions.sql import identifier
from gravamen.llm.arrays import as_numpy, run_offsets, slices_by_weight
from gravamen.operators.frames import unique_column_name
from gravamen.storage.scratch import checkpoint

CHUNK_BYTES = 4 * 2**20
_ROW_BYTES = 16
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit.

    The default batch has 10,000 texts. Its buffers are allocated off-heap, and the executor
    process retains them long after the stage has finished.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        # Leave headroom: a batch includes the row that exceeds the limit and should fit one chunk.
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES * 15 // 16)


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts of at most ``max_bytes``; a larger text gets its own slice."""
    yield from slices_by_weight(
        as_numpy(pc.fill_null(pc.binary_length(texts), 0)), max_bytes
    )
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers outlive their tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks with a bounded ``text`` size, coalescing small batches."""
    buffer, buffer_bytes = [], 0
    for part in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes)
    ):
        part_bytes = pc.sum(
            pc.binary_length(part["text"]), min_count=0
        ).as_py() + _ROW_BYTES * len(part)
        if buffer and buffer_bytes + part_bytes > max_bytes:
            chunk = pa.concat_batches(buffer)
            buffer = []
            buffer_bytes = 0
            yield chunk
        buffer.append(part)
        buffer_bytes += part_bytes
    if buffer:
        yield pa.concat_batches(buffer)
    release_memory()


def iter_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input must be sorted by ``key_col``.

    For many small groups this is much cheaper than one call into Python per group.
    """
    keyed_parts = (
        (keys[start], batch[start:end])
        for batch in batches
        for keys in [as_numpy(batch[key_col])]
        for start, end in pairwise(run_offsets(keys))
    )
    for _, group in groupby(keyed_parts, itemgetter(0)):
        yield pa.concat_batches([part for _, part in group])
    release_memory()


def iter_group_chunks(
    batches: Iterable, key_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`iter_text_chunks` for batches sorted by ``key_col``, but never splits a group."""
    buffer = []
    for chunk in iter_text_chunks(batches, max_bytes):
        keys = as_numpy(chunk[key_col])
        last_group_start = run_offsets(keys)[-2]
        if last_group_start or (buffer and buffer[-1][key_col][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, chunk[:last_group_start]])
            buffer = []
        buffer.append(chunk[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def pack_passthrough_columns(
    docs: DataFrame, text_col: str, replaced_cols: Sequence[str]
) -> DataFrame:
    """Select ``text`` and a struct ``carried`` of all other columns except ``replaced_cols``."""
    passthrough_df = docs.drop(text_col, *replaced_cols)
    # Parquet can't store an empty struct, so always start with a placeholder field.
    placeholder = F.lit(0).alias(unique_column_name("_", passthrough_df))
    passthrough = F.struct(placeholder, *map(identifier, passthrough_df.columns))
    return docs.select(passthrough.alias("carried"), F.col(text_col).alias("text"))


def unpack_passthrough_columns(rows: DataFrame) -> DataFrame:
    """Select the columns packed by :func:`pack_passthrough_columns`, then the remaining ones."""
    field_names = rows.schema["carried"].dataType.names[1:]
    unpacked_cols = (F.col("carried")[name].alias(name) for name in field_names)
    return rows.select(*unpacked_cols, *rows.drop("carried").columns)


def apply_text_udf(
    docs: DataFrame,
    text_col: str,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name.

    ``compute_fn`` takes a chunk of texts and returns one array per column. Only the text column
    leaves the JVM, and nothing is shuffled.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_batch(texts):
        parts = [pa.array([], pa.struct(fields))]
        for row_slice in iter_text_slices(texts):
            columns = zip(compute_fn(texts[row_slice]), fields, strict=True)
            arrays = [pa.array(values).cast(field.type) for values, field in columns]
            parts.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(parts)

    result_col = unique_column_name("_results", docs)
    result_df = docs.withColumn(
        result_col, F.arrow_udf(compute_batch, return_type)(text_col)
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def sum_counts(
    docs: DataFrame, count_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Apply ``count_fn`` to each chunk of ``docs`` and sum the resulting ``amount`` by ``key``."""

    def compute_partial_sums(batches):
        for chunk in iter_text_chunks(batches):
            keys, amounts = count_fn(chunk)
            yield pa.record_batch(
                {"key": keys.astype(np.int64), "amount": amounts.astype(float)}
            )

    partial_sums = docs.mapInArrow(compute_partial_sums, "key long, amount double")
    return partial_sums.groupBy("key").agg(F.sum("amount").alias("amount"))


def collect_dense_vector(sums: DataFrame, size: int) -> np.ndarray:
    """Collect sums into a dense vector. Keys must be below ``size``, which bounds the row count."""
    table, vector = sums.toArrow(), np.zeros(size)
    vector[as_numpy(table["key"])] = as_numpy(table["amount"])
    return vector


def bounded_sample(
    rows: DataFrame, max_rows: int, *key_cols: str, total: int | None = None
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by hashing ``key_cols``.

    The input is filtered to about ``max_rows`` rows before sorting. Pass ``total`` if the row
    count is already known.
    """
    total = rows.count() if total is None else total
    sample_key = F.xxhash64(F.lit("sample"), *key_cols)
    return (
        rows.where(F.pmod(sample_key, F.lit(max(total, 1))) < max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def sample_distinct_texts(
    rows: DataFrame, max_bytes: int, max_texts: int = 100_000
) -> DataFrame:
    """Return the rows of at most ``max_texts`` distinct texts totalling at most ``max_bytes``.

    If either limit is exceeded, whole texts are sampled deterministically in hash order.
    """
    sample_key = deterministic_uniform(0, "text").alias("draw")
    text_bytes = F.coalesce(F.max(F.octet_length("text")), F.lit(0)).alias("size")
    text_sizes = checkpoint(rows.groupBy(sample_key).agg(text_bytes))
    n_texts, total_bytes = text_sizes.agg(F.count("*"), F.sum("size")).first()
    if n_texts <= max_texts and (total_bytes or 0) <= max_bytes:
        return rows
    candidates = text_sizes.where(
        (F.col("draw") < 2 * max_texts / n_texts) & (F.col("size") <= max_bytes)
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy("draw"))
    ranked = (
        candidates.orderBy("draw")
        .limit(max_texts)
        .withColumn("taken", cumulative_bytes)
    )
    selected_keys = F.broadcast(
        checkpoint(ranked.where(F.col("taken") <= max_bytes).select("draw"))
    )
    return rows.join(selected_keys, sample_key == selected_keys["draw"], "left_semi")


def deterministic_uniform(seed: int, *key_cols: str) -> Column:
    """Return a uniform value in (0, 1) that depends only on the seed and the key columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 12) + 0.5) / float(
        2**52
    )
