"""Deterministic uniform sampling with an exact sample size (bottom-k sampling).

A sample consists of the rows whose IDs have the smallest seeded hashes. It is independent of row
order, partitioning and task retries, and batch samples merge into the sample of the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gravamen.errors import GateFailed
from gravamen.functions.keys import sample_key
from gravamen.operators.dedup import first_per_key

DEFAULT_SEED = 42

# A top-k sends up to k rows from every task to a single task, so it only suits small samples.
MAX_TOP_K = 1_000
_KEY_DIGITS = 32
_DIGITS_PER_PASS = 3


def sample_at_most(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows of ``df``, or all rows if it has fewer, and add ``sample_key``.

    ``key`` must be unique. Large samples find a cutoff key and filter on it, which avoids sorting
    or shuffling the rows but scans the key column a few times.
    """
    if size < 0:
        raise ValueError("a sample size can't be negative")
    keyed = df.withColumn("sample_key", sample_key(key, seed))
    if size <= MAX_TOP_K:
        return keyed.orderBy("sample_key", key).limit(size)
    cutoff = _nth_smallest(keyed.select("sample_key", key), size)
    if cutoff is None:
        return keyed
    sample_hash = F.col("sample_key")
    return keyed.filter(
        (sample_hash < cutoff[0])
        | ((sample_hash == cutoff[0]) & (F.col(key) <= cutoff[1]))
    )


def sample_exact(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows by unique ``key``; raise ``GateFailed`` if too few exist."""
    available = df.count()
    if available < size:
        raise GateFailed(f"{size} rows were asked for, but only {available} exist")
    return sample_at_most(df, key, size, seed)


def merge_samples(
    sample: DataFrame,
    batch: DataFrame,
    key: str,
    order: Sequence[str],
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Merge a new batch into the running sample without rereading earlier batches.

    ``batch`` may contain duplicate keys; the first row by ``order`` is kept for each.
    """
    current_size, max_key = sample.agg(F.count("*"), F.max("sample_key")).first()
    if current_size >= size:
        # Keys above a full sample's maximum can't be selected; pruning them avoids most of the shuffle.
        batch = batch.filter(sample_key(key, seed) <= max_key)
    candidates = sample.drop("sample_key").unionByName(batch)
    return sample_at_most(first_per_key(candidates, [key], order), key, size, seed)


def _nth_smallest(keys: DataFrame, n: int) -> Row | None:
    """Return the n-th row in key order, or None if there are fewer than ``n`` rows.

    Uses radix selection: each pass counts keys by their next three hex digits and keeps only the
    bucket containing the n-th key. Three passes narrow a trillion keys to about fifteen.
    """
    for prefix_length in range(_DIGITS_PER_PASS, _KEY_DIGITS, _DIGITS_PER_PASS):
        buckets = (
            keys.groupBy(F.substring("sample_key", 1, prefix_length)).count().collect()
        )
        for prefix, count in sorted(buckets):
            if n <= count:
                break
            n -= count
        else:
            return None
        keys = keys.filter(F.col("sample_key").startswith(prefix))
        if n <= MAX_TOP_K:
            break
    return keys.orderBy(*keys.columns).take(n)[-1]
