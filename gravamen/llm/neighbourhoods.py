"""Prefix filtering to select candidate documents for the Jaccard similarity join.

Unrelated documents share no shingles and are at distance 1 from each other and from every pivot,
so the triangle inequality cannot prune them. The initial regions are therefore derived from the
shingles: each shingle's region id is the id of the first set that contains it.

Order all shingles by ascending frequency. If two sets have a similarity of at least t, their first
shared shingle is among the first ``n - ceil(t n) + 1`` of each, where n is the set's size
(Chaudhuri et al., 2006). Each set is assigned to the regions of its prefix shingles, so similar
sets always share a region. Common passages sort last and rarely appear in a prefix, and most sets
are not assigned to any region.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravamen.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    offsets_to_parent_indices,
    run_offsets,
    run_start_mask,
)
from gravamen.llm.batches import iter_groups, iter_text_chunks
from gravamen.llm.routes import ShuffleRoute
from gravamen.llm.shingles import shingle_sets

_SHINGLES_PER_BUCKET = 2**21
_BUNDLE_SCHEMA = "bucket int, tags binary, counts binary, keys binary"


def fingerprint_prefix(fingerprint: str) -> Column:
    """Return the first 56 bits of a fingerprint, used as the set id when counting shingles."""
    return F.conv(F.hex(F.substring(fingerprint, 1, 7)), 16, 10).cast("long")


def assign_initial_regions(
    texts: DataFrame,
    sets: DataFrame,
    shingle_size: int,
    threshold_percent: int,
    max_bundles: int,
) -> DataFrame:
    """Return the rows of ``sets`` assigned to any region, with a sorted ``regions`` array.

    ``sets`` has one materialised row per distinct shingle set in ``texts``, with ``fingerprint``
    and ``n_shingles`` columns.
    """
    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    route = ShuffleRoute.to(
        max(total_shingles // _SHINGLES_PER_BUCKET + 1, 2 * parallelism), max_bundles
    )
    bundles = texts.mapInArrow(
        partial(_emit_shingle_bundles, shingle_size, route), _BUNDLE_SCHEMA
    )
    for hop in range(1, route.hops):
        shuffled = bundles.repartition(route.buckets, "bucket").sortWithinPartitions(
            "bucket"
        )
        bundles = shuffled.mapInArrow(
            partial(_forward_bundles, route, hop), _BUNDLE_SCHEMA
        )
    shared_counts = (
        bundles.repartition(route.buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _count_shingle_frequencies,
            "tag long, holders long, region long, shingles long",
        )
        .repartition("tag")
        .groupBy("tag", "holders", "region")
        .agg(F.sum("shingles").alias("shingles"))
    )
    frequency_window = Window.partitionBy("tag").orderBy(
        F.desc("holders"), F.desc("region")
    )
    cumulative_counts = shared_counts.withColumn(
        "reached", F.sum("shingles").over(frequency_window)
    )
    # A shingle is in the prefix if ceil(t n) shingles, including itself, are at least as frequent.
    return (
        cumulative_counts.join(
            sets.withColumn("tag", fingerprint_prefix("fingerprint")).hint("merge"),
            "tag",
        )
        .where(100 * F.col("reached") >= threshold_percent * F.col("n_shingles"))
        .groupBy("tag", *sets.columns)
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
        .drop("tag")
    )


def _emit_shingle_bundles(
    shingle_size: int, route: ShuffleRoute, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], shingle_size)
        set_ids = np.array(
            [int.from_bytes(digest[:7]) for digest in sets.fingerprints()], np.int64
        )
        yield _partition_shingles(
            set_ids,
            sets.sizes(),
            sets.elements.view(np.uint64),
            route,
            route.start(set_ids),
            0,
        )


def _forward_bundles(
    route: ShuffleRoute, hop: int, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    for bundles in iter_groups(batches, "bucket"):
        merged = _unpack_bundles(pa.table(bundles), np.uint64)
        yield _partition_shingles(*merged, route, bundles["bucket"][0].as_py(), hop)


def _partition_shingles(
    set_ids: np.ndarray,
    counts: np.ndarray,
    hashes: np.ndarray,
    route: ShuffleRoute,
    bucket_id: int,
    hop: int,
) -> pa.RecordBatch:
    """Deduplicate sets and partition their shingles into one bundle per destination bucket.

    The upper 32 bits of each hash determine its route. The last hop needs only the lower 32 bits.
    """
    set_indices = np.repeat(np.arange(len(set_ids)), counts)
    is_first_occurrence = ~pd.Index(set_ids).duplicated()[set_indices]
    set_indices = set_indices[is_first_occurrence]
    hashes = hashes[is_first_occurrence]
    digits = route.digits((hashes >> 32).astype(np.uint32), hop)
    order = np.argsort(digits, kind="stable")
    digits = digits[order]
    set_indices = set_indices[order]
    keys = hashes[order].astype(np.uint32 if hop + 1 == route.hops else np.uint64)
    set_offsets = run_offsets(digits, set_indices)
    bucket_offsets = run_offsets(digits)
    bucket_run_offsets = np.searchsorted(set_offsets, bucket_offsets)
    columns = {
        "bucket": route.onward(bucket_id, digits[bucket_offsets[:-1]]),
        "tags": build_binary_array(
            set_ids[set_indices[set_offsets[:-1]]], 8 * bucket_run_offsets
        ).cast(pa.binary()),
        "counts": build_binary_array(
            np.diff(set_offsets).astype(np.int32), 4 * bucket_run_offsets
        ).cast(pa.binary()),
        "keys": build_binary_array(keys, keys.itemsize * bucket_offsets).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _unpack_bundles(bundles: pa.Table, key_dtype: type) -> Iterator[np.ndarray]:
    for name, dtype in (("tags", np.int64), ("counts", np.int32), ("keys", key_dtype)):
        yield flatten_binary_array(bundles[name].combine_chunks())[0].view(dtype)


def _count_shingle_frequencies(bucket: pa.Table) -> pa.Table:
    """Count each set's shared shingles in this bucket by frequency (``holders``) and region.

    Shingles with colliding keys are treated as one shingle that occurs in every set containing
    either. This only changes their position in the ordering, which is still the same for all sets.
    """
    set_ids, counts, keys = _unpack_bundles(bucket, np.uint32)
    unique_ids, first_indices, inverse = np.unique(
        set_ids, return_index=True, return_inverse=True
    )
    is_first_occurrence = np.repeat(
        first_indices[inverse] == np.arange(len(set_ids)), counts
    )
    postings = np.sort(
        (keys.astype(np.int64) << 31 | np.repeat(inverse, counts))[is_first_occurrence]
    )
    lengths = np.diff(run_offsets(postings >> 31))
    postings = postings[np.repeat(lengths > 1, lengths)]
    key_offsets = run_offsets(postings >> 31)
    set_indices = postings & 2**31 - 1
    key_indices = offsets_to_parent_indices(key_offsets)
    frequencies = np.bincount(key_indices[run_start_mask(postings)])[key_indices]
    occurrences = pa.table(
        {
            "tag": unique_ids[set_indices],
            "holders": frequencies,
            "region": unique_ids[set_indices[key_offsets[key_indices]]],
        }
    )
    aggregated = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return aggregated.rename_columns({"count_all": "shingles"}).sort_by("tag")
