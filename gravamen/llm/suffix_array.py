"""Maximal repeat detection using enhanced suffix arrays and their LCP interval trees.

Suffixes that share a prefix form an interval of the suffix array. The intervals whose prefix can't
be extended to the right form the longest common prefix (LCP) interval tree, which a single
stack-based scan traverses bottom-up (Abouelhoda et al., 2004). Such a prefix is a maximal repeat if
it is also left-diverse, meaning that its occurrences are not all preceded by the same byte. Its
interval then lists all of those occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gravamen.llm.arrays import (
    as_numpy,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slices_by_weight,
)
from gravamen.storage.scratch import Materializer

# Sentinel distinct from every byte, used at the start of a text or when preceding bytes differ.
LEFT_DIVERSE = 256
REPEAT_COLUMNS = "repeat_id binary, length long, n_occurrences long"


@dataclass(frozen=True)
class LcpIntervalTree:
    """The LCP intervals of ``suffixes`` that meet a minimum prefix length, in post-order.

    Interval ``i`` has a common prefix of ``depth[i]`` bytes and spans ``first[i]:end[i]``. It
    represents ``copies[i]`` occurrences in the texts, all preceded by the byte ``left[i]``.
    """

    suffixes: Sequence[bytes]
    depth: np.ndarray
    first: np.ndarray
    end: np.ndarray
    left: np.ndarray
    copies: np.ndarray

    @staticmethod
    def scan(
        suffixes: Sequence[bytes],
        left_bytes: np.ndarray,
        counts: np.ndarray,
        min_length: int,
    ) -> LcpIntervalTree:
        """Build the tree from sorted suffixes, their preceding bytes and occurrence counts."""
        lcp_array = [*(_common_prefix_length(*pair) for pair in pairwise(suffixes)), 0]
        # Each stack entry is an open interval: [depth, first suffix, left byte, running count].
        stack, closed = [[0, 0, LEFT_DIVERSE, 0]], []

        def push_or_merge(depth: int, first: int, byte: int, count: int) -> None:
            top = stack[-1]
            if top[0] < depth:
                stack.append([depth, first, byte, count])
            else:
                top[2], top[3] = byte if byte == top[2] else LEFT_DIVERSE, top[
                    3
                ] + count

        entries = zip(suffixes, left_bytes.tolist(), counts.tolist(), lcp_array)
        for rank, (suffix, byte, count, lcp) in enumerate(entries):
            push_or_merge(len(suffix), rank, byte, count)
            lcp = lcp if lcp >= min_length else 0
            while stack[-1][0] > lcp:
                depth, first, byte, count = stack.pop()
                closed += depth, first, rank + 1, byte, count
                push_or_merge(lcp, first, byte, count)
        return LcpIntervalTree(suffixes, *np.array(closed, np.int64).reshape(-1, 5).T)

    def is_maximal_repeat(self) -> np.ndarray:
        return (self.left == LEFT_DIVERSE) & (self.copies > 1)

    def members(self, mask: np.ndarray, nested: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return (suffix rank, enclosing interval) pairs for the intervals selected by ``mask``.

        With ``nested``, a suffix is paired with all such intervals; otherwise only the deepest.
        """
        intervals = np.flatnonzero(mask)
        if nested:
            offsets = lengths_to_offsets(self.end[intervals] - self.first[intervals])
            parent_idx = offsets_to_parent_indices(offsets)
            ranks = (
                np.arange(len(parent_idx))
                + (self.first[intervals] - offsets[:-1])[parent_idx]
            )
            return ranks, intervals[parent_idx]
        deepest = np.full(len(self.suffixes), -1)
        for interval in intervals[::-1]:
            deepest[self.first[interval] : self.end[interval]] = interval
        return np.flatnonzero(deepest >= 0), deepest[deepest >= 0]

    def prefixes(self, intervals: np.ndarray) -> Iterator[bytes]:
        ranks_and_depths = zip(
            self.first[intervals].tolist(), self.depth[intervals].tolist()
        )
        return (self.suffixes[rank][:depth] for rank, depth in ranks_and_depths)

    def describe(self, intervals: np.ndarray) -> dict[str, object]:
        """Return ``REPEAT_COLUMNS`` per interval. A repeat's ID is a 128-bit hash of its bytes."""
        unique_intervals, inverse = np.unique(intervals, return_inverse=True)
        repeat_ids = pa.array(
            map(xxhash.xxh3_128_digest, self.prefixes(unique_intervals)), pa.binary()
        )
        length = self.depth[intervals]
        count = self.copies[intervals]
        return {
            "repeat_id": repeat_ids.take(inverse),
            "length": length,
            "n_occurrences": count,
        }


@dataclass(frozen=True)
class BlockSize:
    """The size limit for a single scan, in rows and in bytes of text."""

    rows: int
    bytes: int

    def share(self, lengths):
        """Return the fraction of a block that a text of each length occupies."""
        return 1 / self.rows + lengths / self.bytes


def find_maximal_repeats(
    suffixes: DataFrame,
    min_length: int,
    nested: bool,
    block: BlockSize,
    materialize: Materializer,
) -> DataFrame:
    """Find the maximal repeats in a suffix array of any size, as ``suffix`` and ``REPEAT_COLUMNS``.

    ``suffixes`` is a materialized table with a unique ``suffix`` key, ``text``, ``left`` and
    ``copies``. Spark sorts the suffixes, and each sorted block is scanned independently. An interval
    that touches a block boundary may extend past it, so the suffixes directly under it are
    represented by one *proxy* suffix. The few proxies are processed recursively, and their repeats
    are joined back to the suffixes they represent.
    """
    id_type = suffixes.schema["suffix"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"suffix {id_type}, {REPEAT_COLUMNS}, proxy {id_type}, text binary, left int, copies long"
    )
    scan = partial(_scan_blocks, min_length, nested, to_arrow_schema(schema))
    output_cols = schema.names[:4]
    if (suffixes.agg(F.sum(block.share(F.length("text")))).first()[0] or 0) <= 1:
        single_partition = suffixes.coalesce(1).sortWithinPartitions("text")
        return single_partition.mapInArrow(partial(scan, None), schema).select(
            output_cols
        )

    scanned = materialize(
        suffixes.orderBy("text", "suffix").mapInArrow(partial(scan, block), schema)
    )
    proxies = scanned.where("text IS NOT NULL").select(suffixes.columns)
    # Double the block size so the recursion ends even if nearly every suffix needs its own proxy.
    larger_block = BlockSize(2 * block.rows, 2 * block.bytes)
    proxy_repeats = find_maximal_repeats(
        proxies, min_length, nested, larger_block, materialize
    )
    suffix_to_proxy = scanned.where("proxy IS NOT NULL").select("suffix", "proxy")
    boundary_repeats = suffix_to_proxy.join(
        proxy_repeats.withColumnRenamed("suffix", "proxy"), "proxy"
    )
    return (
        scanned.where("length IS NOT NULL")
        .select(output_cols)
        .union(boundary_repeats.select(output_cols))
    )


def _scan_blocks(
    min_length: int,
    nested: bool,
    schema: pa.Schema,
    block: BlockSize | None,
    batches: Iterable,
) -> Iterator[pa.RecordBatch]:
    """Scan each block, yielding suffix-to-repeat rows, suffix-to-proxy rows and proxy rows."""

    def build_batch(**columns) -> pa.RecordBatch:
        n_rows = len(columns["suffix"])
        all_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in schema
        } | columns
        return pa.record_batch(all_columns).cast(schema)

    for batch in _rebatch_into_blocks(batches, block):
        suffix_ids = batch["suffix"]
        left_bytes = as_numpy(batch["left"])
        counts = as_numpy(batch["copies"])
        tree = LcpIntervalTree.scan(
            batch["text"].to_pylist(), left_bytes, counts, min_length
        )
        touches_boundary = ((tree.first == 0) | (tree.end == len(batch))) & (
            block is not None
        )
        ranks, intervals = tree.members(
            tree.is_maximal_repeat() & ~touches_boundary, nested
        )
        yield build_batch(suffix=suffix_ids.take(ranks), **tree.describe(intervals))

        ranks, intervals = tree.members(touches_boundary, nested=False)
        intervals, first_idx, inverse = np.unique(
            intervals, return_index=True, return_inverse=True
        )
        proxy_ids = suffix_ids.take(ranks[first_idx])
        yield build_batch(suffix=suffix_ids.take(ranks), proxy=proxy_ids.take(inverse))
        yield build_batch(
            suffix=proxy_ids,
            text=pa.array(tree.prefixes(intervals), pa.binary()),
            left=tree.left[intervals],
            copies=np.bincount(inverse, counts[ranks]),
        )


def _rebatch_into_blocks(
    batches: Iterable, block: BlockSize | None
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows into batches of up to about one block, or one batch if it is None."""
    buffered, buffered_weight = [], 0.0
    for batch in batches:
        lengths = as_numpy(pc.binary_length(batch["text"]))
        weights = (
            (block.share(lengths) * block.bytes).astype(int) if block else 0 * lengths
        )
        limit = block.bytes if block else 1
        for row_slice in slices_by_weight(weights, limit):
            buffered.append(batch[row_slice])
            buffered_weight += weights[row_slice].sum()
            if 2 * buffered_weight > limit:
                yield pa.concat_batches(buffered)
                buffered, buffered_weight = [], 0.0
    if buffered:
        yield pa.concat_batches(buffered)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the common prefix of two suffixes. Requires ``left <= right``."""
    if right.startswith(left):
        return len(left)
    size = min(len(left), len(right))
    return int(
        (np.frombuffer(left, "u1", size) != np.frombuffer(right, "u1", size)).argmax()
    )
