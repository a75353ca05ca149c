"""Align two tokenizations of the same texts for cross-tokenizer distillation.

A *shared boundary* is a byte offset where a token ends in both tokenizations. They are found by
divide and conquer: binary search locates one near an interval's midpoint, then both halves are
searched in the same way. An interval with no interior shared boundary is a *group*, and the pair of
tokens that ends it is a *link*. Corpus-wide link counts map token IDs between the vocabularies.

Text is never shuffled. Each distinct word is encoded once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravamen.llm.arrays import (
    as_numpy,
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    slices_by_weight,
)
from gravamen.llm.batches import (
    pack_passthrough_columns,
    sum_counts,
    iter_text_chunks,
    unpack_passthrough_columns,
    apply_text_udf,
)
from gravamen.llm.tokenizer_files import (
    Tokenizer,
    encode_words,
    split_with_prefix_space,
)

# Available alignment output columns and their Spark types.
ALIGNMENT_COLUMNS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_sizes": "array<int>",
    "b_sizes": "array<int>",
    "links": "binary",
    "groups": "string",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
}
_ALIGNMENT_BATCH_WORDS = 2**14


def align_tokens(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    text_col: str = "text",
    columns: Sequence[str] = ("a_ids", "b_ids", "a_sizes", "b_sizes", "links"),
) -> DataFrame:
    """Encode the space-prefixed text with both tokenizers and replace it with ``columns``.

    - ``a_ids``, ``b_ids``: token IDs, excluding special tokens. ``n_a`` and ``n_b`` are the counts.
    - ``a_sizes``, ``b_sizes``: token counts per group. ``n_groups`` is the number of groups.
    - ``groups``: the grouped token IDs as a string, such as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: the A and B token IDs of each link, packed as little-endian 32-bit integers. Spark
      writes and reads this format many times faster than an array.

    A text yields no tokens if it is null or empty, or if either tokenization fails to reproduce its
    bytes. Long texts are aligned in full. Each input row gives one output row, including
    duplicates, and empty input gives empty output. Other columns pass through unless overwritten
    by one of ``columns``.
    """
    if unknown_columns := sorted(set(columns) - ALIGNMENT_COLUMNS.keys()):
        raise ValueError(f"an alignment has no column {', '.join(unknown_columns)}")
    packed_df = pack_passthrough_columns(docs, text_col, columns)
    output_fields = [f"{name} {ALIGNMENT_COLUMNS[name]}" for name in columns]
    schema = ", ".join([packed_df.select("carried").schema.toDDL(), *output_fields])
    return unpack_passthrough_columns(
        packed_df.mapInArrow(partial(_align_batches, a, b, tuple(columns)), schema)
    )


def count_links(aligned_df: DataFrame, links_col: str = "links") -> DataFrame:
    """Return the ``count`` of each linked (``a_id``, ``b_id``) pair and an ``is_best`` flag.

    ``is_best`` marks the most frequent pair per ``b_id``, including ties. Duplicate rows are
    counted separately, nulls are ignored, and empty input gives empty output. When two tokens end
    at the same offset, one is a suffix of the other, so the result size is bounded by the
    vocabularies' total bytes regardless of corpus size.
    """

    def count_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        codes, unique_links = pd.factorize(
            flatten_binary_array(chunk["text"])[0].view("<i8")
        )
        return unique_links, np.bincount(codes)

    counts_df = sum_counts(
        aligned_df.select(F.col(links_col).alias("text")), count_chunk
    ).selectExpr(
        f"int(key % {2**32}) AS a_id",
        "int(shiftright(key, 32)) AS b_id",
        "bigint(amount) AS count",
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts_df.withColumn("is_best", F.col("count") == max_count)


def score_links(
    aligned_df: DataFrame, counts_df: DataFrame, links_col: str = "links"
) -> DataFrame:
    """Add each row's number of best links (``n_best``) and sum of link counts (``count_sum``).

    ``counts_df`` is the output of :func:`count_links`. Its size is bounded, so it is copied to
    every task. Unknown links and nulls score 0. All rows are preserved, including duplicates, and
    empty input gives empty output. Existing columns with either name are overwritten.
    """
    a_ids, b_ids, link_counts, is_best = map(
        as_numpy, counts_df.select("a_id", "b_id", "count", "is_best").toArrow().columns
    )
    link_index = pd.Index(_pack_id_pairs(a_ids, b_ids))
    # Unknown links get index -1, which selects the appended zero.
    lookup_tables = np.append(is_best, False), np.append(link_counts, 0)

    def score_chunk(chunk: pa.Array) -> list[np.ndarray]:
        data, offsets = flatten_binary_array(chunk)
        indices = link_index.get_indexer(data.view("<i8"))
        return [
            np.diff(lengths_to_offsets(table[indices])[offsets // 8])
            for table in lookup_tables
        ]

    return apply_text_udf(
        aligned_df, links_col, score_chunk, "n_best long, count_sum long"
    )


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the last A token and last B token of each group, in order.

    ``*_ends`` hold each token's end byte offset in the concatenated texts, and ``*_offsets`` hold
    each text's first token index. All intervals at the same recursion depth are processed together.
    """
    is_last_a = np.zeros(len(a_ends), bool)
    is_last_b = np.zeros(len(b_ends), bool)
    # Each interval is four token indices: first A, last A, first B and last B.
    text_intervals = np.stack(
        [a_offsets[:-1], a_offsets[1:] - 1, b_offsets[:-1], b_offsets[1:] - 1]
    )
    intervals = text_intervals[:, np.diff(a_offsets) > 0]
    while intervals.size:
        split_indices, a_boundary, b_boundary = _find_boundaries_near_midpoint(
            a_ends, b_ends, intervals
        )
        is_group = np.ones(intervals.shape[1], bool)
        is_group[split_indices] = False
        is_last_a[intervals[1]], is_last_b[intervals[3]] = is_group, is_group
        intervals = intervals.take(np.repeat(split_indices, 2), axis=1)
        intervals[1, ::2], intervals[3, ::2] = a_boundary, b_boundary
        intervals[0, 1::2], intervals[2, 1::2] = a_boundary + 1, b_boundary + 1
    return np.flatnonzero(is_last_a), np.flatnonzero(is_last_b)


def _find_boundaries_near_midpoint(
    a_ends: np.ndarray, b_ends: np.ndarray, intervals: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices of intervals with an interior shared boundary and of the tokens ending there.

    A's token ends are probed outward from the midpoint, doubling the candidates each iteration.
    """
    a_first, a_last, b_first, b_last = intervals
    a_boundary, b_boundary = np.full((2, len(a_first)), -1)
    pending = np.flatnonzero((a_first < a_last) & (b_first < b_last))
    num_probed = 0
    while len(pending):
        probe_ranks = np.arange(2 * num_probed, num_probed - 1, -1)
        low = a_first[pending, None]
        high = a_last[pending, None] - 1
        probe_offsets = (probe_ranks + 1) // 2 * np.where(probe_ranks % 2, 1, -1)
        a_candidates = np.clip((low + high >> 1) + probe_offsets, low, high).ravel()
        target_ends = a_ends[a_candidates]
        b_candidates = np.searchsorted(b_ends, target_ends)
        matches = np.flatnonzero(b_ends[b_candidates] == target_ends)
        # The match nearest each interval's midpoint is assigned last, overwriting the others.
        matched_intervals = pending[matches // len(probe_ranks)]
        a_boundary[matched_intervals], b_boundary[matched_intervals] = (
            a_candidates[matches],
            b_candidates[matches],
        )
        num_probed += len(probe_ranks)
        pending = pending[
            (a_boundary[pending] < 0) & ((high - low).ravel() >= num_probed)
        ]
    split_indices = np.flatnonzero(a_boundary >= 0)
    return split_indices, a_boundary[split_indices], b_boundary[split_indices]


@dataclass(frozen=True)
class _GroupedTokens:
    """Flattened token IDs from one tokenizer, with text and group boundaries.

    Text ``i`` has tokens ``ids[offsets[i]:offsets[i + 1]]``. ``lasts`` holds the index of each
    group's last token.
    """

    ids: np.ndarray
    offsets: np.ndarray
    lasts: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.lasts, prepend=-1).astype(np.int32)


def _align_batches(
    a: Tokenizer,
    b: Tokenizer,
    columns: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode_a, encode_b = a.load(), b.load()
    token_lengths = [
        np.diff(flatten_binary_array(tokenizer.token_bytes)[1]) for tokenizer in (a, b)
    ]
    id_strings = pa.array(
        [f"{token_id}," for token_id in range(max(map(len, token_lengths)))],
        pa.large_string(),
    )
    for chunk in iter_text_chunks(batches):
        words = split_with_prefix_space(
            chunk["text"], a.splits_at_spaces and b.splits_at_spaces
        )
        a_ids, a_is_valid = encode_words(words.distinct, a, encode_a)
        b_ids, b_is_valid = encode_words(words.distinct, b, encode_b)
        is_invalid_word = ~(a_is_valid & b_is_valid)
        for row_slice in slices_by_weight(
            np.diff(words.offsets), _ALIGNMENT_BATCH_WORDS
        ):
            word_offsets = words.offsets[row_slice.start : row_slice.stop + 1]
            word_indices, word_counts = words.slots[
                word_offsets[0] : word_offsets[-1]
            ], np.diff(word_offsets)
            is_valid_text = (
                np.diff(
                    lengths_to_offsets(is_invalid_word[word_indices])[
                        word_offsets - word_offsets[0]
                    ]
                )
                == 0
            )
            word_indices, word_offsets = word_indices[
                np.repeat(is_valid_text, word_counts)
            ], lengths_to_offsets(word_counts * is_valid_text)

            ids, word_token_offsets = zip(
                *(
                    flatten_list_array(encoded.take(word_indices))
                    for encoded in (a_ids, b_ids)
                )
            )
            offsets = [
                token_offsets[word_offsets] for token_offsets in word_token_offsets
            ]
            ends = [
                np.cumsum(lengths[token_ids])
                for lengths, token_ids in zip(token_lengths, ids)
            ]
            grouped_tokens = map(
                _GroupedTokens, ids, offsets, find_shared_boundaries(*ends, *offsets)
            )
            output_columns = _build_output_columns(*grouped_tokens, columns, id_strings)
            yield pa.record_batch(
                {"carried": chunk["carried"][row_slice], **output_columns}
            )


def _build_output_columns(
    a: _GroupedTokens, b: _GroupedTokens, columns: Sequence[str], id_strings: pa.Array
) -> dict[str, object]:
    group_offsets = np.searchsorted(a.lasts, a.offsets)
    links = _pack_id_pairs(a.ids[a.lasts], b.ids[b.lasts])
    builders = {
        "a_ids": lambda: build_list_array(a.ids, a.offsets),
        "b_ids": lambda: build_list_array(b.ids, b.offsets),
        "a_sizes": lambda: build_list_array(a.sizes(), group_offsets),
        "b_sizes": lambda: build_list_array(b.sizes(), group_offsets),
        "links": lambda: build_binary_array(links, 8 * group_offsets).cast(pa.binary()),
        "groups": lambda: _format_groups(a, b, id_strings),
        "n_a": lambda: np.diff(a.offsets),
        "n_b": lambda: np.diff(b.offsets),
        "n_groups": lambda: np.diff(group_offsets),
    }
    return {name: builders[name]() for name in columns}


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return np.column_stack([a_ids, b_ids]).astype("<i4").view("<i8").ravel()


def _format_groups(
    a: _GroupedTokens, b: _GroupedTokens, id_strings: pa.Array
) -> pa.Array:
    """Format each text's groups as a string such as ``a1,a2|b1;a3|b2,b3``.

    Each ID has a trailing comma, which is replaced with ``|`` after a group's last A token and
    with ``;`` after its last B token.
    """
    sizes = np.column_stack([a.sizes(), b.sizes()]).ravel()
    is_b = np.repeat(np.tile([False, True], len(a.lasts)), sizes)
    ids = np.empty(len(is_b), np.int32)
    ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = a.ids, b.ids
    data, offsets = flatten_binary_array(id_strings.take(ids))
    data = data.copy()
    delimiter_positions = offsets[np.cumsum(sizes)] - 1
    data[delimiter_positions[::2]], data[delimiter_positions[1::2]] = ord("|"), ord(";")
    return pc.ascii_rtrim(
        build_binary_array(data, offsets[a.offsets + b.offsets]).cast(pa.string()), ";"
    )
