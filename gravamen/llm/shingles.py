"""Word shingle sets for texts, and pairwise set overlaps computed within a single task.

Each set is stored as a sorted list of 64-bit shingle hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gravamen.llm.arrays import (
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    mix64,
)
from gravamen.llm.words import split_words

_MAX_PRODUCT_CELLS = 2**21
# Elements shared by at most this fraction of set pairs are counted per pair, not by matrix product.
_SPARSE_THRESHOLD = 1 / 1024


@dataclass(frozen=True)
class SetArray:
    """A ragged array of sets, where set ``i`` is ``elements[offsets[i]:offsets[i + 1]]``."""

    elements: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> SetArray:
        return SetArray(*flatten_list_array(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        return build_list_array(self.elements, self.offsets)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set. Equal sets have equal hashes."""
        bounds = zip(self.offsets, self.offsets[1:])
        return [
            xxhash.xxh3_128_digest(self.elements[start:end]) for start, end in bounds
        ]

    def without_repeats(self) -> SetArray:
        is_first = run_start_mask(
            self.elements, offsets_to_parent_indices(self.offsets)
        )
        return SetArray(
            self.elements[is_first], lengths_to_offsets(is_first)[self.offsets]
        )


def shingle_sets(texts: pa.Array, size: int) -> SetArray:
    """Return the distinct ``size``-word shingles of each text, after ASCII lowercasing.

    A shorter text produces a single shingle of all its words. A text without words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that short texts still fill a whole shingle.
    starts = words.offsets[:-1] + (size - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.slots) + (size - 1) * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.slots)) + (size - 1) * words.owners()] = words.hashes()[
        words.slots
    ]
    window_hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for start in range(0, len(window_hashes), 2**15):
        chunk = window_hashes[start : start + 2**15]
        for offset in range(size):
            chunk[:] = mix64(
                chunk + padded[start + offset : start + offset + len(chunk)]
            )

    n_shingles = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    signed_hashes = window_hashes.view(np.int64)
    shingles = [
        np.sort(signed_hashes[start : start + count])
        for start, count in zip(starts, n_shingles)
    ]
    return SetArray(
        np.concatenate([signed_hashes[:0], *shingles]), lengths_to_offsets(n_shingles)
    ).without_repeats()


def intersection_sizes(left: SetArray, right: SetArray) -> np.ndarray:
    """Return the exact intersection size for every pair of left and right sets."""
    shape = len(left), len(right)
    codes, uniques = pd.factorize(np.concatenate([left.elements, right.elements]))
    codes_by_side = np.split(codes, [len(left.elements)])
    set_ids_by_side = offsets_to_parent_indices(
        left.offsets
    ), offsets_to_parent_indices(right.offsets)
    left_counts, right_counts = (
        np.bincount(side_codes, minlength=len(uniques)) for side_codes in codes_by_side
    )
    pair_counts = left_counts * right_counts
    is_dense = pair_counts > _SPARSE_THRESHOLD * shape[0] * shape[1]
    sizes = np.zeros(shape, np.int64)

    column_idx = np.cumsum(is_dense) - 1
    chunk_size = max(1, _MAX_PRODUCT_CELLS // max(*shape, 1))
    for start in range(0, is_dense.sum(), chunk_size):
        is_in_chunk = (
            is_dense & (column_idx >= start) & (column_idx < start + chunk_size)
        )
        indicators = [
            np.zeros((n_sets, is_in_chunk.sum()), np.float32) for n_sets in shape
        ]
        for matrix, side_codes, set_ids in zip(
            indicators, codes_by_side, set_ids_by_side
        ):
            selected = is_in_chunk[side_codes]
            matrix[set_ids[selected], column_idx[side_codes[selected]] - start] = 1
        sizes += (indicators[0] @ indicators[1].T).astype(np.int64)

    is_sparse = (pair_counts > 0) & ~is_dense
    if is_sparse.any():
        probe_idx, build_idx = (
            np.flatnonzero(is_sparse[side_codes]) for side_codes in codes_by_side
        )
        build_idx = build_idx[np.argsort(codes_by_side[1][build_idx])]
        inverted_index = build_list_array(
            set_ids_by_side[1][build_idx], lengths_to_offsets(right_counts * is_sparse)
        )
        for start in range(0, len(probe_idx), chunk_size):
            selected = probe_idx[start : start + chunk_size]
            right_ids, offsets = flatten_list_array(
                inverted_index.take(codes_by_side[0][selected])
            )
            left_ids = set_ids_by_side[0][selected][offsets_to_parent_indices(offsets)]
            np.add.at(sizes.ravel(), left_ids * shape[1] + right_ids, 1)
    return sizes


def intersection_and_union_sizes(
    left: SetArray, right: SetArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of left and right sets."""
    intersections = intersection_sizes(left, right)
    return intersections, left.sizes()[:, None] + right.sizes() - intersections
