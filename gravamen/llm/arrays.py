"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it in any of ``keys``."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal ``keys``."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def positions_in_runs(key: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, in its run of equal keys."""
    offsets = run_offsets(key)
    return np.arange(len(key)) - np.repeat(offsets[:-1], np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """As ``np.unique``, but much faster on integers that seldom repeat."""
    values = np.sort(values, axis=None)
    return values[run_start_mask(values)]


def sum_by_key(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the total amount of each."""
    distinct, groups = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(groups, amounts, len(distinct))


def mix64(values: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: a one-to-one mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``; a heavier element gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. Null is empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of lists end to end, and their offsets. Null is empty."""
    lengths = as_numpy(pc.fill_null(pc.list_value_length(values), 0))
    return as_numpy(pc.list_flatten(values)), lengths_to_offsets(lengths)


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
