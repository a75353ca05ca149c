"""Serialise arrays to single compressed binary values, for rows that bundle many small items."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from gravamen.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
)

# Values below _SMALL take one byte; the remaining byte values encode the range of a larger value.
_SMALL, _LAST_RANGE = 128, 127


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative 32-bit integers, approaching their entropy if most are small."""
    if not len(values):
        return b""
    is_large = values >= _SMALL
    ranges, low_bytes = np.divmod(values[is_large] - _SMALL, 256)
    lead_bytes = values.astype(np.uint8)
    lead_bytes[is_large] = _SMALL + np.minimum(ranges, _LAST_RANGE)
    overflow = pack_integers(ranges[ranges >= _LAST_RANGE] - _LAST_RANGE)
    return _pack_pair(
        _compress(lead_bytes),
        _pack_pair(_compress(low_bytes.astype(np.uint8)), overflow),
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    if not packed:
        return np.zeros(0, np.int32)
    lead_bytes, rest = _unpack_pair(packed)
    low_bytes, overflow = _unpack_pair(rest)
    values = _decompress(lead_bytes).astype(np.int32)
    is_large = values >= _SMALL
    ranges = values[is_large] - _SMALL
    ranges[ranges == _LAST_RANGE] += unpack_integers(overflow)
    values[is_large] = _SMALL + 256 * ranges + _decompress(low_bytes)
    return values


def pack_by_frequency(indices: np.ndarray) -> bytes:
    """Compress indices with a skewed distribution by encoding each as its frequency rank."""
    counts = np.bincount(indices)
    ranks = np.argsort(np.argsort(-counts, kind="stable")).astype(np.int32)
    return _pack_pair(pack_integers(counts), pack_integers(ranks[indices]))


def unpack_by_frequency(packed: bytes) -> np.ndarray:
    counts, ranks = map(unpack_integers, _unpack_pair(packed))
    return np.argsort(-counts, kind="stable").astype(np.int32)[ranks]


def pack_binaries(values: pa.Array) -> bytes:
    data, offsets = flatten_binary_array(values)
    return _pack_pair(pack_integers(np.diff(offsets)), _compress(data))


def unpack_binaries(packed: bytes) -> pa.Array:
    lengths, data = _unpack_pair(packed)
    return build_binary_array(
        _decompress(data), lengths_to_offsets(unpack_integers(lengths))
    )


def pack_lists(values: pa.Array) -> bytes:
    elements, offsets = flatten_list_array(values)
    return _pack_pair(pack_integers(np.diff(offsets)), pack_integers(elements))


def unpack_lists(packed: bytes) -> pa.Array:
    lengths, elements = map(unpack_integers, _unpack_pair(packed))
    return build_list_array(elements, lengths_to_offsets(lengths))


def _compress(data: np.ndarray) -> bytes:
    return zstandard.compress(data.tobytes(), 1)


def _decompress(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8)


def _pack_pair(first: bytes, second: bytes) -> bytes:
    return len(first).to_bytes(4, "little") + first + second


def _unpack_pair(packed: bytes) -> tuple[bytes, bytes]:
    end = 4 + int.from_bytes(packed[:4], "little")
    return packed[4:end], packed[end:]
