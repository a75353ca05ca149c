"""Content-defined chunking that sends equal strings to the same suffix array partition.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the smallest
hash of its k-grams, where k is a third of that length. Consecutive windows with the same anchor
form a *run* (Roberts et al., 2004). Equal windows have equal anchors, so a run whose anchor is
unique contains no repeat.

If all runs of an anchor share the same first window and preceding byte, every repeat in them
extends to the left. Any other repeated anchor is a *junction*, the only place a maximal repeat can
start. A *piece* is a junction's run plus the following text, as far as that text may repeat.
"""

from __future__ import annotations

import numpy as np

from gravamen.llm.arrays import positions_in_runs, mix64

# Sentinel context, treated as distinct from the context of every other run.
NO_CONTEXT = 0
_HASH_CHUNK_BYTES = 2**14
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each substring of ``length`` bytes in ``data``."""
    width = min(length, 8)
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    hashes = mix64(~words & np.uint64(256**width - 1))
    while width < length:
        step = min(width, length - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2 * width + 1, 2**64))
            + hashes[step:]
        )
        width += step
    return hashes[: max(len(data) - length + 1, 0)]


def find_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> dict[str, np.ndarray]:
    """Return the runs, in order, of the texts in ``data`` delimited by ``offsets``.

    A run's windows start in the range [``start``, ``end``). Its ``context`` is a hash of the first
    window and the preceding byte. The context is ``NO_CONTEXT`` at the start of a text or if the
    run ``is_periodic``, meaning its anchor recurs within it and it may repeat itself.
    """
    kgram_size = max(1, window_size // 3)
    n_kgrams = window_size - kgram_size + 1
    starts = [np.zeros(0, np.int64)]
    periodic_runs = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    contexts = [np.zeros(0, np.uint64)]
    n_runs = 0
    # Prepend a byte so that index i of a chunk is the window before the one at ``chunk_start + i``.
    padded = np.append(np.uint8(0), data)

    def filter_in_bounds(positions: np.ndarray) -> np.ndarray:
        return positions[
            positions + window_size
            <= offsets[np.searchsorted(offsets, positions, "right")]
        ]

    for chunk_start in range(0, len(data) - window_size + 1, _HASH_CHUNK_BYTES):
        hashes = hash_substrings(
            padded[chunk_start : chunk_start + _HASH_CHUNK_BYTES + window_size],
            kgram_size,
        )
        min_hashes = _sliding_minima(hashes, n_kgrams)
        is_start = min_hashes[1:] != min_hashes[:-1]
        lo, hi = np.searchsorted(offsets, [chunk_start, chunk_start + len(is_start)])
        is_start[offsets[lo:hi] - chunk_start] = True
        run_starts = filter_in_bounds(chunk_start + np.flatnonzero(is_start))
        context = np.zeros(len(run_starts), np.uint64)
        for shift in (*range(0, n_kgrams, kgram_size), n_kgrams):
            context = mix64(context + hashes[run_starts - chunk_start + shift])
        recurrences = filter_in_bounds(
            chunk_start
            + np.flatnonzero((hashes[n_kgrams:] == min_hashes[:-1]) & ~is_start)
        )
        periodic_runs.append(
            n_runs + np.unique(np.searchsorted(run_starts, recurrences)) - 1
        )
        n_runs += len(run_starts)
        starts.append(run_starts)
        anchors.append(min_hashes[run_starts - chunk_start + 1])
        contexts.append(context | 1)

    start = np.concatenate(starts)
    is_periodic = np.zeros(n_runs, bool)
    is_periodic[np.concatenate(periodic_runs)] = True
    next_text_idx = np.searchsorted(offsets, start, "right")
    context = np.concatenate(contexts).view(np.int64)
    return {
        "anchor": np.concatenate(anchors).view(np.int64),
        "context": np.where(
            is_periodic | (offsets[next_text_idx - 1] == start), NO_CONTEXT, context
        ),
        "is_periodic": is_periodic,
        "start": start,
        "end": np.minimum(
            np.append(start[1:], len(data)), offsets[next_text_idx] - window_size + 1
        ),
    }


def compute_piece_boundaries(
    start: np.ndarray, end: np.ndarray, is_junction: np.ndarray, max_junctions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window end and continuation flag, one per junction in the repeated runs.

    A piece ends with its contiguous segment of runs or is truncated after ``max_junctions``
    junctions, which keeps the total length linear. The piece that starts at a truncation point
    continues the truncated repeats.
    """
    is_gap = start[1:] != end[:-1]
    segment_ids = np.append(0, np.cumsum(is_gap))[is_junction]
    piece_end = end[np.append(is_gap, True)][segment_ids]
    piece_end[:-max_junctions] = np.minimum(
        piece_end[:-max_junctions], start[is_junction][max_junctions:]
    )
    return piece_end, positions_in_runs(segment_ids) >= max_junctions


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
