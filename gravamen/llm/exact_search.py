"""Exact top-k vector search with coarse-to-fine pruning on segment statistics.

If two vectors are split into segments of length l, their squared distance is at least the sum over
the segments of ``l * ((mean_x - mean_y)**2 + (sd_x - sd_y)**2)``, and shorter segments give a
tighter bound (Hwang et al., 2012). Since ``2 <x, y> = |x|**2 + |y|**2 - |x - y|**2``, this also
gives an upper bound on the inner product. Each level filters the candidate pairs from the previous
level, and the pairs that pass the last level are scored exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gravamen.llm.vectors import (
    BestMatches,
    paired_dot_products,
    search_tiles,
    select_valid_vectors,
)
from gravamen.storage.scratch import checkpoint

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

_BOUND_CELLS = 2**18
# Above this density of candidate pairs, one matrix product is cheaper than per-pair dot products.
_DENSE_SHARE = 1 / 32
# Tolerance on the bounds, relative to the vectors' squared norms. Far exceeds the rounding error.
_SLACK = 1e-9


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    key: str = "vec_id",
    vector: str = "embedding",
    segment_lengths: Sequence[int] = (16, 4),
    query_block: int = 1_024,
    row_block: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as query_id, rank, vec_id and score.

    The score is the inner product or the negative squared Euclidean distance. If both inputs hold
    integer vectors it is a long, and the search fails on overflow; otherwise it is a double.
    Ties are broken by the smaller id, and a query never matches its own id.

    Rows with a null key, a null vector, or a null or non-finite component are excluded, and ids
    are deduplicated. Shorter vectors are zero-padded. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(
            f"k must be positive and the metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    element_types = [
        df.schema[vector].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def prepare_vectors(df: DataFrame) -> DataFrame:
        typed_vector = F.col("vector").cast(f"array<{numeric_type}>")
        return checkpoint(
            select_valid_vectors(df, key, vector).withColumn("vector", typed_vector)
        )

    search_fn = partial(
        search_block, k=k, metric=metric, segment_lengths=tuple(segment_lengths)
    )
    query_df = prepare_vectors(queries)
    candidate_df = prepare_vectors(candidates)
    return search_tiles(
        query_df, candidate_df, search_fn, k, numeric_type, query_block, row_block
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return scaled segment means and standard deviations.

    The mapping preserves vector norms and never increases pairwise distances.
    """
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), -1, length)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    k: int,
    metric: str,
    segment_lengths: Sequence[int],
) -> BestMatches:
    """Search one tile in batches of increasing size, so the top-k threshold tightens early."""
    top_k = BestMatches(len(queries), k, rows.dtype)
    query_stats_by_level = [
        segment_statistics(queries, length) for length in segment_lengths
    ]
    query_sq_norms, row_sq_norms = (
        np.square(x, dtype=float).sum(axis=1) for x in (queries, rows)
    )
    query_tolerance = _SLACK * query_sq_norms
    row_tolerance = _SLACK * row_sq_norms
    start = 0
    # A pair's inner product must reach the sum of its query and row thresholds. The inner product
    # of its segment statistics is an upper bound, so it is safe to prune on.
    row_threshold = (row_sq_norms / 2 if metric == EUCLIDEAN else 0) - row_tolerance
    while start < len(rows) and len(queries):
        batch = slice(
            start, start + max(k + 1, min(start, _BOUND_CELLS // len(queries)))
        )
        query_threshold = (
            (top_k.bar + query_sq_norms) / 2 if metric == EUCLIDEAN else top_k.bar
        )
        is_candidate = query_ids[:, None] != ids[batch]
        thresholds = (query_threshold - query_tolerance, row_threshold[batch])
        for length, query_stats in zip(segment_lengths, query_stats_by_level):
            is_candidate = _reaching(
                is_candidate,
                query_stats,
                segment_statistics(rows[batch], length),
                thresholds,
            )
        query_idx, row_idx = np.nonzero(
            _reaching(is_candidate, queries, rows[batch], thresholds)
        )
        scores = _exact_scores(queries, rows[batch], query_idx, row_idx, metric)
        top_k.add(query_idx, ids[batch][row_idx], scores)
        start = batch.stop
    return top_k


def _reaching(
    alive: np.ndarray, left: np.ndarray, right: np.ndarray, needs: tuple
) -> np.ndarray:
    """Filter the candidate mask ``alive`` to pairs whose float64 inner product meets the threshold.

    A pair's threshold is the sum of its left and right thresholds in ``needs``.
    """
    left = np.asarray(left, float)
    right = np.asarray(right, float)
    (left_threshold, right_threshold), mask = needs, alive.copy()
    left_idx = np.flatnonzero(alive.any(axis=1))
    if np.count_nonzero(alive) > _DENSE_SHARE * len(left_idx) * len(right):
        mask[left_idx] &= (
            left[left_idx] @ right.T - right_threshold >= left_threshold[left_idx, None]
        )
    else:
        left_idx, right_idx = np.nonzero(alive)
        products = paired_dot_products(left, right, left_idx, right_idx)
        mask[left_idx, right_idx] = (
            products - right_threshold[right_idx] >= left_threshold[left_idx]
        )
    return mask


def _exact_scores(
    queries: np.ndarray,
    rows: np.ndarray,
    asking: np.ndarray,
    found: np.ndarray,
    metric: str,
) -> np.ndarray:
    """Score the pairs ``(queries[asking], rows[found])`` in the vectors' native dtype.

    Integer overflow wraps silently, so it is detected by recomputing the scores as doubles.
    """
    scores = _compute_pair_scores(queries, rows, asking, found, metric)
    if scores.dtype.kind == "i":
        float_scores = _compute_pair_scores(
            queries.astype(float), rows.astype(float), asking, found, metric
        )
        if (np.abs(float_scores - scores) > 2.0**62).any():
            raise OverflowError(
                "a score doesn't fit a long; search the vectors as doubles instead"
            )
    return scores


def _compute_pair_scores(
    queries: np.ndarray,
    rows: np.ndarray,
    asking: np.ndarray,
    found: np.ndarray,
    metric: str,
) -> np.ndarray:
    if metric == INNER_PRODUCT:
        return paired_dot_products(queries, rows, asking, found)
    scores = np.zeros(len(asking), rows.dtype)
    for query_column, row_column in zip(queries.T, rows.T):
        scores -= np.square(query_column[asking] - row_column[found])
    return scores
