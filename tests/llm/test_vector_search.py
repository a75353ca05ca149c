import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from gravamen.llm import exact_search, queries
from gravamen.llm.centroids import CentroidGraph, normalize_rows
from gravamen.llm.exact_search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    exact_top_k,
    segment_statistics,
)
from gravamen.llm.posting_index import IndexSettings, build_index
from gravamen.operators.frames import create_local_df
from tests.llm.corpus import stored, with_columns_named
from tests.support import collect_sorted

EDGE_CASE_ROWS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [2.0]),
    (3, [0.0, 1.0, 1.0]),
    (4, [0.0, 0.0]),
    (5, None),
    (6, [1.0, None]),
    (7, [float("nan"), 1.0]),
    (8, [float("-inf"), 1.0]),
    (None, [1.0, 0.0]),
]


def make_vector_df(spark, rows, element_type="double"):
    rows = list(enumerate(rows.tolist())) if isinstance(rows, np.ndarray) else rows
    return create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(scores, query_ids, k):
    """Return each query's top k neighbours, excluding itself, from a score matrix indexed by ID."""
    return [
        (query_id, rank, neighbour_id, scores[query_id, neighbour_id].item())
        for query_id in query_ids
        for order in [np.argsort(-scores[query_id], kind="stable")]
        for rank, neighbour_id in enumerate(order[order != query_id][:k].tolist(), 1)
    ]


def recall(actual, expected):
    return len({(x[0], x[2]) for x in actual} & {(x[0], x[2]) for x in expected}) / len(
        expected
    )


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_exact_search_matches_brute_force_across_blocks_and_ties(spark, metric):
    vectors = np.random.default_rng(0).integers(-2, 3, (600, 11))
    vectors[::3] = vectors[0]
    scores = vectors @ vectors.T
    if metric == EUCLIDEAN:
        scores = 2 * scores - np.add.outer(scores.diagonal(), scores.diagonal())
    df = make_vector_df(spark, vectors, "int")
    result_df = exact_top_k(
        df.filter("vec_id % 10 = 0"), df, 7, metric, query_block=25, row_block=150
    )
    assert collect_sorted(result_df) == brute_force_top_k(scores, range(0, 600, 10), 7)


@given(arrays(float, (2, 19), elements=st.floats(-100, 100)))
def test_finer_segments_give_tighter_lower_bounds(pair):
    bounds = [
        np.square(np.subtract(*segment_statistics(pair, n))).sum()
        for n in (16, 4, 2, 1)
    ]
    assert (np.diff(bounds) >= -1e-6).all()
    assert bounds[-1] == pytest.approx(np.square(pair[0] - pair[1]).sum())


def test_lower_bounds_prune_most_candidates_on_smooth_series(monkeypatch):
    series = np.random.default_rng(0).normal(size=(4_000, 64)).cumsum(axis=1)
    scored = []
    original_exact_scores = exact_search._exact_scores
    monkeypatch.setattr(
        exact_search,
        "_exact_scores",
        lambda *args: scored.append(args[2]) or original_exact_scores(*args),
    )
    ids = np.arange(len(series))
    exact_search.search_block(
        ids[:50], series[:50], ids, series, 5, EUCLIDEAN, (16, 4, 2)
    )
    assert sum(map(len, scored)) < 0.05 * 50 * len(series)


def test_each_pruning_level_receives_only_remaining_candidates(monkeypatch):
    series = np.random.default_rng(0).normal(size=(4_000, 64)).cumsum(axis=1)
    calls = []
    original_filter = exact_search._reaching
    ids = np.arange(len(series))

    def filter_spy(candidate_mask, *args):
        calls.append((candidate_mask, original_filter(candidate_mask, *args)))
        return calls[-1][1]

    monkeypatch.setattr(exact_search, "_reaching", filter_spy)
    exact_search.search_block(ids[:50], series[:50], ids, series, 5, EUCLIDEAN, (16, 4))
    assert all(calls[i][0] is calls[i - 1][1] for i in range(len(calls)) if i % 3)
    n_coarse, n_fine, n_exact = (
        sum(mask.sum() for mask, _ in calls[level::3]) for level in range(3)
    )
    assert n_exact < n_fine / 2 < n_coarse / 10


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_search_raises_on_int64_score_overflow(metric):
    vectors = np.array([[64 * 10**8] * 64, [-64 * 10**8] * 64])
    ids = np.arange(2)
    with pytest.raises(OverflowError):
        exact_search.search_block(ids, vectors, ids, vectors, 1, metric, (16, 4))


def test_exact_neighbours_query_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = sorted(stored(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.floor(64 * np.array([row["embedding"] for row in rows])).astype(int)
    expected = brute_force_top_k(vectors @ vectors.T, range(0, len(rows), 20), 20)
    assert collect_sorted(queries.exact_neighbours(spark, data_dir)) == expected


def test_exact_search_handles_edge_case_rows(spark):
    df = with_columns_named(
        make_vector_df(spark, EDGE_CASE_ROWS), "id", "vector", "cell", "score"
    )
    result_df = exact_top_k(
        df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), df, 20
    )
    assert collect_sorted(result_df) == [(1, 1, 2, 2.0), (1, 2, 3, 0.0), (1, 3, 4, 0.0)]
    assert exact_top_k(df, df.limit(0), 3).isEmpty()


def test_index_handles_edge_case_rows(spark):
    df = with_columns_named(
        make_vector_df(spark, EDGE_CASE_ROWS), "id", "vector", "cell", "score"
    )
    index = build_index(df, settings=IndexSettings(list_size=1))
    assert collect_sorted(index.search(df, 5, ratio=1.0)) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


def test_index_balances_lists_replicates_vectors_and_prunes_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=4_000)]
    vectors = normalize_rows(vectors + 0.4 * rng.normal(size=vectors.shape))
    df = make_vector_df(spark, vectors)
    index = build_index(
        df, settings=IndexSettings(list_size=40, max_sample_values=24 * 2_000)
    )
    assert index.home_sizes.sum() == 4_000 and index.home_sizes.max() < 4 * 40
    assert 4_000 < index.postings.count() <= 4 * 4_000

    ratio = index.ratio_for_recall(5)
    distances = index.graph.search(vectors[:200], ratio)
    assert (distances <= ratio * distances.min(axis=1, keepdims=True)).mean() < 0.1
    actual = collect_sorted(index.search(df.filter("vec_id < 200"), 5, ratio))
    assert (
        recall(actual, brute_force_top_k(vectors[:200] @ vectors.T, range(200), 5))
        >= 0.9
    )


def test_skewed_posting_list_is_paged_and_ties_break_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(9_000, 8))
    vectors[::3] = vectors[0]
    df = make_vector_df(spark, vectors)
    actual = collect_sorted(
        build_index(df).search(df.filter("vec_id % 9 = 0"), 3, ratio=1.1)
    )
    assert [x[2] for x in actual] == [3, 6, 9] + [0, 3, 6] * 999


def test_graph_search_finds_nearest_centroid_visiting_few_nodes():
    rng = np.random.default_rng(3)
    centroids, vectors = (
        normalize_rows(rng.normal(size=(n, 12))) for n in (3_000, 100)
    )
    distances = CentroidGraph(centroids).search(vectors)
    assert (
        distances.argmin(axis=1) == (vectors @ centroids.T).argmax(axis=1)
    ).mean() > 0.97
    assert np.isfinite(distances).mean() < 0.3


def test_approximate_neighbours_query_meets_recall_target_with_exact_cosines(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    rows = sorted(stored(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    cosines = vectors @ vectors.T / np.outer(*[np.linalg.norm(vectors, axis=1)] * 2)
    expected = brute_force_top_k(cosines, range(0, len(rows), 50), 5)
    actual = collect_sorted(queries.approximate_neighbours(spark, data_dir))
    assert [x[:2] for x in actual] == [x[:2] for x in expected]
    assert all(
        score == pytest.approx(cosines[q, v], abs=1e-12) for q, _, v, score in actual
    )
    assert recall(actual, expected) >= 0.9
