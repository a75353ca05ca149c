import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gravamen.llm import jaccard_join, queries
from gravamen.llm.batches import CHUNK_BYTES
from gravamen.llm.components import connected_components
from gravamen.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similarity_groups,
)
from gravamen.llm.shingles import SetArray, intersection_sizes, shingle_sets
from gravamen.operators.frames import create_local_df
from gravamen.storage.scratch import temporary_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_text,
    stored,
    make_text_df,
    with_columns_named,
    write_with_sample_schema,
)
from tests.support import collect_sorted


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force(rows, size=5, percent=75):
    sets = [shingles(text, size) for _, text in rows]
    neighbours = [
        [
            j
            for j, right in enumerate(sets)
            if j != i and meets_jaccard_threshold(left, right, percent)
        ]
        for i, left in enumerate(sets)
    ]
    expected = Counter()
    for i, (key, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {j for node in frontier for j in neighbours[node]} - visited
        component_keys = [rows[j][0] for j in visited if rows[j][0] is not None]
        expected[
            key, len(sets[i]), min(component_keys, default=None), len(neighbours[i])
        ] += 1
    return expected


def sliding_window_texts(n_texts, step=2, length=60):
    """Return sliding windows over one text: neighbours are similar, the first and last disjoint."""
    words = generate_text(7, n_texts * step + length).split()
    return [" ".join(words[i * step : i * step + length]) for i in range(n_texts)]


def test_groups_match_brute_force_on_edge_cases_and_at_threshold(spark):
    base = generate_text(1, 120)
    long_text = generate_text(2, 60_000)
    threshold_texts = [
        " ".join(f"w{i}" for i in range(n + 4)) for n in (3, 4, 74, 75, 100, 134)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é b",
        "a b c d",
        "a b c d e",
        *threshold_texts,
    ]
    texts += [
        base.upper(),
        base.replace(" ", "\n\t"),
        *(make_near_duplicate(base, i, i % 6) for i in range(30)),
    ]
    texts += [
        long_text,
        make_near_duplicate(long_text, 0, 900),
        long_text[:100_000],
        *sliding_window_texts(40),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, base),
        (None, "no key"),
        (3, "shares a key"),
        (3, texts[3]),
    ]
    docs = with_columns_named(
        make_text_df(spark, rows), "id", "node", "fingerprint", "n_shingles"
    )
    assert Counter(collect_sorted(similarity_groups(docs))) == brute_force(rows)


def test_recursive_partitioning_and_tiling_count_each_link_once(spark, monkeypatch):
    # A small vocabulary puts dissimilar sets in the same initial regions, forcing splits by pivot.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    centres = [rng.sample(words, 14) for _ in range(12)]
    texts = [
        " ".join(rng.sample(centre, 13) + rng.sample(words, 1))
        for centre in centres * 25
    ]
    rows = list(enumerate(texts + texts[:20]))
    calls = []
    cut_regions = jaccard_join._cut_regions
    monkeypatch.setattr(
        jaccard_join,
        "_cut_regions",
        lambda *args: calls.append(1) or cut_regions(*args),
    )
    join_settings = JoinSettings(
        shingle_size=1, block_nodes=10, leaf_nodes=4, max_bundles=3
    )
    actual = similarity_groups(make_text_df(spark, rows), settings=join_settings)
    assert Counter(collect_sorted(actual)) == brute_force(rows, size=1)
    assert calls


def test_anchoring_skewed_near_duplicate_group_preserves_components(spark):
    base = generate_text(1, 100)
    texts = [
        make_near_duplicate(base, i, 1 + i % 4) for i in range(400)
    ] + sliding_window_texts(100)
    rows = list(
        enumerate(texts + [make_near_duplicate(text, 0, 2) for text in texts[:100]])
    )
    docs = make_text_df(spark, rows)
    join_settings = JoinSettings(block_nodes=20, pivot_sample=6)
    actual = similarity_groups(docs, settings=join_settings, count_links=False)
    assert collect_sorted(actual) == sorted(row[:3] for row in brute_force(rows))


def test_near_duplicates_share_an_anchor_and_unrelated_text_has_none():
    texts = [make_near_duplicate(generate_text(1, 300), i, 2) for i in range(200)] + [
        generate_text(2, 300)
    ]
    block = pa.table(
        {"node": range(201), "shingles": shingle_sets(pa.array(texts), 5).column()}
    )
    sample = block[:8].rename_columns(["sampled_node", "sampled_set"])
    *anchors, unrelated_anchors = jaccard_join._assign_cells(
        block, sample, JoinSettings()
    )["anchors"].to_pylist()
    assert (
        anchors == [anchors[0]] * 200
        and anchors[0][0] in range(8)
        and unrelated_anchors == [None]
    )


@pytest.mark.parametrize("percent", [60, 75, 90, 100])
def test_windowed_adjacency_matrix_matches_brute_force(percent):
    texts = sliding_window_texts(150, step=1, length=30)
    sets = shingle_sets(pa.array(texts), 5).column()
    reference = [shingles(text, 5) for text in texts]
    actual = jaccard_join.compute_adjacency_matrix(
        sets, sets, JoinSettings(percent=percent, leaf_nodes=4)
    )
    assert actual.tolist() == [
        [meets_jaccard_threshold(a, b, percent) for b in reference] for a in reference
    ]


def test_small_region_requires_overlapping_cells_at_default_settings(monkeypatch):
    sets = shingle_sets(pa.array(sliding_window_texts(12, step=6)), 5).column()
    adjacency = jaccard_join.compute_adjacency_matrix(sets, sets, JoinSettings())
    assert np.diagonal(adjacency, 1).all()

    def assign_nearest_cell(distances, _):
        return np.arange(distances.shape[1]) == distances.argmin(axis=1)[:, None]

    monkeypatch.setattr(jaccard_join, "voronoi_cells", assign_nearest_cell)
    assert not np.diagonal(
        jaccard_join.compute_adjacency_matrix(sets, sets, JoinSettings()), 1
    ).all()


def test_query_matches_brute_force_with_texts_larger_than_chunk_size(
    spark, corpus_dir, tmp_path
):
    large_text = " ".join(
        f"{word}{'_' * 60}" for word in generate_text(3, 70_000).split()
    )
    extra_rows = [
        {"doc_id": -1, "text": large_text},
        {"doc_id": -2, "text": make_near_duplicate(large_text, 0, 50)},
    ]
    docs = stored(corpus_dir, "documents")[-300:] + extra_rows
    write_with_sample_schema(corpus_dir, tmp_path, "documents", docs)
    expected = brute_force([(row["doc_id"], row["text"]) for row in docs])
    assert len(large_text) > CHUNK_BYTES and any(
        row[3] for row in expected if row[0] > 0
    )
    actual = collect_sorted(queries.near_duplicate_groups(spark, str(tmp_path)))
    assert actual == sorted(row[:3] for row in expected)


def test_pivots_separate_clusters_but_do_not_split_a_single_cluster():
    clusters = [
        [make_near_duplicate(generate_text(seed, 200), i, 1) for i in range(8)]
        for seed in range(3)
    ]
    all_clusters, single_cluster = (
        shingle_sets(pa.array(x), 5) for x in (sum(clusters, []), clusters[0])
    )
    assert sorted(
        pivot // 8 for pivot in jaccard_join.choose_pivots(all_clusters, JoinSettings())
    ) == [0, 1, 2]
    assert jaccard_join.choose_pivots(single_cluster, JoinSettings()) == []


@settings(deadline=None, max_examples=30)
@given(st.integers(0, 10**6), st.integers(0, 80), st.integers(0, 80))
def test_intersection_sizes_are_exact(seed, n_left, n_right):
    rng = random.Random(seed)
    left, right = (
        [
            {int(rng.paretovariate(0.3)) % 999 for _ in range(rng.randrange(30))}
            for _ in range(n)
        ]
        for n in (n_left, n_right)
    )
    set_arrays = (
        SetArray.of(pa.array(map(sorted, side), pa.list_(pa.int64())))
        for side in (left, right)
    )
    assert intersection_sizes(*set_arrays).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base = generate_text(1, 100)
    rows = [
        (5, base),
        (2, make_near_duplicate(base, 0, 1)),
        (2, make_near_duplicate(base, 0, 1)),
        (None, base),
    ]
    rows += [(5, "only shares a key"), (7, None), (7, None), (8, " "), (None, "no key")]
    docs = with_columns_named(make_text_df(spark, rows), "row", "row_key", "stays")
    expected = [row + ("row", "row_key", "stays") for row in [rows[1], *rows[4:]]]
    assert Counter(collect_sorted(drop_near_duplicates(docs))) == Counter(expected)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((100, leaf) for leaf in range(101, 400)),
        (500, 500),
    ]
    with temporary_tables(spark, "graph") as store:
        actual = collect_sorted(
            connected_components(create_local_df(spark, edges, "a long, b long"), store)
        )
    assert actual == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 400)
    ]
