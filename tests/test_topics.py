"""Test the distributed topic model against dense linear algebra on the same matrix."""

import itertools
import random
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gravamen.errors import ConvergenceError
from gravamen.models import matrix as matrix_module
from gravamen.models.factorization import solve_non_negative
from gravamen.models.matrix import TermMatrix
from gravamen.models.topic_lineage import propagate_topic_names
from gravamen.models.topics import (
    TopicModel,
    TopicInitialization,
    assign_topics,
    compute_initialization,
    fit_topics,
    name_topics,
)
from gravamen.operators.frames import create_local_df
from gravamen.operators.terms import Vocabulary
from gravamen.queries import narratives_sql, topics
from tests.support import records, read_stored_rows, collect_sorted, utc, write_table

SPECIAL_CHARS_NAME = r"It's ${named} \n 100%"
THEME_VOCABULARIES = [
    [theme + letter for letter in "abcdefghij"] for theme in string.ascii_lowercase[:8]
]


def solve_exact_nnls(x, h):
    """Solve non-negative least squares exactly for each row of x by enumerating topic subsets."""
    best_weights = np.zeros((len(x), len(h)))
    best_explained = np.zeros(len(x))
    cross, gram = x @ h.T, h @ h.T
    for size in range(1, len(h) + 1):
        for subset in map(list, itertools.combinations(range(len(h)), size)):
            candidate = np.zeros_like(best_weights)
            candidate[:, subset] = cross[:, subset] @ np.linalg.pinv(
                gram[np.ix_(subset, subset)]
            )
            explained = (candidate * cross).sum(axis=1)
            improved = (candidate >= 0).all(axis=1) & (explained > best_explained)
            best_weights[improved], best_explained[improved] = (
                candidate[improved],
                explained[improved],
            )
    return best_weights, best_explained


def make_documents_df(spark, token_lists):
    return create_local_df(
        spark, enumerate(token_lists), "id long, words array<string>"
    ).coalesce(2)


@pytest.fixture(scope="module")
def dense(duck):
    """Return the dense TF-IDF matrix from the reference SQL, indexed by row ID and term."""
    weights = duck.sql(narratives_sql.NARRATIVE_TFIDF).df()
    row_ids = sorted(duck.sql(narratives_sql.CLEAN_NARRATIVES).df()["raw_row_id"])
    matrix = weights.pivot(index="raw_row_id", columns="term", values="weight")
    return matrix.reindex(row_ids).fillna(0)


@pytest.fixture(scope="module")
def top_squares(dense):
    x = dense.to_numpy()
    return np.linalg.eigvalsh(x @ x.T)[::-1][:6]


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    """Return the fitted topic-term weight matrix."""
    weights = topics.fit_topic_model(spark, data_dir).toArrow().to_pandas()
    return weights.pivot(index="topic_id", columns="term", values="weight")


def test_initialization_matches_exact_singular_values(
    spark, data_dir, dense, top_squares
):
    components, singular_values, shares = zip(
        *collect_sorted(topics.topic_start_directions(spark, data_dir))
    )
    assert components == (1, 2, 3, 4, 5, 6)
    assert singular_values == pytest.approx(np.sqrt(top_squares), rel=1e-4)
    assert shares == pytest.approx(
        top_squares / (dense.to_numpy() ** 2).sum(), rel=1e-4
    )


def test_topics_explain_nearly_as_much_as_rank_six_svd(dense, fitted, top_squares):
    assert list(fitted.columns) == list(dense.columns) and list(fitted.index) == list(
        range(6)
    )
    assert (fitted.to_numpy() >= 0).all()
    _, explained = solve_exact_nnls(dense.to_numpy(), fitted.to_numpy())
    assert explained.sum() >= 0.95 * top_squares.sum()


def test_assigned_topic_weights_match_exact_nnls(spark, data_dir, dense, fitted):
    assigned_df = topics.assign_topics(
        spark, data_dir, {2: SPECIAL_CHARS_NAME}
    ).orderBy("raw_row_id")
    rows = assigned_df.toArrow().to_pandas()
    topic_weights = np.stack(rows["topic_weights"])
    assert list(rows["raw_row_id"]) == list(dense.index)
    assert list(rows["known_terms"]) == list((dense > 0).sum(axis=1))
    assert (rows["known_terms"] == 0).any()
    assert np.allclose(
        topic_weights,
        solve_exact_nnls(dense.to_numpy(), fitted.to_numpy())[0],
        atol=1e-7,
    )
    assert list(rows["topic_id"]) == list(topic_weights.argmax(axis=1))
    assert list(rows["topic_name"] == SPECIAL_CHARS_NAME) == list(rows["topic_id"] == 2)


def test_topic_descriptions_match_fitted_weights(spark, data_dir, dense, fitted):
    topic_weights, _ = solve_exact_nnls(dense.to_numpy(), fitted.to_numpy())
    topic_sizes = Counter(topic_weights.argmax(axis=1))
    descriptions = collect_sorted(topics.describe_topics(spark, data_dir))
    assert len(descriptions) == 6
    for topic, keywords, weights, narrative_count, example_id in descriptions:
        top_terms = fitted.loc[topic].sort_values(ascending=False, kind="stable")[:8]
        assert keywords == ", ".join(top_terms.index) and weights == pytest.approx(
            list(top_terms)
        )
        assert narrative_count == topic_sizes[topic]
        assert example_id == dense.index[topic_weights[:, topic].round(9).argmax()]


def test_new_loads_are_scored_with_saved_model(spark, duck, data_dir):
    rows = records(topics.apply_saved_topic_model(spark, data_dir))
    new_ids = duck.sql(
        f"""SELECT raw_row_id FROM ({narratives_sql.CLEAN_NARRATIVES})
        JOIN raw_complaints USING (raw_row_id) WHERE ingested_at >= '2026-06-01 00:00:00+00'"""
    )
    assert sorted(row["raw_row_id"] for row in rows) == sorted(
        row_id for (row_id,) in new_ids.fetchall()
    )
    assert all(row["topic_id"] == np.argmax(row["topic_weights"]) for row in rows)
    assert all(0 <= row["unexplained_share"] < 1 for row in rows if row["known_terms"])


def test_new_rows_are_scored_independently(spark, small_dir, tmp_path):
    raw_rows = read_stored_rows(small_dir, "raw_complaints")
    change_mask = [
        row["ingested_at"] >= utc("2026-06-01") and row["raw_row_id"] % 2
        for row in raw_rows
    ]
    override = {
        "complaint_what_happened": "overdraft mortgage escrow report dispute card " * 5
    }
    changed_rows = [
        row | override if is_changed else row
        for row, is_changed in zip(raw_rows, change_mask)
    ]
    write_table(tmp_path / "raw_complaints.parquet", "raw_complaints", changed_rows)
    write_table(
        tmp_path / "stop_words.parquet",
        "stop_words",
        read_stored_rows(small_dir, "stop_words"),
    )
    before, after = (
        collect_sorted(
            topics.apply_saved_topic_model(spark, input_dir).where("raw_row_id % 2 = 0")
        )
        for input_dir in (small_dir, tmp_path)
    )
    assert before and [row[:2] for row in before] == [row[:2] for row in after]
    assert np.allclose([row[2] for row in before], [row[2] for row in after], atol=1e-6)


def test_fit_reports_low_quality_and_raises_on_non_convergence(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    documents_df = make_documents_df(
        spark, [rng.choices(THEME_VOCABULARIES[i % 8], k=12) for i in range(200)]
    )
    monkeypatch.setattr("gravamen.models.topics.STANDARD_SHARE", 1.5)
    fit_topics(documents_df).save(spark, tmp_path)
    loaded_model = TopicModel.load(spark, tmp_path)
    assert (
        0.95 < loaded_model.share_reached < 1.05
        and "below the standard" in loaded_model.stop_reason
    )
    monkeypatch.setattr("gravamen.models.directions._MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        fit_topics(documents_df)


def test_solver_matches_exact_nnls_for_nearly_collinear_topics():
    rng = np.random.default_rng(0)
    h = rng.random(12) + 0.01 * rng.random((4, 12))
    x = rng.random((20, 4)) @ h + 0.001 * rng.normal(size=(20, 12))
    assert np.allclose(
        solve_non_negative(h @ h.T, h @ x.T).T, solve_exact_nnls(x, h)[0], atol=1e-4
    )


def test_stable_topics_keep_names_after_refit(spark, data_dir):
    names = {topic: f"Reviewed {topic}" for topic in range(6)}
    lineage_df = topics.carry_topic_names(spark, data_dir, reviewed_names=names)
    continued = collect_sorted(
        lineage_df.where("status = 'continued'"), "previous_topic_id", "topic_name"
    )
    assert len(continued) >= 4 and set(continued) <= set(names.items())


def test_model_recovers_synthetic_topics_and_round_trips(spark, tmp_path):
    rng = random.Random(1)
    true_labels = [theme for theme in range(6) for _ in range(20 + 9 * theme)]
    documents_df = make_documents_df(
        spark, [rng.choices(THEME_VOCABULARIES[theme], k=15) for theme in true_labels]
    )
    model = fit_topics(documents_df)
    assert model.stop_reason == "converged"
    assert list(model.errors) == sorted(model.errors, reverse=True)
    assert np.allclose(
        fit_topics(documents_df.repartition(3)).topics, model.topics, atol=1e-8
    )

    model.save(spark, tmp_path)
    loaded_model = TopicModel.load(spark, tmp_path)
    assert (loaded_model.vocabulary, loaded_model.errors) == (
        model.vocabulary,
        model.errors,
    )
    assert np.array_equal(loaded_model.topics, model.topics)
    predictions = [
        topic
        for _, topic in collect_sorted(
            assign_topics(documents_df, loaded_model), "id", "topic_id"
        )
    ]
    assert len(set(predictions)) == len(set(zip(true_labels, predictions))) == 6


def test_low_rank_matrix_yields_fewer_components_and_exact_fit(spark, tmp_path):
    documents_df = make_documents_df(
        spark, [THEME_VOCABULARIES[0]] * 3_000 + [THEME_VOCABULARIES[1]] * 3_000
    )
    compute_initialization(documents_df).save(spark, tmp_path)
    initialization = TopicInitialization.load(spark, tmp_path)
    assert initialization.directions.singular_values == pytest.approx([3_000**0.5] * 2)
    model = fit_topics(documents_df, start=initialization)
    assert model.topics.shape[0] == 6 and model.errors[-1] == pytest.approx(0, abs=1e-6)


def test_empty_vocabulary_assigns_topic_zero_to_all_narratives(spark, tmp_path):
    documents_df = make_documents_df(spark, [["rare"], []])
    fit_topics(documents_df).save(spark, tmp_path)
    model = TopicModel.load(spark, tmp_path)
    assigned_df = name_topics(assign_topics(documents_df, model), model).drop("id")
    assert collect_sorted(assigned_df) == [(0, [0.0] * 6, 0, None, "Topic 0", "")] * 2


def make_topic_model(*topic_themes):
    """Build a model in which each topic has uniform weights over the terms of its themes."""
    terms = [word for theme in THEME_VOCABULARIES for word in theme]
    theme_masks = [
        np.isin(range(len(THEME_VOCABULARIES)), themes) for themes in topic_themes
    ]
    weights = np.repeat(theme_masks, len(THEME_VOCABULARIES[0]), axis=1).astype(float)
    normalized_weights = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    return TopicModel(Vocabulary(tuple(terms), (1.0,) * len(terms)), normalized_weights)


def test_unexplained_share_equals_squared_reconstruction_error(spark):
    documents_df = make_documents_df(
        spark,
        [
            THEME_VOCABULARIES[0],
            THEME_VOCABULARIES[0] + THEME_VOCABULARIES[1] + ["unseen"],
            THEME_VOCABULARIES[1],
        ],
    )
    actual = collect_sorted(
        assign_topics(documents_df, make_topic_model([0])), "id", "unexplained_share"
    )
    assert [share for _, share in actual] == pytest.approx([0, 0.5, 1])


def test_lineage_classifies_continued_merged_split_new_and_gone_topics(spark):
    previous_model = make_topic_model([0], [1], [2], [3, 4], [5])
    current_model = make_topic_model([3], [4], [1, 2], [6], [0])
    documents_df = make_documents_df(spark, THEME_VOCABULARIES[:7] * 10)
    lineage_df = propagate_topic_names(
        documents_df, previous_model, current_model, {0: "Kept"}
    )
    assert collect_sorted(lineage_df, "status", "previous_topic_id", "topic_id") == [
        ("continued", 0, 4),
        ("gone", 4, None),
        ("merged", 1, 2),
        ("merged", 2, 2),
        ("new", None, 3),
        ("split", 3, 0),
        ("split", 3, 1),
    ]
    assert collect_sorted(lineage_df.where("NOT needs_review"), "topic_name") == [
        ("Kept",)
    ]


def test_tree_aggregation_merges_partial_sums_across_levels(spark, monkeypatch):
    monkeypatch.setattr(matrix_module, "FAN_IN", 3)
    vectors_df = spark.range(100, numPartitions=11).selectExpr(
        "array(CAST(id % 2 AS INT)) AS term_indices",
        "array(CAST(id AS DOUBLE)) AS weights",
    )
    total = TermMatrix(vectors_df, 2).sum(
        lambda block: block.combine(np.ones((1, block.count)), 2)[0]
    )
    assert list(total) == [sum(range(0, 100, 2)), sum(range(1, 100, 2))]


@settings(deadline=None, derandomize=True, database=None)
@given(st.integers(0, 2**32 - 1), st.integers(1, 6))
def test_coordinate_descent_matches_exact_nnls(seed, num_topics):
    rng = np.random.default_rng(seed)
    h = rng.random((num_topics, 30)) ** 3
    x = rng.random((20, 30)) ** 6
    assert np.allclose(
        solve_non_negative(h @ h.T, h @ x.T).T, solve_exact_nnls(x, h)[0], atol=1e-6
    )
