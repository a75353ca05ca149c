"""Test whitening against a dense eigendecomposition."""

import math

import numpy as np
import pytest

from gravamen.llm import queries, whitening
from gravamen.llm.whitening import fit_whitening, whiten
from gravamen.operators.frames import create_local_df
from tests.llm.corpus import collect_by_key, stored, with_columns_named
from tests.support import records


def make_vector_df(spark, vectors, element_type="double"):
    return create_local_df(
        spark, enumerate(vectors), f"vec_id long, embedding array<{element_type}>"
    )


def eigenpairs(vectors):
    centred = np.array(vectors, float) - np.mean(vectors, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(centred))
    return eigenvalues[::-1], eigenvectors.T[::-1]


def test_query_matches_dense_eigendecomposition(spark, corpus_dir):
    valid_vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in stored(corpus_dir, "embeddings")
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    unique_vectors = np.unique(list(valid_vectors.values()), axis=0)
    assert len(unique_vectors) < len(valid_vectors)
    eigenvalues, eigenvectors = eigenpairs(unique_vectors)
    eigenvectors *= np.sign(
        eigenvectors[np.arange(64), np.abs(eigenvectors).argmax(axis=1)]
    )[:, None]

    rows = records(queries.whitened_embeddings(spark, corpus_dir))
    keys = sorted((row["vec_id"], row["component"]) for row in rows)
    assert keys == [
        (vec_id, component)
        for vec_id in sorted(valid_vectors)
        for component in (1, 2, 3, 4)
    ]
    for row in rows:
        x, index = np.array(valid_vectors[row["vec_id"]]), row["component"] - 1
        assert row["n"] == len(unique_vectors)
        assert (
            row["deviation"]
            == np.square(len(unique_vectors) * x - unique_vectors.sum(axis=0)).sum()
        )
        expected = (
            (x - unique_vectors.mean(axis=0))
            @ eigenvectors[index]
            / math.sqrt(eigenvalues[index])
        )
        assert row["whitened"] == pytest.approx(expected, abs=1e-10)
        assert row["explained"] == pytest.approx(
            eigenvalues[index] / eigenvalues.sum(), rel=1e-12
        )
        assert 0 <= row["identity_error"] < 1e-12


def test_decaying_spectrum_converges_in_far_fewer_passes_than_dimensions(
    spark, monkeypatch
):
    passes = []
    original_step = whitening._CentredRows.step
    monkeypatch.setattr(
        whitening._CentredRows,
        "step",
        lambda *args: passes.append(1) or original_step(*args),
    )
    vectors = 1e6 + np.random.default_rng(1).standard_normal(
        (600, 300)
    ) * 0.5 ** np.arange(300)
    model = fit_whitening(make_vector_df(spark, vectors.tolist()), 3)
    eigenvalues, eigenvectors = eigenpairs(vectors)
    assert model.variances == pytest.approx(eigenvalues[:3], rel=1e-10)
    assert np.abs(model.components @ eigenvectors[:3].T) == pytest.approx(
        np.eye(3), abs=1e-9
    )
    assert len(passes) < 30


def test_handles_repeated_eigenvalues_and_constant_dimensions(spark):
    axes = np.diag([5, 5, 5, 2, 2, 1, 0, 0])
    model = fit_whitening(
        make_vector_df(spark, [*axes.tolist(), *(-axes).tolist()], "long"), 4
    )
    assert model.variances == pytest.approx(np.array([50, 50, 50, 8]) / 13)
    assert model.identity_error < 1e-12


@pytest.mark.parametrize(
    "vectors, count, rank",
    [
        ([], 0, 0),
        ([[], None], 1, 0),
        ([[1, 2]] * 3, 1, 0),
        ([[0], [1, 1, 1], [2, 2, 2]], 3, 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, count, rank):
    df = make_vector_df(spark, vectors, "long")
    model = fit_whitening(df, 4)
    assert (model.count, len(model.variances)) == (count, rank)
    lengths = {
        len(row["whitened"]) for row in records(whiten(df, model)) if row["embedding"]
    }
    assert lengths <= {rank}


def test_keeps_invalid_rows_and_handles_column_name_collisions(spark):
    vectors = [
        [-1.0, 7.0],
        [1.0, 7.0],
        [1.0, 7.0],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf],
    ]
    df = with_columns_named(
        make_vector_df(spark, vectors), "vector", "block", "col", "whitened"
    )
    rows_by_id = collect_by_key(whiten(df, fit_whitening(df, 2)), "vec_id")
    assert [rows_by_id[vec_id]["whitened"][0] for vec_id in range(3)] == pytest.approx(
        [-1, 1, 1]
    )
    assert [rows_by_id[vec_id]["whitened"] for vec_id in range(3, 7)] == [None] * 4
    assert rows_by_id[0]["vector"] == "vector"


def test_scaled_deviation_is_null_on_long_overflow(spark):
    df = make_vector_df(spark, [[-(2**40)], [0], [2**40]], "long")
    deviations_df = df.withColumn(
        "it", fit_whitening(df, 1).scaled_deviation("embedding")
    )
    assert [row["it"] for row in records(deviations_df)] == [None, 0, None]
