"""Fixtures that provide directories of corpus input tables."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, stored, write_with_sample_schema

EDGE_CASE_VECTORS = [
    None,
    [0.0] * 64,
    [None] + [0.1] * 63,
    [float("nan")] * 64,
    [float("inf")] * 64,
]


@pytest.fixture(scope="session")
def corpus_dir(sample_data, tmp_path_factory):
    """Return a directory of the sample tables with edge-case rows appended."""
    sample_dir = sample_data / "sf0.01"
    output_dir = tmp_path_factory.mktemp("corpus")
    duplicate_vectors = [stored(sample_dir, "embeddings")[0]["embedding"]] * 3
    extra_rows = {
        "documents": [
            {"doc_id": 10**6 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "labels": [{"doc_id": 10**6 + 1, "quality": None, "toxic": None}],
        "embeddings": [
            {"vec_id": 10**6 + 100 * i, "embedding": x}
            for i, x in enumerate(EDGE_CASE_VECTORS + duplicate_vectors)
        ],
        "pages": [
            {"page_id": 10**6 + i, "html": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
    }
    for name, rows in extra_rows.items():
        write_with_sample_schema(
            sample_dir, output_dir, name, stored(sample_dir, name) + rows
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(sample_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "embeddings", "pages"):
        write_with_sample_schema(sample_data / "sf0.01", output_dir, name, [])
    return str(output_dir)
