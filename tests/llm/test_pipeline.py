"""Tests for the corpus pipeline. The injected insults and credential are synthetic."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from gravamen.operators.frames import create_local_df
from gravamen.storage.scratch import scratch_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_near_duplicate,
    generate_text,
    make_text_df,
    with_columns_named,
)
from tests.support import records

ORIGINAL_TEXT = generate_text(1, 300)
INJECTED_DOCUMENTS = {
    -1: generate_text(2, 60)
    + " 1d10t "
    + generate_text(3, 20)
    + " m o r o n "
    + generate_text(4, 20)
    + " stuuupid",
    -2: make_near_duplicate(ORIGINAL_TEXT, 0, 3),
    -3: ORIGINAL_TEXT.upper(),
    -4: ORIGINAL_TEXT,
    -5: generate_text(5, 40) + " password = hunter2hunter2",
    None: "a row without a key",
}


@pytest.fixture(scope="module")
def stages(spark, corpus_dir):
    """Run the pipeline and return the input rows and each stage's output, keyed by stage name."""
    injected_rows = [
        (key, text, "en", "src0", len(text)) for key, text in INJECTED_DOCUMENTS.items()
    ]
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = docs.union(
        create_local_df(spark, injected_rows + injected_rows[3:4], DOCUMENT_SCHEMA)
    )
    docs = with_columns_named(docs, "score", "row", "copies", "secrets", "ids")
    results = {"input": records(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, docs, corpus_dir), name)
        results[name] = records(docs)
    return results


def texts(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_stages_before_tokenization_preserve_columns(stages):
    for name in ("toxicity", "near_duplicates", "secrets", "mixing"):
        assert list(stages[name][0]) == list(stages["input"][0])
        assert {(row["score"], row["row"], row["copies"]) for row in stages[name]} == {
            ("score", "row", "copies")
        }


def test_removes_toxic_documents(stages):
    retained_texts = texts(stages["toxicity"])
    assert INJECTED_DOCUMENTS.keys() - retained_texts.keys() == {-1}
    assert 0.85 < len(stages["toxicity"]) / len(stages["input"]) < 0.95


def test_deduplication_keeps_one_document_per_group(stages):
    doc_counts = Counter(row["doc_id"] for row in stages["near_duplicates"])
    assert [doc_counts[key] for key in (-2, -3, -4, None)] == [0, 0, 1, 1]


def test_secrets_are_masked_and_other_texts_unchanged(stages):
    before = texts(stages["near_duplicates"])
    after = texts(stages["secrets"])
    assert before.keys() == after.keys() and after[-5].endswith("password = [REDACTED]")
    changed = [row for row in stages["secrets"] if row["text"] != before[row["doc_id"]]]
    assert all(
        "[REDACTED]" in x["text"] and x["n_chars"] == len(x["text"]) for x in changed
    )
    assert len(changed) < 0.05 * len(after)


def test_mixing_upsamples_to_word_budget(stages):
    before, after = (
        sum(len((row["text"] or "").split()) for row in stages[name])
        for name in ("secrets", "mixing")
    )
    assert after / before == pytest.approx(1.5, abs=0.1)
    assert max(Counter(row["doc_id"] for row in stages["mixing"]).values()) == 2


def test_tokenization_round_trips_every_mixed_row(stages):
    assert Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in stages["tokens"]
    ) == Counter(
        (row["doc_id"], hashlib.sha256((row["text"] or "").encode()).hexdigest())
        for row in stages["mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert records(corpus_pipeline.run(spark, empty_corpus_dir)) == []


def test_toxicity_stage_uses_full_training_split_of_large_corpus(
    spark, tmp_path, monkeypatch
):
    # These labelled texts are synthetic; the numeric suffix only makes each one unique.
    labelled_df = spark.range(150_000).selectExpr(
        "id AS doc_id",
        "IF(id % 10 = 0, 'fool ', 'take ') || (id + 9990000000) AS text",
        "int(id % 10 = 0) AS toxic",
    )
    labelled_df.drop("text").write.parquet(str(tmp_path / "labels.parquet"))
    models = []
    drop_toxic = corpus_pipeline.drop_toxic

    def drop_toxic_spy(docs, model):
        models.append(model)
        return drop_toxic(docs, model)

    monkeypatch.setattr(corpus_pipeline, "drop_toxic", drop_toxic_spy)
    filtered_df = corpus_pipeline.remove_toxic(
        spark, labelled_df.drop("toxic"), str(tmp_path)
    )
    train_df = labelled_df.filter("crc32(binary(string(doc_id))) % 5 != 0")
    n_texts, n_toxic = train_df.selectExpr("count(*)", "sum(toxic)").first()
    assert models[0].lexicon.toxic_share == (n_toxic + 1) / (n_texts + 2)
    assert set(models[0].lexicon.toxic) == {n_toxic}
    assert filtered_df.selectExpr("count(*)", "count_if(doc_id % 10 = 0)").first() == (
        135_000,
        0,
    )


def test_secrets_stage_learns_common_words_regardless_of_position(spark, tmp_path):
    # The product name and API key are synthetic.
    product_name = "qxzjwbfgpc"
    api_key = "Zk8Qw3Rt7Yp2Lm9Xc4Vb6Nh1Jd5Gf0Hs"
    corpus = [
        f"{generate_text(i, 3)} {product_name} {generate_text(-i, 150)}"
        for i in range(50)
    ]
    corpus.append(
        f"{generate_text(50, 3)} {product_name}_{product_name} {api_key} {generate_text(51, 300)}"
    )
    masked_df = corpus_pipeline.mask_secrets(
        spark, make_text_df(spark, corpus), str(tmp_path)
    )
    expected = [text.replace(api_key, "[REDACTED]") for text in corpus]
    assert texts(records(masked_df)) == dict(enumerate(expected))
