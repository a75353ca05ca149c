import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gravamen.llm import queries, resampling
from gravamen.llm.batches import deterministic_uniform
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    stored,
    make_text_df,
    with_columns_named,
    write_with_sample_schema,
)
from tests.support import assert_same_rows, records, collect_sorted


def ngrams(text):
    words = text.split()
    return [*words, *zip(words, words[1:])]


def test_log_weights_match_ngram_log_likelihood_ratio(spark):
    target = ["a b a", "b c"]
    raw = ["a b a", "b c", "d d d d", "c a"]
    model = resampling.fit_importance_model(
        make_text_df(spark, target),
        make_text_df(spark, raw),
        n_buckets=2**20,
        smoothing=1,
    )
    target_counts, raw_counts = (
        Counter(x for text in corpus for x in ngrams(text)) for corpus in (target, raw)
    )
    scale = target_counts.total() / raw_counts.total()
    for text in [*raw, "unseen words"]:
        expected = sum(
            math.log((target_counts[x] + 1) / (raw_counts[x] * scale + 1))
            for x in ngrams(text)
        )
        weights, ngram_counts = model.log_weights(pa.array([text]))
        assert (weights[0], ngram_counts[0]) == (
            pytest.approx(expected),
            len(ngrams(text)),
        )


def test_gumbel_top_k_matches_reference_implementation(spark):
    raw = [generate_text(i, 6, "aa" if i % 3 else "bb") for i in range(60)]
    docs, target = make_text_df(spark, raw), raw[:12]
    target_counts, raw_counts = (
        Counter(x for text in corpus for x in ngrams(text)) for corpus in (target, raw)
    )
    scale = target_counts.total() / raw_counts.total()
    model = resampling.fit_importance_model(
        make_text_df(spark, target), docs, "text", 2**22, 1
    )
    weighted_df = resampling.compute_importance_weights(docs, model)
    gumbel_scores = {
        doc_id: sum(
            math.log((target_counts[x] + 1) / (raw_counts[x] * scale + 1))
            for x in ngrams(raw[doc_id])
        )
        - math.log(-math.log(uniform))
        for doc_id, uniform in collect_sorted(
            weighted_df, "doc_id", deterministic_uniform(7, "doc_id", "log_weight")
        )
    }
    sample = collect_sorted(
        resampling.gumbel_top_k(weighted_df, 25, 7).filter("selected"),
        "draw_rank",
        "doc_id",
    )
    assert [doc_id for _, doc_id in sample] == sorted(
        gumbel_scores, key=gumbel_scores.get, reverse=True
    )[:25]


def test_rows_are_sampled_in_proportion_to_weight(spark):
    weighted_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, ln(3), 0D) AS log_weight", "1L AS n_ngrams"
    )
    sample = collect_sorted(
        resampling.gumbel_top_k(weighted_df, 1_000).filter("selected"),
        "draw_rank",
        "doc_id",
    )
    assert [rank for rank, _ in sample] == list(range(1, 1_001))
    assert np.mean([doc_id % 2 == 0 for _, doc_id in sample]) == pytest.approx(
        0.75, abs=0.04
    )
    repartitioned_sample_df = resampling.gumbel_top_k(
        weighted_df.repartition(3), 1_000
    ).filter("selected")
    assert collect_sorted(repartitioned_sample_df, "draw_rank", "doc_id") == sample


def test_ranks_edge_case_rows_with_empty_texts_last(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "twice"),
        (None, "twice"),
        generate_text(0, 100_000),
    ]
    docs = with_columns_named(
        make_text_df(spark, rows), "log_weight", "selected", "row", "rank"
    )
    for target_df in (docs, docs.limit(0)):
        weighted_df = resampling.compute_importance_weights(
            docs, resampling.fit_importance_model(target_df, docs)
        )
        actual = records(resampling.gumbel_top_k(weighted_df, len(rows) - 3))
        assert sorted(row["draw_rank"] for row in actual) == list(
            range(1, len(rows) + 1)
        )
        assert {row["text"] for row in actual if not row["selected"]} == set(
            EDGE_CASE_TEXTS[:3]
        )
        assert {(row["row"], row["rank"], row["log_weight"]) for row in actual} == {
            ("row", "rank", 0)
        }


def test_selects_high_quality_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    actual = collect_by_key(queries.quality_resample(spark, corpus_dir))
    assert len(actual) == len(stored(corpus_dir, "documents"))
    held_out = [
        x for x in stored(corpus_dir, "labels") if actual[x["doc_id"]]["held_out"]
    ]
    true_positive_rate, false_positive_rate = (
        np.mean(
            [
                actual[x["doc_id"]]["selected"]
                for x in held_out
                if x["quality"] == quality
            ]
        )
        for quality in (1, 0)
    )
    assert true_positive_rate > 0.95 and false_positive_rate < 0.2

    labels = stored(corpus_dir, "labels")
    flipped_labels = [
        x | {"quality": int(not x["quality"])} if x in held_out else x for x in labels
    ]
    write_with_sample_schema(corpus_dir, tmp_path, "labels", flipped_labels)
    write_with_sample_schema(
        corpus_dir, tmp_path, "documents", stored(corpus_dir, "documents")
    )
    assert_same_rows(
        records(queries.quality_resample(spark, str(tmp_path))), [*actual.values()]
    )
