import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gravamen.llm import queries
from gravamen.llm.language import (
    LanguageModel,
    Lattice,
    PieceTrie,
    fit_language_model,
    identify_language,
)
from gravamen.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_key,
    generate_text,
    stored,
    make_text_df,
    with_columns_named,
    write_with_sample_schema,
)
from tests.support import assert_same_rows, records, collect_sorted

PIECES = [b" a", b"ab", b"aba", b"ba", b" ab", b"bab", b"b ", "é".encode()]


def segmentations(word, pieces):
    if not word:
        return [[]]
    prefixes = [word[:end] for end in range(1, len(word) + 1) if word[:end] in pieces]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(word[len(prefix) :], pieces)
    ]


def test_forward_backward_sums_over_all_segmentations():
    trie = PieceTrie(PIECES)
    words = [b"ababab", b"b", "aébab".encode()]
    pieces = sorted({*PIECES, *(bytes([byte]) for byte in range(256))})
    probs = np.random.default_rng(0).dirichlet(np.ones(trie.size))
    likelihoods = []
    counts = np.zeros(trie.size)
    weights = np.array([1, 5, 2])
    for word, weight in zip(words, weights):
        paths = [
            [pieces.index(x) for x in path]
            for path in segmentations(b" " + word, pieces)
        ]
        likelihoods.append(sum(math.prod(probs[path]) for path in paths))
        for path in paths:
            np.add.at(counts, path, weight * math.prod(probs[path]) / likelihoods[-1])
    lattice = Lattice(pa.array(words), trie)
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs), weights) == pytest.approx(counts)


def test_long_text_without_spaces_is_scored_without_splitting():
    trie, rng = PieceTrie(PIECES), random.Random(0)
    pieces = sorted({*PIECES, *(bytes([byte]) for byte in range(256))})
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(trie.size), 2)).T
    piece_log_probs = dict(zip(pieces, log_probs))
    for text in ("ab" * 900, "".join(rng.choices("abé文", k=3_000))):
        word, forward = f" {text}".encode(), [np.zeros(2)]
        for end in range(1, len(word) + 1):
            starts = [
                i for i in range(max(end - 3, 0), end) if word[i:end] in piece_log_probs
            ]
            path_log_probs = [forward[i] + piece_log_probs[word[i:end]] for i in starts]
            forward.append(np.logaddexp.reduce(path_log_probs))
        actual = LanguageModel(trie, ("x", "y"), log_probs).log_likelihoods(
            pa.array([text])
        )
        assert actual[0] == pytest.approx(forward[-1], rel=1e-12)


def test_training_and_prediction_match_brute_force(spark):
    rows = [
        ("x", "abab ab b"),
        ("x", "aba abab"),
        ("y", "é baé bab"),
        ("y", "ba"),
        ("y", "ba"),
    ]
    pieces = sorted({*PIECES, *(bytes([byte]) for byte in range(256))})
    probs = {lang: dict.fromkeys(pieces, 1 / len(pieces)) for lang in "xy"}

    def score_paths(lang, word):
        paths = segmentations(f" {word}".encode(), pieces)
        return [
            (path, math.prod(probs[lang][piece] for piece in path)) for path in paths
        ]

    for lang in "xy" * 2:
        counts = Counter()
        for word in " ".join(text for label, text in rows if label == lang).split():
            total = sum(prob for _, prob in score_paths(lang, word))
            for path, prob in score_paths(lang, word):
                for piece in path:
                    counts[piece] += prob / total
        probs[lang] = {
            x: 0.99 * counts[x] / counts.total() + 0.01 / len(pieces) for x in pieces
        }

    model = fit_language_model(
        create_local_df(spark, rows, "lang string, text string"), PIECES, 2
    )
    for row in records(
        identify_language(make_text_df(spark, ["b", "ab ba", "babé z"]), model)
    ):
        word_probs = {
            label: [
                sum(p for _, p in score_paths(label, x)) for x in row["text"].split()
            ]
            for label in "xy"
        }
        likelihoods = {lang: math.prod(values) for lang, values in word_probs.items()}
        assert row["lang_pred"] == max(likelihoods, key=likelihoods.get)
        assert row["score"] == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), 1e-5
        )


def test_learns_hundreds_of_languages(spark):
    rows = [(f"l{i}", f"{chr(0x4E00 + i)} " * 9) for i in range(300)]
    docs = create_local_df(spark, rows, "lang string, text string").coalesce(1)
    model = fit_language_model(docs, [text[0].encode() for _, text in rows], passes=1)
    assert all(
        row["lang_pred"] == row["lang"]
        for row in records(identify_language(docs, model))
    )


def test_identifies_language_of_short_long_and_edge_case_texts(spark):
    rows = [(lang, generate_text(i, 50, lang)) for lang in SYLLABLES for i in range(20)]
    rows += [(None, "unlabelled"), ("wordless", " "), ("aa", None)]
    model = fit_language_model(
        create_local_df(spark, rows, "lang string, text string"), PIECES
    )
    assert model.languages == ("aa", "bb", "cc")
    expected = {generate_text(99, 4, lang): lang for lang in SYLLABLES}
    expected[
        generate_text(1, 5_000, "aa")
        + " "
        + (generate_text(1, 50_000, "bb") + " ") * 14
    ] = "bb"
    expected |= dict.fromkeys([None, "", " \n", "12345 ... !!!", "😀"], "und")
    docs = make_text_df(
        spark, [(None, text) for text in [*expected, *expected, *EDGE_CASE_TEXTS]]
    )
    actual = records(
        identify_language(with_columns_named(docs, "score", "lang_pred"), model)
    )
    assert len(actual) == 2 * len(expected) + len(EDGE_CASE_TEXTS)
    assert {row["text"]: row["lang_pred"] for row in actual}.items() >= expected.items()
    assert all((0 < row["score"] <= 1) == (row["lang_pred"] != "und") for row in actual)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = create_local_df(
        spark, [("zz", "same"), ("yy", "same")], "lang string, text string"
    )
    for train_df, expected in (
        (tied_df, ("yy", 0.5)),
        (tied_df.limit(0), ("und", 0.0)),
    ):
        actual = identify_language(
            tied_df, fit_language_model(train_df, PIECES, passes=1)
        )
        assert collect_sorted(actual, "lang_pred", "score") == [expected] * 2


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    actual = collect_by_key(queries.document_languages(spark, corpus_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % key) % 4 == 2)
        for key, row in actual.items()
    )
    labelled = [doc for doc in stored(corpus_dir, "documents") if doc["lang"]]
    held_out = [doc for doc in labelled if actual[doc["doc_id"]]["held_out"]]
    assert (
        np.mean([actual[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        > 0.98
    )

    docs = stored(corpus_dir, "documents")
    relabelled = [
        doc | {"lang": "other"} if actual[doc["doc_id"]]["held_out"] else doc
        for doc in docs
    ]
    write_with_sample_schema(corpus_dir, tmp_path, "documents", relabelled)
    assert_same_rows(
        records(queries.document_languages(spark, str(tmp_path))), [*actual.values()]
    )
