"""All credentials in these tests are fake; most come from a seeded random generator."""

import hashlib
import math
import random
import re
import string
import time
from collections import Counter

import pytest

from gravamen.llm import queries, secret_scan
from gravamen.llm.secret_scan import find_secrets, fit_randomness_model, redact_secrets
from gravamen.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    stored,
    make_text_df,
    with_columns_named,
    write_with_sample_schema,
)
from tests.support import get_physical_plan, records, collect_sorted

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = [
    *[
        "Password",
        "token",
        "API_key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
    ],
    *["AKIA", "EXAMPLE234EXAMPLE", "0123456789ab", "abc", "😀", "é", "x.y"],
]


def find_rule_spans(text, whole_matches=False):
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_secret_spans(row):
    return [tuple(span.values()) for span in row["secrets"]]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_text_df(
        spark, [generate_text(i, 200) for i in range(100)] + EDGE_CASE_TEXTS[:7]
    )
    return fit_randomness_model(secret_scan.generate_training_samples(docs))


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=size)) for size in [*[40] * 200, 30_000]
    ] + EDGE_CASE_TEXTS


def test_query_matches_rule_spans_without_false_positives(spark, corpus_dir):
    result_df = queries.secret_spans(spark, corpus_dir)
    assert not any(
        word in get_physical_plan(result_df) for word in ("Python", "Arrow", "Pandas")
    )
    actual = collect_by_key(result_df)
    for document in stored(corpus_dir, "documents"):
        row, spans = actual[document["doc_id"]], find_rule_spans(
            document["text"], whole_matches=True
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == serialized.count(kind)
            for kind in ("assign", "access", "hex")
        )
        assert row["spans"] == serialized


def test_rule_spans_match_python_regex(spark, model, jumbles):
    docs = with_columns_named(make_text_df(spark, jumbles), "secrets")
    for row in collect_by_key(find_secrets(docs, model)).values():
        assert [
            x for x in get_secret_spans(row) if x[0] != "random"
        ] == find_rule_spans(row["text"])


def test_whole_match_spans_match_python_regex(spark, model, jumbles):
    for row in records(
        find_secrets(make_text_df(spark, jumbles), model, whole_matches=True)
    ):
        expected = find_rule_spans(row["text"], whole_matches=True)
        assert [x for x in get_secret_spans(row) if x[0] != "random"] == expected


def test_query_assignment_spans_start_at_keyword(spark, corpus_dir, tmp_path):
    cases = {
        "😀 Password = 'hunter22'": "assign:2:22",
        "token=short api_key:" + "0a" * 12: "assign:12:44,hex:20:44",
        "secret=AKIA" + "EXAMPLE2" * 2: "assign:0:27,access:7:27",
    }
    rows = [{"doc_id": i, "text": text} for i, text in enumerate(cases)]
    write_with_sample_schema(corpus_dir, tmp_path, "documents", rows)
    digests = [
        hashlib.sha256(serialized.encode()).hexdigest() for serialized in cases.values()
    ]
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert collect_sorted(result_df, "doc_id", "base_sha256") == list(
        enumerate(digests)
    )


def test_model_detects_random_keys_but_not_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 2], k=rng.randint(20, 60)))
        for i in range(100)
    ]
    phrases = [generate_text(500 + i, 6) for i in range(50)]
    identifiers = [x.replace(" ", "_") for x in phrases] + [
        x.title().replace(" ", "") for x in phrases
    ]
    docs = make_text_df(
        spark, [f"😀 {token} end" for token in keys + identifiers + ["1234" * 5]]
    )
    actual = {
        row["text"][2:-4]: get_secret_spans(row)
        for row in collect_by_key(find_secrets(docs, model)).values()
    }
    assert sum(actual[key] == [("random", 2, 2 + len(key))] for key in keys) >= 98
    assert not any(spans for token, spans in actual.items() if token not in keys)


def test_log_ratio_sums_over_character_transitions(spark, model):
    token = "aB3_x"
    expected = sum(
        round(model.log_ratios[ord(a), ord(b)], 2) for a, b in zip("\0" + token, token)
    )
    docs = make_text_df(spark, [token])
    assert docs.select(model.log_ratio(docs.text)).first()[0] == pytest.approx(expected)


def test_fit_and_predictions_match_reference_markov_chains(spark):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits + "+/_-"
    samples = {
        True: ["".join(rng.choices(alphabet, k=30)) for _ in range(200)],
        False: [generate_text(i, 5).replace(" ", "_") for i in range(200)],
    }

    def log_likelihood(token, texts):
        bigram_counts = Counter(
            bigram for text in texts for bigram in zip("^" + text, text)
        )
        unigram_counts = Counter("".join(texts))
        context_counts = Counter(a for a, _ in bigram_counts.elements())
        total = 0
        for a, b in zip("^" + token, token):
            unigram_prob = 0.9 * (unigram_counts[b] + 1) / (
                unigram_counts.total() + len(alphabet)
            ) + 0.1 / len(alphabet)
            total += math.log(
                0.9 * (bigram_counts[a, b] + unigram_prob) / (context_counts[a] + 1)
                + 0.1 * unigram_prob
            )
        return total

    rows = [(text, label) for label, texts in samples.items() for text in texts]
    model = fit_randomness_model(
        create_local_df(spark, rows, "sample string, is_random boolean")
    )
    tokens = [
        "take_mino_rusalo_ven" + "".join(rng.choices(alphabet, k=n)) for n in range(70)
    ]
    docs = make_text_df(spark, tokens)
    actual = records(
        find_secrets(docs, model).withColumn("ratio", model.log_ratio(docs.text))
    )
    for row in actual:
        log_ratio = log_likelihood(row["text"], samples[True]) - log_likelihood(
            row["text"], samples[False]
        )
        assert row["ratio"] == pytest.approx(log_ratio, abs=0.005 * len(row["text"]))
        assert get_secret_spans(row) == [("random", 0, len(row["text"]))] * (
            log_ratio > 10
        )
    assert 5 < sum(bool(row["secrets"]) for row in actual) < 35


def test_training_samples_preserve_word_counts_of_distinct_texts(spark):
    digits_to_letters = str.maketrans(string.digits, "BCFGHJPQWX")
    unique_words = [f"{i:04}".translate(digits_to_letters) for i in range(2_500)]
    texts = [f"{word} {generate_text(i, 60)}" for i, word in enumerate(unique_words)]
    expected = Counter(" ".join(texts).lower().split())
    samples_df = secret_scan.generate_training_samples(
        make_text_df(spark, texts + texts[:9] * 3 + [None, None, ""])
    )
    path_samples = records(samples_df.where("NOT is_random AND contains(sample, '/')"))
    assert {
        word for row in path_samples for word in row["sample"].split("/")
    } == expected.keys()
    word_counts = [
        (row["sample"].split("/")[0], row["occurrences"]) for row in path_samples
    ]
    assert sorted(word_counts) == sorted(expected.items())
    assert collect_sorted(
        samples_df.where("is_random").select("occurrences").distinct()
    ) == [(1,)]


def test_occurrence_weights_are_equivalent_to_repeated_rows(spark):
    rows = [
        ("q8Zr", True, 2),
        ("take_mino", False, 5),
        ("rusalo", False, 1),
        ("ven", False, None),
    ]
    weighted_df = create_local_df(
        spark, rows, "sample string, is_random boolean, occurrences long"
    )
    repeated_rows = [
        (sample, label) for sample, label, count in rows for _ in range(count or 0)
    ]
    repeated_df = create_local_df(
        spark, repeated_rows, "sample string, is_random boolean"
    )
    actual, expected = (
        fit_randomness_model(df).log_ratios for df in (weighted_df, repeated_df)
    )
    assert expected.any() and (actual == expected).all()


def test_query_detects_injected_keys_and_ignores_technical_identifiers(
    spark, corpus_dir, tmp_path
):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(20)
    ]
    tokens = [
        *keys,
        "XMLHttpRequestUpload",
        "libssl1_1_1w-0_amd64",
        "JSONSerializationError",
    ]
    injected_rows = [
        {"doc_id": -i, "text": f"see {token} here"} for i, token in enumerate(tokens, 1)
    ]
    write_with_sample_schema(
        corpus_dir,
        tmp_path,
        "documents",
        stored(corpus_dir, "documents") + injected_rows,
    )
    actual = collect_by_key(queries.secret_spans(spark, str(tmp_path)))
    assert [actual[row["doc_id"]]["spans"] for row in injected_rows] == [
        "random:4:36"
    ] * 20 + [""] * 3


def test_redaction_time_is_comparable_to_detection_on_large_text(spark, model):
    rng = random.Random(4)
    log = "".join(f"é commit {rng.randbytes(20).hex()}\n" for _ in range(10**5))
    docs = make_text_df(spark, [log])
    start_time = time.monotonic()
    (detected,) = records(
        find_secrets(docs.repartition(1), model).selectExpr("size(secrets) AS n")
    )
    detection_seconds = time.monotonic() - start_time
    (redacted,) = records(redact_secrets(docs.repartition(1), model))
    assert (detected["n"], redacted["text"]) == (10**5, "é commit [REDACTED]\n" * 10**5)
    assert time.monotonic() - start_time - detection_seconds < 3 * detection_seconds


def test_single_class_model_has_zero_log_ratios(spark):
    rows = [("q8Zr", True), (None, False), ("é", False), ("name", None)]
    model = fit_randomness_model(
        create_local_df(spark, rows, "sample string, is_random boolean")
    )
    assert not model.log_ratios.any()


def test_redaction_masks_exactly_the_detected_spans(spark, model, jumbles):
    docs = with_columns_named(
        make_text_df(spark, [*jumbles, (None, "x"), (None, "x")]), "col"
    )
    expected = []
    for row in find_secrets(docs, model).toArrow().to_pylist():
        parts, cursor = [], 0
        for _, start, end in get_secret_spans(row):
            if start >= cursor:
                parts += row["text"][cursor:start], "[REDACTED]"
            cursor = max(cursor, end)
        expected.append(
            (
                row["doc_id"],
                row["text"] and "".join(parts) + row["text"][cursor:],
                "col",
            )
        )
    assert sorted(collect_sorted(redact_secrets(docs, model)), key=str) == sorted(
        expected, key=str
    )
