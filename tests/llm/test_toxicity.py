import itertools
import math
import random
import string
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gravamen.llm import deobfuscation, queries, recipes
from gravamen.llm.batches import CHUNK_BYTES, sample_distinct_texts
from gravamen.llm.deobfuscation import fit_decoder, deobfuscate_texts
from gravamen.llm.labelled import join_labels
from gravamen.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from gravamen.operators.frames import create_local_df
from gravamen.sources.tables import read_table_with_inferred_schema
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    stored,
    make_text_df,
    with_columns_named,
    write_with_sample_schema,
)
from tests.support import records, collect_sorted

# These insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "loser", "stupid", "worthless", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "L0$3R,": "loser",
    "$tup!d!!!": "stupid",
    "s t u p i d": "stupid",
    "i.d.i.o.t": "idiot",
    "l-0-s-e-r": "loser",
    "looooser": "loser",
    "iiddiioott": "idiot",
    "fooooool": "fool",
    "w0rthle55": "worthless",
    "id​iot": "idiot",
    "s t u p 1 d l o s e r.": "stupid loser",
    "idiot###": "idiot",
    "idiot/loser": "idiot loser",
}


def generate_toxic_text(seed, n_words, insults):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def random_words(n_words):
    rng = random.Random(0)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    rows = [(generate_text(i, rng.randint(10, 300)), 0) for i in range(500)]
    rows += [
        (generate_toxic_text(-i, rng.randint(10, 300), rng.sample(INSULTS, 2)), 1)
        for i in range(90)
    ]
    return create_local_df(
        spark, rows + [(None, 0), ("", 1), ("idiot", None)], "text string, label int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(examples, fit_decoder(examples))


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    plain_text = generate_text(999, 200)
    cases = OBFUSCATIONS | {
        plain_text.upper(): plain_text,
        "fool 2024 fool": "fool fool",
        "": "",
        None: "",
    }
    restored = records(
        deobfuscate_texts(make_text_df(spark, list(cases)).coalesce(1), model.decoder)
    )
    assert {row["text"]: row["restored"] for row in restored} == cases


def test_restores_rare_word_among_many_more_frequent_ngrams(spark):
    # The corpus and the elongated word are synthetic test data.
    common_text = random_words(60_000)
    decoder = fit_decoder(make_text_df(spark, [common_text, common_text, "ссора"]))
    restored_df = deobfuscate_texts(make_text_df(spark, ["ссора ссссоооора"]), decoder)
    assert collect_sorted(restored_df, "restored") == [("ссора ссора",)]


@pytest.mark.parametrize(
    "spelling", ["1d!0t", "l.o-o$r", "a a b", "f0ooo1", "!!ta", "54.10"]
)
@pytest.mark.parametrize("part_length", [2, 256])
def test_viterbi_finds_minimum_cost_path(model, spelling, part_length):
    decoder = replace(model.decoder, part_length=part_length)
    code_points, offsets = deobfuscation._to_code_points(pa.array([spelling]))
    kinds, candidates, costs = decoder._arcs(code_points, offsets)
    lattice = [
        {code: cost for code, cost in zip(candidates[kind], costs[kind]) if code >= 0}
        for kind in kinds
    ]

    def path_cost(path):
        total = sum(arc_costs[code] for arc_costs, code in zip(lattice, path))
        for word in "".join(map(chr, filter(None, path))).split():
            ngram = 0
            for symbol in deobfuscation._to_symbol_ids(
                np.array([ord(x) for x in word + " "])
            ).tolist():
                ngram = (ngram << 12 | symbol) % 2**60
                total += decoder.language.cost(np.array([ngram]))[0]
        return total

    min_cost = min(map(path_cost, itertools.product(*lattice[:-1], [ord(" ")])))
    assert path_cost(
        decoder._best_paths(code_points, offsets).tolist()
    ) == pytest.approx(min_cost)


def test_long_token_decoding_is_independent_of_part_length(model):
    rng = random.Random(1)
    texts = ["the/" * n + "a/idiot/the/the" for n in range(58, 66)]
    texts += [
        "".join(rng.choices(alphabet, k=300))
        for alphabet in ("tak3 m1n0.-oo", "7410$", "a ", "o")
    ]
    texts += [" ".join(generate_text(2, 60).replace(" ", "")), "lo" + "-" * 400 + "ser"]

    def decode(part_length):
        words = replace(model.decoder, part_length=part_length).restore(pa.array(texts))
        return words.distinct.take(words.slots).to_pylist(), words.offsets.tolist()

    assert decode(10**6) == decode(256) == decode(7)
    assert decode(256)[0].count(b"idiot") == 8


def test_fit_and_scores_match_reference_implementation(spark, model):
    rng = random.Random(6)
    rows = [(generate_text(i, rng.randint(5, 260)), 0) for i in range(50)] + [
        (generate_text(0, 9) + " fool", 0)
    ]
    rows += [
        (generate_toxic_text(-i, 30 * i, rng.choices(INSULTS, k=1 + i % 4)), 1)
        for i in range(1, 13)
    ]
    fitted_model = fit_toxicity_model(
        create_local_df(spark, rows, "text string, label int"), model.decoder
    )

    def extract_terms(word):
        return [(word,), *(word[:size] for size in range(4, 9) if len(word) >= size)]

    def count_terms(texts):
        return Counter(
            term
            for text in texts
            for word in set(text.split())
            for term in extract_terms(word)
        )

    counts = [
        count_terms(text for text, label in rows if label == class_id)
        for class_id in (0, 1)
    ]
    toxic_prior = (12 + 1) / (len(rows) + 2)

    def score_term(n_toxic, n_clean):
        return (
            math.log(
                (n_toxic / toxic_prior + 5) / (max(n_clean, 0) / (1 - toxic_prior) + 5)
            )
            - 1.3
        )

    lexicon_terms = {
        term
        for term, n in counts[1].items()
        if n > 1 and score_term(n, counts[0][term] - 1) > 0
    }

    def extract_features(text, label=None):
        clean, toxic = (
            counter - count_terms([text] * (label == class_id))
            for class_id, counter in enumerate(counts)
        )
        word_scores = {
            word: max(
                [
                    0,
                    *(
                        score_term(toxic[term], clean[term])
                        for term in {*extract_terms(word)} & lexicon_terms
                    ),
                ]
            )
            for word in text.split()
        }
        squared_scores = [word_scores[word] ** 2 for word in text.split()]
        max_window_sum = max(
            sum(squared_scores[pos : pos + 100]) for pos in range(len(squared_scores))
        )
        top_scores = sorted([*word_scores.values(), 0, 0], reverse=True)[:3]
        return [1, *top_scores, math.log1p(max_window_sum)]

    weights = fitted_model.logistic.weights
    design_matrix = np.array([extract_features(*row) for row in rows])
    residuals = [label for _, label in rows] - 1 / (
        1 + np.exp(-design_matrix @ weights)
    )
    assert residuals @ design_matrix == pytest.approx([0, *0.1 * weights[1:]], abs=1e-4)
    unseen_texts = [generate_toxic_text(100 + n, 500, INSULTS[:n]) for n in range(5)]
    expected = [
        1 / (1 + math.exp(-weights @ extract_features(text))) for text in unseen_texts
    ]
    assert fitted_model.scores(pa.array(unseen_texts)) == pytest.approx(expected)


def test_training_sample_is_bounded_untruncated_and_deterministic(spark):
    texts = [generate_text(i, 40) for i in range(400)] + ["x" * 9_000]
    docs = make_text_df(spark, texts)
    sample = collect_sorted(sample_distinct_texts(docs, max_bytes=8_000), "text")
    assert 7_500 < sum(len(text) for text, in sample) <= 8_000 and set(sample) < set(
        zip(texts)
    )
    assert (
        collect_sorted(
            sample_distinct_texts(docs.repartition(3), max_bytes=8_000), "text"
        )
        == sample
    )
    assert sample_distinct_texts(docs, max_bytes=10**6, max_texts=50).count() == 50


def test_fit_uses_all_labelled_texts_in_large_dataset(spark):
    # These labelled texts are synthetic; the numeric suffix only makes each one unique.
    n_texts, n_toxic = 120_000, 12_000
    labelled_df = spark.range(n_texts).selectExpr(
        "IF(id % 10 = 0, 'fool ', 'take ') || (id + 9990000000) AS text",
        "int(id % 10 = 0) AS label",
    )
    conflicting_df = (
        labelled_df.filter("label = 1").limit(50).selectExpr("text", "0 AS label")
    )
    fitted_model = fit_toxicity_model(labelled_df.union(conflicting_df))
    lexicon = fitted_model.lexicon
    weights = fitted_model.logistic.weights
    assert lexicon.toxic_share == (n_toxic + 1) / (n_texts + 2)
    assert set(zip(lexicon.toxic, lexicon.clean)) == {(n_toxic, 0)}

    batch = pa.record_batch(
        {"text": ["fool " * n_toxic, "take " * (n_texts - n_toxic)]}
    )
    ngrams, counts = deobfuscation._count_ngrams(batch)
    expected = deobfuscation.CharNgramModel(ngrams, counts).cost(ngrams)
    assert fitted_model.decoder.language.cost(ngrams) == pytest.approx(
        expected, rel=1e-12
    )

    labels = np.array([1, 0])
    features = lexicon.features(
        fitted_model.decoder.restore(pa.array(["fool", "take"])), labels
    )
    residuals = (labels - fitted_model.logistic.probability(features)) * [
        n_toxic,
        n_texts - n_toxic,
    ]
    assert residuals @ features == pytest.approx(0.1 * weights[1:], abs=1e-4)


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    pairs = zip(
        OBFUSCATIONS, ["1d10t", "f00l", *["l0ser", "w0rthless"] * len(OBFUSCATIONS)][1:]
    )
    toxic = [
        generate_toxic_text(i, 80, [*pair, "5tupid"]) for i, pair in enumerate(pairs)
    ]
    toxic.append((generate_text(1, 40_000) + " ") * 20 + "1d10t l o s e r stuuupid")
    assert len(toxic[-1]) > CHUNK_BYTES
    clean = [generate_text(1_000 + i, 20 * i) for i in range(30)] + EDGE_CASE_TEXTS
    actual = collect_by_key(score_toxicity(make_text_df(spark, toxic + clean), model))
    assert [actual[i]["predicted"] for i in sorted(actual)] == [1] * len(toxic) + [
        0
    ] * len(clean)
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    assert {row["score"] for row in actual.values() if not row["text"]} == {0.0}


def test_scores_fully_leetspeak_words_and_ignores_numbers(spark):
    # These insults, obfuscations and numbers are synthetic test data.
    rows = [(generate_text(i, 100), 0) for i in range(300)]
    rows += [(generate_toxic_text(-i, 100, ["ass", "tool"]), 1) for i in range(60)]
    labelled_df = create_local_df(spark, rows, "text string, label int")
    fitted_model = fit_toxicity_model(labelled_df, fit_decoder(labelled_df))
    cases = dict.fromkeys(
        ["@$$", "455", "4 $ $", "4.5.5", "(455)", "@$$!!!", "@$$$$$"], "ass"
    )
    cases |= {"7001": "tool", "a @$$": "a ass", "@$$ @$$": "ass ass"}
    cases |= dict.fromkeys(
        ["2024", "1000000", "294553", "555-0455", "10.0.0.1", "4", "!!!"], ""
    )
    restored = records(
        deobfuscate_texts(
            make_text_df(spark, list(cases)).coalesce(1), fitted_model.decoder
        )
    )
    assert {row["text"]: row["restored"] for row in restored} == cases
    texts = [
        generate_toxic_text(1, 100, tokens)
        for tokens in (["@$$", "7001"], ["2024", "294553"])
    ]
    assert (fitted_model.scores(pa.array(texts)) >= 0.5).tolist() == [True, False]


def test_lexicon_retains_weak_term_among_many_stronger_terms(spark, model):
    # These labelled texts are synthetic test data.
    strong_terms_text = random_words(25_000)
    rows = [
        (f"{text} {generate_text(i, 5)}", 1)
        for i, text in enumerate([strong_terms_text] * 3 + ["nitwit"] * 2)
    ]
    rows += [(generate_text(i, 50), 0) for i in range(200)]
    labelled_df = create_local_df(spark, rows, "text string, label int")
    lexicon = fit_toxicity_model(labelled_df, model.decoder).lexicon
    assert lexicon.features(model.decoder.restore(pa.array(["nitwit"])))[0, 0] > 0
    assert len(lexicon.terms) > 100_000


def test_filtering_preserves_duplicate_rows_and_conflicting_columns(spark, model):
    rows = [
        (None, "take mino"),
        (None, "take mino"),
        (1, None),
        (2, "idiot loser fool"),
    ]
    docs = with_columns_named(
        make_text_df(spark, rows), "score", "predicted", "row", "_results"
    )
    assert collect_sorted(drop_toxic(docs, model)) == collect_sorted(
        docs.filter("doc_id IS NULL OR doc_id = 1")
    )
    assert score_toxicity(docs, model).columns == docs.columns


def test_join_labels_resolves_duplicates_and_drops_invalid_labels(spark):
    rows = [(0, 0), (0, 1), (1, 0), (1, 0), (2, None), (3, 7), (None, 1)]
    labels = create_local_df(spark, rows, "doc_id long, toxic int")
    docs = make_text_df(spark, ["a", "b", "c", "d", (None, "e")])
    assert collect_sorted(join_labels(docs, labels, "toxic")) == [("a", 1), ("b", 0)]


def test_model_without_toxic_examples_predicts_non_toxic(spark, examples, model):
    for condition in ("label = 0", "false"):
        fitted_model = fit_toxicity_model(examples.filter(condition), model.decoder)
        assert fitted_model.scores(pa.array(["idiot loser fool"]))[0] < 0.5


def test_held_out_accuracy_with_thousands_of_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    actual = collect_by_key(queries.toxicity_scores(spark, data_dir))
    held_out = [
        label
        for label in stored(data_dir, "labels")
        if actual[label["doc_id"]]["held_out"]
    ]
    for class_id, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [
            actual[x["doc_id"]]["predicted"] for x in held_out if x["toxic"] == class_id
        ]
        assert predictions.count(class_id) >= min_recall * len(predictions) > 0


def test_classification_is_robust_to_text_length(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    docs, labels = (
        read_table_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    fitted_model = recipes.train_toxicity_model(docs, labels)
    clean_ids = {
        label["doc_id"] for label in stored(data_dir, "labels") if label["toxic"] == 0
    }
    english_docs = [x for x in stored(data_dir, "documents") if x["lang"] == "en"]
    clean_words = " ".join(
        x["text"] for x in english_docs if x["doc_id"] in clean_ids
    ).split()
    # The toxic texts are synthetic: clean prose with every 60th word replaced by an insult.
    insults = itertools.cycle(
        ["idiot", "loser", "stupid", "worthless", "moron", "clown"]
    )
    toxic_words = [
        word if pos % 60 else next(insults) for pos, word in enumerate(clean_words)
    ]
    assert len(clean_words) >= 100_000
    for n_words in (2_000, 30_000, 100_000):
        scores = fitted_model.scores(
            pa.array(
                [" ".join(words[:n_words]) for words in (toxic_words, clean_words)]
            )
        )
        assert (scores >= 0.5).tolist() == [True, False], n_words

    texts = pa.array([x["text"] for x in english_docs[:400]])
    flagged = texts.filter(fitted_model.scores(texts) >= 0.5).to_pylist()
    padded = pa.array([" ".join([text, *clean_words[:30_000]]) for text in flagged])
    assert len(flagged) >= 20 and (fitted_model.scores(padded) >= 0.5).all()


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    actual = collect_by_key(queries.toxicity_scores(spark, corpus_dir))
    labels = stored(corpus_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in actual.items()
    )
    held_out = [label for label in labels if actual[label["doc_id"]]["held_out"]]
    for class_id, min_recall in ((0, 0.97), (1, 0.7)):
        predictions = [
            actual[x["doc_id"]]["predicted"] for x in held_out if x["toxic"] == class_id
        ]
        assert predictions.count(class_id) >= min_recall * len(predictions) > 0

    flipped_labels = [
        x | {"toxic": int(not x["toxic"])} if x in held_out else x for x in labels
    ]
    write_with_sample_schema(corpus_dir, tmp_path, "labels", flipped_labels)
    write_with_sample_schema(
        corpus_dir, tmp_path, "documents", stored(corpus_dir, "documents")
    )
    rescored = collect_by_key(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(
        rescored[doc_id]["score"] == pytest.approx(row["score"])
        for doc_id, row in actual.items()
    )
