"""Tests for cleaning, urgency and sentiment using synthetic text and hand-computed results."""

import math
import random
import re

import pytest

from gravamen.functions.text import BOILERPLATE
from gravamen.operators.frames import create_local_df
from gravamen.operators.narratives import (
    clean_narratives,
    detect_urgency,
    filter_usable_narratives,
)
from gravamen.operators.sentiment import label_sentiment, score_sentiment
from tests.support import collect_sorted

LEXICON = [
    ("good", "valence", 2.0),
    ("bad", "valence", -2.0),
    ("meh", "valence", 0.1),
    ("okay", "valence", 0.2),
    ("slow", "valence", -0.3),
    ("very", "degree", 0.293),
    ("not", "negator", -0.74),
    ("isn't", "negator", -0.74),
]
EXPECTED_VALENCES = {
    "nothing known here!": 0,
    "123 ...": 0,
    "(good)": 2,
    "a GOOD one": 2.733,
    "A GOOD ONE": 2,
    "very bad": -2.293,
    "very much bad": -2,
    "very -- 42 bad": -2.293,
    "isn't a b good": -1.48,
    "not a b c good": 2,
    "not not good": 2 * 0.74**2,
    "good But bad but bad": 1 - 3 - 3,
    "bad!!!!!!": -2 - 4 * 0.292,
    "meh okay slow!!": 0,
}


def make_texts_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "id int, text string")


def test_sentiment_rules(spark):
    lexicon_df = create_local_df(
        spark, LEXICON, "token string, kind string, weight double"
    )
    scores = collect_sorted(
        score_sentiment(
            make_texts_df(spark, EXPECTED_VALENCES), lexicon_df, "id", "text"
        )
    )
    expected = {
        text: round(s / math.sqrt(s * s + 15), 4)
        for text, s in EXPECTED_VALENCES.items()
    }
    assert {
        text: score for text, (_, score) in zip(EXPECTED_VALENCES, scores)
    } == expected


def test_neutral_sentiment_bounds_are_exclusive(spark):
    expected = [
        (-0.05, "Negative"),
        (-0.0499, "Neutral"),
        (0.0499, "Neutral"),
        (0.05, "Positive"),
    ]
    scores_df = create_local_df(
        spark, [row[:1] for row in expected], "sentiment_score double"
    )
    assert collect_sorted(label_sentiment(scores_df)) == expected


def test_overlapping_urgency_phrases_match_all_categories(spark):
    rules = {"short": ["Late"], "long": ["late fee"], "shifted": ["fee (x)"]}
    texts = ["LATE FEE (X)", "late feed", "latest fee", None]
    flagged_df = detect_urgency(make_texts_df(spark, texts), "text", rules).drop("text")
    assert collect_sorted(flagged_df) == [
        (0, 1, "short | long | shifted"),
        (1, 1, "short"),
        (2, 0, None),
        (3, 0, None),
    ]


@pytest.mark.parametrize("boilerplate", [BOILERPLATE, ("AB",), ()])
def test_cleaning_matches_reference_implementation(spark, boilerplate):
    def clean_text_reference(text):
        words = []
        for token in text.lower().split():
            url_starts = [
                i for i in range(len(token)) if token[i:-1].startswith(("http", "www."))
            ]
            token = token[: min(url_starts, default=None)]
            if "@" not in token[1:-1]:
                runs = [
                    run
                    for run in re.findall(r"\w+", token)
                    if run == "x" or set(run) != {"x"}
                ]
                words += re.findall("[a-z]+", " ".join(runs))
        return " ".join(
            word for word in words if word not in map(str.lower, boilerplate)
        )

    fragments = [
        *" " * 12,
        *["ab", "Cd"] * 5,
        *"x X xx http www. @ é 𝐀 _ 7 - please thank s".split(),
    ]
    rng = random.Random(11)
    texts = [
        "".join(rng.choices([*fragments, "\n", "\xa0"], k=45)) for _ in range(4_000)
    ]
    texts += [" ".join(rng.choices(fragments[12:], k=11)) for _ in range(4_000)]
    cleaned_texts = enumerate(map(clean_text_reference, texts))
    expected = [
        (i, text, len(text.split())) for i, text in cleaned_texts if len(text) >= 20
    ]
    assert 0.05 < len(expected) / len(texts) < 0.95

    df = make_texts_df(spark, texts)
    assert (
        collect_sorted(clean_narratives(df, "text", boilerplate).drop("text"))
        == expected
    )
    assert collect_sorted(filter_usable_narratives(df, "text", boilerplate), "id") == [
        row[:1] for row in expected
    ]
