"""Clean complaint narratives and flag urgent ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.functions.sql import prevent_filter_pushdown, aliased_exprs
from gravamen.functions.text import (
    BOILERPLATE,
    clean_narrative,
    contains_any_phrase,
    extract_phrases,
    has_min_cleaned_length,
)
from gravamen.schemas import NARRATIVE

MIN_CHARS = 20

# Maps urgency categories, in reporting order, to their trigger phrases.
URGENCY_RULES = {
    "Fraud / Scam": ("fraud", "scam", "identity theft", "stolen identity"),
    "Unauthorized Activity": ("unauthorized", "not authorized", "did not authorize"),
    "Legal / Escalation": ("lawsuit", "attorney", "legal action", "court", "sue"),
    "Foreclosure / Repossession": (
        "foreclosure",
        "repossession",
        "repossess",
        "eviction",
    ),
    "Immediate Financial Harm": (
        "urgent",
        "emergency",
        "immediately",
        "financial hardship",
        "unable to pay",
    ),
}

UrgencyRules = Mapping[str, Sequence[str]]


def clean_narratives(
    df: DataFrame,
    text_col: str = NARRATIVE,
    boilerplate: Sequence[str] = BOILERPLATE,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Keep rows with a usable narrative and add ``cleaned_narrative`` and ``narrative_word_count``.

    A narrative is usable if at least ``min_chars`` characters remain after removing links,
    redaction masks, numbers and boilerplate.
    """
    word_count_sql = "octet_length(cleaned_narrative) - octet_length(replace(cleaned_narrative, ' ')) + 1"
    return (
        df.filter(F.col(text_col).isNotNull())
        .withColumn(
            "cleaned_narrative",
            prevent_filter_pushdown(clean_narrative(text_col, boilerplate)),
        )
        .filter(F.octet_length("cleaned_narrative") >= max(min_chars, 1))
        .withColumn("narrative_word_count", F.expr(word_count_sql))
    )


def filter_usable_narratives(
    df: DataFrame,
    text_col: str = NARRATIVE,
    boilerplate: Sequence[str] = BOILERPLATE,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Apply the same filter as :func:`clean_narratives` without adding the cleaned text."""
    return df.filter(F.col(text_col).isNotNull()).filter(
        has_min_cleaned_length(text_col, max(min_chars, 1), boilerplate)
    )


def add_urgency_categories(
    df: DataFrame, text_col: str = NARRATIVE, rules: UrgencyRules = URGENCY_RULES
) -> DataFrame:
    """Add ``categories``, the urgency categories that match the raw text, in rule order."""
    matched = [
        F.when(contains_any_phrase("_found", phrases), name)
        for name, phrases in rules.items()
    ]
    return (
        df.withColumn(
            "_found", extract_phrases(text_col, chain.from_iterable(rules.values()))
        )
        .withColumn("categories", F.array_compact(F.array(*matched)))
        .drop("_found")
    )


def detect_urgency(
    df: DataFrame, text_col: str = NARRATIVE, rules: UrgencyRules = URGENCY_RULES
) -> DataFrame:
    """Add a 0/1 ``urgency_flag`` and ``urgency_reason``, which lists the matched categories."""
    return add_urgency_categories(df, text_col, rules).select(
        *df.columns,
        *aliased_exprs(
            urgency_flag="least(size(categories), 1)",
            urgency_reason="IF(size(categories) > 0, array_join(categories, ' | '), NULL)",
        ),
    )
