"""Term extraction, vocabulary building and TF-IDF weighting for cleaned narratives.

Each narrative is vectorized within its own row, so only pre-aggregated term counts are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.errors import BadSettings
from gravamen.functions.sql import aliased_exprs
from gravamen.functions.text import extract_content_words, word_bigrams
from gravamen.operators.ranking import with_totals
from gravamen.storage.scratch import checkpoint

MAX_STOP_WORDS = 20_000
MAX_VOCABULARY = 200_000
# Never a real term. Appended to each narrative so the term aggregation also counts documents.
DOCUMENT_COUNT_SENTINEL = ""
# Each task sends up to a full vocabulary of candidates to the single task that picks the top terms.
_TOP_TERM_TASKS = 128


@dataclass(frozen=True)
class VocabularyLimits:
    """Document frequency thresholds and maximum size of the vocabulary."""

    min_documents: int = 5
    max_document_share: float = 0.9
    size: int = 6_000

    def __post_init__(self) -> None:
        if not 0 < self.size <= MAX_VOCABULARY:
            raise BadSettings(
                f"every task holds the vocabulary; keep it to {MAX_VOCABULARY} terms"
            )


@dataclass(frozen=True)
class Vocabulary:
    """The selected terms in index order, each with its inverse document frequency."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def of(cls, vocabulary_df: DataFrame) -> Vocabulary:
        """Collect the output of :func:`build_vocabulary`, which is bounded by its size limit."""
        rows = sorted(vocabulary_df.select("term_index", "term", "idf").collect())
        return cls(tuple(row.term for row in rows), tuple(row.idf for row in rows))


def collect_stop_words(stop_words: DataFrame) -> list[str]:
    """Collect the stop words to embed in the query plan; raise if there are too many."""
    rows = stop_words.select("word").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise BadSettings(f"a stop word list may have at most {MAX_STOP_WORDS} words")
    return sorted(row.word for row in rows)


def with_words(cleaned_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Replace ``cleaned_narrative`` with ``words``, an array of its content words in order."""
    words = extract_content_words("cleaned_narrative", stop_words)
    return cleaned_df.withColumn("words", words).drop("cleaned_narrative")


def extract_terms(words_column: str = "words") -> Column:
    """Return the unigrams and bigrams of a narrative's content words."""
    return F.concat(words_column, word_bigrams(words_column))


def distinct_terms(terms: Column | str) -> Column:
    """Deduplicate the terms and append ``DOCUMENT_COUNT_SENTINEL``."""
    return F.concat(F.array_distinct(terms), F.array(F.lit(DOCUMENT_COUNT_SENTINEL)))


def build_vocabulary(
    documents: DataFrame, limits: VocabularyLimits = VocabularyLimits()
) -> DataFrame:
    """Return the most frequent terms within ``limits``, indexed alphabetically, with counts and IDF."""
    # Explode both all occurrences and the distinct terms to get both counts in one aggregation.
    term_arrays = F.posexplode(F.array("terms", distinct_terms("terms"))).alias(
        "is_distinct", "listed"
    )
    counts = checkpoint(
        documents.select(extract_terms().alias("terms"))
        .select(term_arrays)
        .selectExpr("explode(listed) AS term", "is_distinct")
        .groupBy("term")
        .agg(
            *aliased_exprs(
                document_count="sum(is_distinct)", term_count="sum(1 - is_distinct)"
            )
        )
        .filter(f"document_count >= {limits.min_documents}")
    )
    return (
        with_totals(counts, documents="max(document_count)")
        .filter(F.col("term") != DOCUMENT_COUNT_SENTINEL)
        .filter(f"document_count <= {limits.max_document_share} * documents")
        .coalesce(_TOP_TERM_TASKS)
        .orderBy(F.desc("term_count"), "term")
        .limit(limits.size)
        .selectExpr(
            "term",
            "row_number() OVER (ORDER BY term) - 1 AS term_index",
            "document_count",
            "term_count",
            "1 + ln((1 + documents) / (1 + document_count)) AS idf",
        )
    )


def tfidf_vectors(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``words`` with the parallel arrays ``term_indices``, ``frequencies`` and ``weights``.

    Weights are ``(1 + ln frequency) * idf``, L2-normalized per narrative.
    Out-of-vocabulary terms are ignored.
    """
    passthrough = [name for name in documents.columns if name != "words"]
    vectorizer = _get_count_vectorizer(
        documents.sparkSession.sparkContext, tuple(vocabulary.terms)
    )
    counts_df = (
        vectorizer.transform(documents.withColumn("terms", extract_terms()))
        .withColumn("counts", F.unwrap_udt("counts"))
        .select(
            *passthrough,
            *aliased_exprs(term_indices="counts.indices", frequencies="counts.values"),
        )
    )
    idf = _array_literal(vocabulary.idf, "double")
    raw_weights = F.zip_with(
        "term_indices", "frequencies", lambda i, tf: (1 + F.ln(tf)) * idf[i]
    )
    # Pass the norm in with array_repeat; inside the lambda it would be recomputed for every weight.
    l2_norm = "sqrt(aggregate(raw, 0D, (squares, w) -> squares + w * w))"
    normalized = (
        f"zip_with(raw, array_repeat({l2_norm}, size(raw)), (w, length) -> w / length)"
    )
    return (
        counts_df.withColumn("raw", raw_weights)
        .withColumn("weights", F.expr(normalized))
        .drop("raw")
    )


def tfidf(documents: DataFrame, vocabulary: Vocabulary, key: str) -> DataFrame:
    """Return one row per vocabulary term in each narrative, with its frequency and weight."""
    entries = tfidf_vectors(documents.select(key, "words"), vocabulary).select(
        key, F.inline(F.arrays_zip("term_indices", "frequencies", "weights"))
    )
    return entries.select(
        key,
        _array_literal(vocabulary.terms, "string")[F.col("term_indices")].alias("term"),
        *aliased_exprs(term_frequency="CAST(frequencies AS BIGINT)", weight="weights"),
    )


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


@lru_cache(maxsize=2)
def _get_count_vectorizer(
    context: SparkContext, terms: tuple[str, ...]
) -> CountVectorizerModel:
    """Return a vectorizer, cached per application because building it takes a JVM call per term."""
    return CountVectorizerModel.from_vocabulary(
        list(terms or [DOCUMENT_COUNT_SENTINEL]), "terms", "counts"
    )
