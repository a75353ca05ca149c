"""Select text similar to a target corpus using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on the target and one on
the raw corpus. A text's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k samples k texts without replacement, with
probability proportional to weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.llm.arrays import mix64
from gravamen.llm.batches import (
    collect_dense_vector,
    sum_counts,
    deterministic_uniform,
    apply_text_udf,
)
from gravamen.llm.words import WHITESPACE_PUNCTUATION_BYTE_CLASSES, split_words
from gravamen.operators.ranking import number_rows
from gravamen.storage.scratch import checkpoint


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw corpus probability for each hash bucket."""

    log_ratios: np.ndarray

    def log_weights(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log importance weight and n-gram count."""
        weights = np.zeros(len(texts))
        ngram_counts = np.zeros(len(texts), np.int64)
        for doc_indices, buckets in hash_ngrams(texts, len(self.log_ratios)):
            weights += np.bincount(doc_indices, self.log_ratios[buckets], len(texts))
            ngram_counts += np.bincount(doc_indices, minlength=len(texts))
        return weights, ngram_counts


def hash_ngrams(texts: pa.Array, n_buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the document index and hash bucket of every unigram and bigram.

    Punctuation runs are tokens and case is preserved, since both help separate prose from noise.
    """
    words = split_words(texts, WHITESPACE_PUNCTUATION_BYTE_CLASSES)
    vocab_hashes = words.hashes()
    doc_indices = words.owners()
    same_doc = doc_indices[1:] == doc_indices[:-1]
    bigram_hashes = (
        mix64(vocab_hashes)[words.slots[:-1]] + vocab_hashes[words.slots[1:]]
    )
    return [
        (doc_indices, (vocab_hashes % n_buckets).astype(np.int64)[words.slots]),
        (
            doc_indices[1:][same_doc],
            (bigram_hashes[same_doc] % n_buckets).astype(np.int64),
        ),
    ]


def fit_importance_model(
    target_docs: DataFrame,
    raw_docs: DataFrame,
    text_col: str = "text",
    n_buckets: int = 2**16,
    smoothing: float = 10.0,
) -> ImportanceModel:
    """Fit an importance model from the n-gram counts of the target and raw corpora.

    Both distributions get the same uniform prior, equivalent to ``smoothing`` target n-grams per
    bucket, so buckets that are rare in both have little effect. If either corpus has no words, all
    weights are 1.
    """
    count_fn = partial(_count_buckets, n_buckets)
    target_counts, raw_counts = (
        collect_dense_vector(
            sum_counts(df.select(F.col(text_col).alias("text")), count_fn), n_buckets
        )
        for df in (target_docs, raw_docs)
    )
    if not (target_counts.any() and raw_counts.any()):
        return ImportanceModel(np.zeros(n_buckets))
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return ImportanceModel(
        np.log((target_counts + smoothing) / (expected_counts + smoothing))
    )


def compute_importance_weights(
    docs: DataFrame, model: ImportanceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``log_weight`` and ``n_ngrams`` for the full text; both are 0 for null or empty text.

    All rows are preserved, including duplicates, and empty input returns no rows. Existing columns
    with these names are overwritten.
    """
    return apply_text_udf(
        docs, text_col, model.log_weights, "log_weight double, n_ngrams long"
    )


def gumbel_top_k(
    weighted_docs: DataFrame, k: int, seed: int = 0, key_col: str = "doc_id"
) -> DataFrame:
    """Add a 1-based ``draw_rank`` and a ``selected`` flag that is true for the top ``k`` rows.

    The noise is a hash of the seed, key and weight, so results are deterministic and duplicate rows
    get consecutive ranks. Texts without n-grams and null weights rank last. If there are fewer than
    ``k`` rows, all are selected. Existing columns with these names are overwritten. Ranking uses a
    distributed sort, so ``k`` can be any size; drop unneeded wide columns first.
    """
    noise = -F.log(-F.log(deterministic_uniform(seed, key_col, "log_weight")))
    perturbed = weighted_docs.select(
        F.struct("*").alias("row"),
        (F.col("n_ngrams") > 0).alias("has_words"),
        (F.col("log_weight") + noise).alias("draw"),
        F.col(key_col).alias("key"),
    )
    order = [
        F.desc_nulls_last("has_words"),
        F.desc_nulls_last("draw"),
        F.asc_nulls_last("key"),
    ]
    ranked = number_rows(checkpoint(perturbed), order, "rank")
    rank = F.col("rank")
    row = F.col("row").withField("draw_rank", rank).withField("selected", rank <= k)
    return ranked.select(row.alias("row")).select("row.*")


def _count_buckets(
    n_buckets: int, chunk: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    ngrams = hash_ngrams(chunk["text"], n_buckets)
    counts = sum(np.bincount(buckets, minlength=n_buckets) for _, buckets in ngrams)
    return np.flatnonzero(counts), counts[counts > 0]
