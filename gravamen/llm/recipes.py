"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from gravamen.llm.batches import configure_arrow_batch_size
from gravamen.llm.bpe import encode_texts
from gravamen.llm.labelled import in_fold, join_labels
from gravamen.llm.mixing import cyclic_weights, compute_sampling_rates
from gravamen.llm.secret_scan import (
    RandomnessModel,
    fit_randomness_model,
    generate_training_samples,
)
from gravamen.llm.toxicity import ToxicityModel, fit_toxicity_model
from gravamen.llm.vocabulary import read_ranks, vocabulary_path
from gravamen.sources.tables import spread


def prepare(docs: DataFrame) -> DataFrame:
    """Cap the Arrow batch size and partition documents across all cores for expensive stages."""
    configure_arrow_batch_size(docs.sparkSession)
    return spread(docs, "doc_id")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are reserved for evaluation."""
    return in_fold("doc_id", folds=5, fold=0)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the decoder and scorer on labelled documents, excluding the held-out split."""
    return fit_toxicity_model(join_labels(docs, labels.filter(~is_held_out()), "toxic"))


def train_randomness_model(docs: DataFrame) -> RandomnessModel:
    """Train a model to distinguish random strings from identifiers built from corpus words."""
    return fit_randomness_model(generate_training_samples(docs))


def compute_mix_rates(docs: DataFrame) -> DataFrame:
    """Compute per-source sampling rates, cycling through the weights 3, 1, 2.

    The total budget is 150% of the corpus word count, and each source is capped at two epochs.
    """
    return compute_sampling_rates(
        docs, cyclic_weights([3, 1, 2]), budget=1.5, max_rate=2.0
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, two verification digests and ``ids``.

    ``ids_sha256`` hashes the token IDs as little-endian 32-bit integers. ``decoded_sha256`` hashes
    the decoded bytes, which match the original text.
    """
    token_ranks = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return encode_texts(
        docs.select("doc_id", "text"), token_ranks, digests=True
    ).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids_sha256", "decoded_sha256", "ids"
    )
