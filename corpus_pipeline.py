"""Pipeline that turns raw documents into a cleaned, mixed and tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
All stages except the last preserve the input columns, regardless of their names or contents.
Empty input gives empty output, null text is treated as empty, and text is never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.llm import recipes
from gravamen.llm.jaccard_join import drop_near_duplicates
from gravamen.llm.mixing import mix_sources
from gravamen.llm.secret_scan import redact_secrets
from gravamen.llm.toxicity import drop_toxic
from gravamen.sources.tables import read_table_with_inferred_schema
from gravamen.storage.scratch import scratch_table, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no toxic labels, nothing is dropped.

    A very long document is dropped if any passage is toxic. Duplicate rows are kept or dropped
    together.
    """
    docs = recipes.prepare(docs)
    labels_df = read_table_with_inferred_schema(spark, sf_dir, "labels")
    return drop_toxic(docs, recipes.train_toxicity_model(docs, labels_df))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar documents, keeping the smallest ``doc_id`` in each cluster.

    Very long documents are compared in full. Documents with no words are always kept; other
    duplicate rows are reduced to one.
    """
    return drop_near_duplicates(recipes.prepare(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the affected rows; other rows are unchanged.

    Very long documents are scanned and masked in full. Duplicate rows are preserved.
    """
    docs = recipes.prepare(docs)
    wrapped_df = docs.select(F.struct("*").alias("row"), "text")
    masked_df = redact_secrets(wrapped_df, recipes.train_randomness_model(docs))
    is_changed = F.col("text") != F.col("row.text")
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
    }
    columns = (
        updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    )
    return masked_df.select(*columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document zero to two times.

    Copies keep their ``doc_id``. Very long documents contribute their full word count. Duplicate
    rows are counted separately and get the same number of copies.
    """
    docs = recipes.prepare(docs)
    return mix_sources(docs, recipes.compute_mix_rates(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with hashes of the IDs and of the decoded text.

    Very long documents are encoded in full. Each input row gives one output row, including
    duplicates and upsampled copies.
    """
    return recipes.tokenize(recipes.prepare(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output and retaining only the last."""
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with temporary_tables(spark, "corpus-stages") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch_table(final_stage(spark, docs, sf_dir), f"corpus-{final_name}")
