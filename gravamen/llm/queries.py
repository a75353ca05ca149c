"""Queries that run each operator on a full input table with production settings.

Every query takes a SparkSession and the directory containing the ``documents``, ``labels``,
``embeddings`` and ``pages`` tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.llm import (
    alignment,
    language,
    mixing,
    recipes,
    resampling,
    secret_scan,
    toxicity,
    warc,
    whitening,
)
from gravamen.llm.exact_search import exact_top_k
from gravamen.llm.jaccard_join import similarity_groups
from gravamen.llm.labelled import in_fold, join_labels
from gravamen.llm.posting_index import build_index
from gravamen.llm.repeats import RepeatSettings, remove_repeats
from gravamen.llm.tokenizer_files import read_byte_level, read_sentencepiece
from gravamen.llm.vectors import is_valid_vector
from gravamen.llm.vocabulary import read_ranks, vocabulary_path
from gravamen.sources.tables import read_table_with_inferred_schema, spread
from gravamen.storage.scratch import new_scratch_path, scratch_table

# The pages table has no capture timestamp, so its WARC records use this fixed value.
CAPTURED_AT = datetime(2026, 9, 15, tzinfo=timezone.utc)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 20% ``held_out`` split are never used."""
    docs = _load_documents(spark, data_dir, "doc_id", "text")
    model = recipes.train_toxicity_model(
        docs, read_table_with_inferred_schema(spark, data_dir, "labels")
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", recipes.is_held_out().alias("held_out"), "score", "predicted"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    return recipes.tokenize(_load_documents(spark, data_dir, "doc_id", "text")).drop(
        "ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count (``size``) and words sampled into the mix (``taken``)."""
    docs = _load_documents(spark, data_dir, "doc_id", "source", "text")
    docs_with_copies = mixing.assign_copy_counts(docs, recipes.compute_mix_rates(docs))
    return docs_with_copies.withColumn("size", mixing.word_count("text")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling ``selected`` it.

    The target set is the text labelled high quality, excluding the 20% ``held_out`` split. The
    sampling fraction is the target's share of the labelled documents, or 1 if there are no labels.
    ``score`` is the probability that the text comes from the target rather than the raw corpus.
    """
    docs = _load_documents(spark, data_dir, "doc_id", "text")
    labels = read_table_with_inferred_schema(spark, data_dir, "labels").filter(
        ~recipes.is_held_out()
    )
    examples = join_labels(docs, labels, "quality")
    model = resampling.fit_importance_model(examples.filter("label = 1"), docs)
    positive_rate = examples.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
    weighted_docs = resampling.compute_importance_weights(docs, model).drop("text")
    target_probability = 0.5 + 0.5 * F.tanh(F.col("log_weight") / 2)
    return resampling.gumbel_top_k(
        weighted_docs, round(positive_rate * docs.count())
    ).select(
        "doc_id",
        "selected",
        F.when(F.col("n_ngrams") > 0, target_probability).otherwise(0.0).alias("score"),
        "log_weight",
        "draw_rank",
        recipes.is_held_out().alias("held_out"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 by inner product for every 20th vector, quantized in steps of 1/64."""
    vectors = _load_quantized_embeddings(spark, data_dir, 64)
    return exact_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives, read them back and resolve revisit records."""
    pages = spread(read_table_with_inferred_schema(spark, data_dir, "pages"), "page_id")
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.deduplicate(warc.pages_to_captures(pages, CAPTURED_AT)), archive_dir
    )
    headers = scratch_table(
        warc.read_archives(spark, archive_dir, payloads=False), "archive-headers"
    )
    return warc.resolve_revisits(headers).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of rule matches.

    A rule's span covers the full match, so an assignment's span includes the keyword.
    """
    docs = _load_documents(spark, data_dir, "doc_id", "text")
    scanned_docs = secret_scan.find_secrets(
        docs, recipes.train_randomness_model(docs), whole_matches=True
    )

    def filter_by_kind(*kinds: str):
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans):
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    rule_kinds = [rule.kind for rule in secret_scan.RULES]
    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return similarity_groups(
        _load_documents(spark, data_dir, "doc_id", "text"), count_links=False
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 approximate cosine neighbours of every 50th vector using the posting-list index."""
    vectors = read_table_with_inferred_schema(spark, data_dir, "embeddings")
    index = build_index(vectors)
    return index.search(
        vectors.filter("vec_id % 50 = 0"), k=5, ratio=index.ratio_for_recall(k=5)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% ``held_out`` split is excluded from training."""
    docs = _load_documents(spark, data_dir, "doc_id", "lang", "text")
    held_out = in_fold("doc_id", folds=4, fold=2)
    token_ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    model = language.fit_language_model(docs.filter(~held_out), token_ranks)
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten valid vectors, quantized in steps of 1/256, along the top four principal components.

    The model is fitted on the ``n`` distinct vectors. ``deviation`` is a vector's exact squared
    distance from their mean, multiplied by ``n`` squared.
    """
    vectors = _load_quantized_embeddings(spark, data_dir, 256).filter(
        is_valid_vector("embedding")
    )
    model = whitening.fit_whitening(vectors, components=4)
    with_deviation = vectors.withColumn(
        "deviation", model.scaled_deviation("embedding")
    )
    # A non-outer explode makes Spark add a null filter that whitens every vector a second time.
    exploded = whitening.whiten(with_deviation, model).select(
        "*", F.posexplode_outer("whitened")
    )
    return exploded.filter("pos IS NOT NULL").select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score links by corpus frequency."""
    tokenizer_a = read_byte_level(vocabulary_path("byte_bpe_50k.json"))
    tokenizer_b = read_sentencepiece(vocabulary_path("piece_bpe_32k.model"))
    count_cols = "n_a", "n_b", "n_groups"
    docs = _load_documents(spark, data_dir, "doc_id", "text")
    aligned = alignment.align_tokens(
        docs, tokenizer_a, tokenizer_b, columns=(*count_cols, "links", "groups")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    materialized = scratch_table(aligned.withColumn("groups", digest), "token-links")
    return alignment.score_links(
        materialized, alignment.count_links(materialized)
    ).select(
        "doc_id",
        *count_cols,
        F.expr("length(links) DIV 8").alias("n_links"),
        "n_best",
        "count_sum",
        F.col("groups").alias("groups_sha256"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarize the result per document."""
    docs = _load_documents(spark, data_dir, "doc_id", "text")
    removed_bytes_expr = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeats(docs, settings=RepeatSettings(min_length=200)).selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _load_quantized_embeddings(
    spark: SparkSession, data_dir: str, scale: int
) -> DataFrame:
    """Load embeddings multiplied by ``scale`` and rounded down. Non-finite elements become null."""
    quantize_expr = f"IF(abs(x) < double('inf'), floor({scale} * double(x)), NULL)"
    embeddings = read_table_with_inferred_schema(spark, data_dir, "embeddings")
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_expr}) AS embedding"
    )


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return recipes.prepare(
        read_table_with_inferred_schema(spark, data_dir, "documents").select(*columns)
    )
