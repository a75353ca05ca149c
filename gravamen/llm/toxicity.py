"""Toxicity scoring on deobfuscated text.

A few words can make a text of any length toxic, so averaging would dilute the signal. Instead, each
word and word stem gets an *evidence* weight: how much more often it occurs in toxic texts than in
clean ones. A text's score is a logistic function of its three highest-evidence words and its
densest passage: the window of words with the most evidence. Surrounding clean text doesn't lower
a passage's score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.llm.arrays import (
    as_numpy,
    flatten_binary_array,
    positions_in_runs,
    mix64,
    sorted_distinct,
)
from gravamen.llm.batches import iter_text_chunks, apply_text_udf
from gravamen.llm.deobfuscation import Decoder, fit_decoder, deobfuscate_texts
from gravamen.llm.labelled import LogisticModel, fit_logistic
from gravamen.llm.words import Words, split_words
from gravamen.operators.joins import lookup_join_stored
from gravamen.storage.scratch import Materializer, temporary_tables

_STEM_BYTES = range(4, 9)
_NO_TERM = 0
_TOP_WORD_COUNT = 3
# Evidence is smoothed as if each term had also been seen in this many average texts.
_PRIOR_PSEUDOCOUNT = 5.0
# Only evidence above this many nats counts, since many terms reach lower values by chance.
_MIN_EVIDENCE = 1.3
# Passage window size in words. Shorter texts are treated as if padded with clean words.
_PASSAGE_WORDS = 100
_TRAINING_CHUNK_BYTES = 2**21
_FEATURES = (*(f"word_{rank}" for rank in range(_TOP_WORD_COUNT)), "passage")
# Compression saves disk space, and small row groups let many tasks read one file in parallel.
_TEXT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 * 2**20}


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, with their counts in toxic and clean training texts.

    A term is counted once for each distinct word in a text that has it.
    """

    terms: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def features(self, words: Words, labels: np.ndarray | None = None) -> np.ndarray:
        """Return the evidence of each text's top distinct words, and its peak passage density.

        For training texts, pass ``labels`` to exclude each text's own counts (leave-one-out), so
        that it is scored like an unseen text.
        """
        terms = _hash_terms(words)
        lexicon_idx = self.terms.get_indexer(terms.ravel()).reshape(terms.shape)
        hit_positions = np.flatnonzero((lexicon_idx >= 0).any(axis=1)[words.slots])
        hit_text_ids = np.searchsorted(words.offsets, hit_positions, "right") - 1
        pairs, hit_to_pair = np.unique(
            hit_text_ids << 32 | words.slots[hit_positions], return_inverse=True
        )
        text_ids = pairs >> 32
        word_ids = pairs & 0xFFFFFFFF
        pair_idx, term_idx = np.nonzero(lexicon_idx[word_ids] >= 0)
        toxic, clean = (
            counts[lexicon_idx[word_ids[pair_idx], term_idx]]
            for counts in (self.toxic, self.clean)
        )
        if labels is not None:
            text_term_codes, _ = pd.factorize(
                text_ids[pair_idx] << 32 | lexicon_idx[word_ids[pair_idx], term_idx]
            )
            own_counts = np.bincount(text_term_codes)[text_term_codes]
            is_toxic = labels[text_ids[pair_idx]] == 1
            toxic = toxic - own_counts * is_toxic
            clean = clean - own_counts * ~is_toxic
        evidence = np.zeros(len(word_ids))
        np.maximum.at(
            evidence,
            pair_idx,
            np.log(_lift(toxic, clean, self.toxic_share)) - _MIN_EVIDENCE,
        )

        order = np.lexsort((-evidence, text_ids))
        ranks = positions_in_runs(text_ids[order])
        top_idx = order[ranks < _TOP_WORD_COUNT]
        features = np.zeros((words.n_texts, _TOP_WORD_COUNT + 1))
        features[text_ids[top_idx], ranks[ranks < _TOP_WORD_COUNT]] = evidence[top_idx]
        # The densest window starts at a lexicon hit. Squaring favours high-evidence words.
        prefix_sums = np.append(0, np.cumsum(evidence[hit_to_pair] ** 2))
        max_density = np.zeros(words.n_texts)
        window_ends = np.searchsorted(
            hit_positions,
            np.minimum(hit_positions + _PASSAGE_WORDS, words.offsets[hit_text_ids + 1]),
        )
        np.maximum.at(
            max_density, hit_text_ids, prefix_sums[window_ends] - prefix_sums[:-1]
        )
        features[:, -1] = np.log1p(max_density)
        return features


@dataclass(frozen=True)
class ToxicityModel:
    decoder: Decoder
    lexicon: Lexicon
    logistic: LogisticModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = self.decoder.restore(texts)
        has_words = np.diff(words.offsets) > 0
        return self.logistic.probability(self.lexicon.features(words)) * has_words


def fit_toxicity_model(
    examples: DataFrame, decoder: Decoder | None = None
) -> ToxicityModel:
    """Fit a toxicity model on all rows of ``text`` and a binary (0 or 1) ``label``.

    Every text is used in full to fit the lexicon, the weights and, if not provided, the
    ``decoder``. Only aggregates are collected, so model size scales with the vocabulary rather than
    the row count. Duplicate texts count once, as toxic if any copy is. Unlabelled rows are ignored.
    If there are no toxic examples, nothing is scored as toxic.
    """
    spark = examples.sparkSession
    labelled = examples.where(F.isnotnull("label")).select(
        "text", F.col("label").cast("int")
    )
    with temporary_tables(spark, "toxicity-words") as materialize:
        with temporary_tables(spark, "toxicity-examples") as materialize_examples:
            deduplicated = _deduplicate_labelled_texts(labelled, materialize_examples)
            decoder = decoder or fit_decoder(deduplicated)
            deobfuscated = deobfuscate_texts(deduplicated, decoder).selectExpr(
                "restored AS text", "label"
            )
            train_df = materialize(deobfuscated, **_TEXT_WRITE_OPTIONS)
        n_texts, n_toxic = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        lexicon = _count_terms(train_df, (n_toxic + 1) / (n_texts + 2))
        schema = ", ".join([*(f"{name} double" for name in _FEATURES), "label int"])
        features_df = materialize(
            train_df.mapInArrow(partial(_extract_features, lexicon), schema)
        )
        return ToxicityModel(decoder, lexicon, fit_logistic(features_df, _FEATURES))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) columns.

    Only the text column is read, without truncation. Null texts and texts without words score 0.
    All rows are preserved, including duplicates, and empty input produces empty output. Existing
    columns with either name are replaced.
    """

    def score_batch(texts: pa.Array):
        scores = model.scores(texts)
        return scores, scores >= 0.5

    return apply_text_udf(docs, text, score_batch, "score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts as toxic, preserving all columns."""
    wrapped = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return score_toxicity(wrapped, model).where("predicted = 0").select("row.*")


def _deduplicate_labelled_texts(
    labelled: DataFrame, materialize: Materializer
) -> DataFrame:
    """Deduplicate texts, keeping the max label. Only texts with a duplicate hash are grouped."""
    hashed = materialize(
        labelled.withColumn("hash", F.xxhash64("text")), **_TEXT_WRITE_OPTIONS
    )
    duplicate_hashes = materialize(hashed.groupBy("hash").count().where("count > 1"))
    with_counts = lookup_join_stored(hashed, duplicate_hashes, "hash", "left")
    deduplicated = (
        with_counts.where("count IS NOT NULL")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    return (
        with_counts.where("count IS NULL")
        .select("text", "label")
        .unionByName(deduplicated)
    )


def _count_terms(train_df: DataFrame, toxic_share: float) -> Lexicon:
    term_counts = (
        train_df.mapInArrow(_partial_term_counts, "term long, toxic int, clean int")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    # Also keep terms that only pass the threshold under leave-one-out scoring of a clean text.
    lift = _lift(F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)), toxic_share)
    lexicon_df = term_counts.where((F.col("toxic") > 1) & (F.log(lift) > _MIN_EVIDENCE))
    terms, toxic, clean = map(as_numpy, lexicon_df.toArrow().columns)
    return Lexicon(pd.Index(terms), toxic, clean, toxic_share)


def _partial_term_counts(batches):
    for chunk in iter_text_chunks(batches, _TRAINING_CHUNK_BYTES):
        words = split_words(chunk["text"])
        terms, (text_ids, word_ids) = _hash_terms(words), _distinct_text_word_pairs(
            words
        )
        word_label_idx = 2 * word_ids + as_numpy(chunk["label"])[text_ids]
        word_counts = np.bincount(word_label_idx, minlength=2 * len(terms)).reshape(
            -1, 2
        )
        term_codes, unique_terms = pd.factorize(terms[terms != _NO_TERM])
        clean, toxic = (
            np.bincount(term_codes, counts).astype(np.int32)
            for counts in word_counts[np.nonzero(terms != _NO_TERM)[0]].T
        )
        yield pa.record_batch({"term": unique_terms, "toxic": toxic, "clean": clean})


def _extract_features(lexicon: Lexicon, batches):
    for chunk in iter_text_chunks(batches, _TRAINING_CHUNK_BYTES):
        words = split_words(chunk["text"])
        features = lexicon.features(words, as_numpy(chunk["label"]))
        yield pa.record_batch(dict(zip(_FEATURES, features.T), label=chunk["label"]))


def _lift(toxic, clean, toxic_share: float):
    """Return the smoothed ratio of a term's frequency in toxic texts to that in clean texts."""
    return (toxic / toxic_share + _PRIOR_PSEUDOCOUNT) / (
        clean / (1 - toxic_share) + _PRIOR_PSEUDOCOUNT
    )


def _hash_terms(words: Words) -> np.ndarray:
    """Hash each distinct word and its stems, using ``_NO_TERM`` where the word is too short."""
    data, offsets = flatten_binary_array(words.distinct)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    prefixes = (
        np.lib.stride_tricks.sliding_window_view(padded, 8)[offsets[:-1]]
        .view("<u8")
        .ravel()
    )
    word_hashes = words.hashes()
    lengths = np.diff(offsets)
    stem_hashes = [
        np.where(lengths >= size, mix64(prefixes & np.uint64(256**size - 1)), _NO_TERM)
        for size in _STEM_BYTES
    ]
    return np.column_stack([word_hashes, *stem_hashes]).view(np.int64)


def _distinct_text_word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text ID, word ID) pairs as two parallel arrays."""
    pairs = sorted_distinct(words.owners() << 32 | words.slots)
    return pairs >> 32, pairs & 0xFFFFFFFF
