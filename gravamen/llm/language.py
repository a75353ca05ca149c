"""Language identification using unigram models over a fixed public vocabulary of subword pieces.

Each language has its own probability for every piece. A word's likelihood is the sum over all of
its segmentations, computed with the forward algorithm, and a text's likelihood is the product
over its words. Training runs expectation maximisation (EM) on the corpus word counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.llm.arrays import (
    as_numpy,
    flatten_binary_array,
    offsets_to_parent_indices,
    run_offsets,
    slices_by_weight,
)
from gravamen.llm.batches import collect_dense_vector, iter_text_chunks, apply_text_udf
from gravamen.llm.words import split_words
from gravamen.storage.scratch import temporary_tables

UNDETERMINED_LANGUAGE = "und"

# Fit and score languages in groups of this size to bound the intermediate sums in each step.
_LANGUAGES_PER_GROUP = 32
_MAX_LATTICE_CELLS = 2**20
# Fraction of each language's probability mass spread uniformly over all pieces.
_SMOOTHING = 0.01


class PieceTrie:
    """A vocabulary trie that supports vectorised lookups over many words."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        prefix_to_node = {b"": -1} | {
            prefix: node for node, prefix in enumerate(prefixes)
        }
        self.size = len(pieces)
        self.steps = pd.Index(
            [prefix_to_node[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[prefix_to_node[piece] for piece in pieces]] = np.arange(
            self.size
        )


class Lattice:
    """A segmentation lattice of all piece matches in a batch of words, each prefixed with a space.

    If no piece spans a byte boundary, every segmentation splits there and the likelihood
    factorises. Words of any length therefore split into independent *spans* that are processed in
    parallel. Each span has one node per byte boundary, from ``firsts`` to ``lasts``. Arcs run from
    ``starts`` to ``ends`` and are grouped into ``steps`` in topological order.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = flatten_binary_array(pc.binary_replace_slice(words, 0, 0, b" "))
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        positions = np.arange(len(data), dtype=np.int32)
        nodes = np.full(len(data), -1)
        matches = []
        max_ends = np.zeros(len(data), np.int32)
        length = 0
        while len(positions):
            nodes = trie.steps.get_indexer(
                nodes * 256 + data.take(positions + length, mode="clip")
            )
            active = np.flatnonzero(
                (nodes >= 0) & (remaining_bytes[positions] > length)
            )
            positions = positions[active]
            nodes = nodes[active]
            length = length + 1
            terminal = np.flatnonzero(trie.piece_at[nodes] >= 0)
            max_ends[positions[terminal]] = positions[terminal] + length
            lengths = np.full(len(terminal), length, np.int32)
            matches.append(
                (positions[terminal], lengths, trie.piece_at[nodes[terminal]])
            )
        positions, lengths, pieces = map(np.concatenate, zip(*matches))

        is_boundary = np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
        boundaries = np.flatnonzero(np.append(True, is_boundary))
        span_ids = offsets_to_parent_indices(boundaries).astype(np.int32)[positions]
        step_keys = (positions - boundaries[span_ids]) * length + lengths
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max())), kind="stable"
        )
        self.starts = (positions + span_ids)[order]
        self.pieces = pieces[order]
        self.ends = self.starts + lengths[order]
        self.steps = run_offsets(step_keys[order])
        self.offsets = boundaries + np.arange(len(boundaries))
        self.firsts, self.lasts = self.offsets[:-1], self.offsets[1:] - 1
        self.first_stretches = np.searchsorted(boundaries, offsets)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and language, marginalised over segmentations."""
        return np.add.reduceat(
            self._sweep(log_probs)[self.lasts], self.first_stretches[:-1]
        )

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece for one language, given per-word weights."""
        log_alpha = self._sweep(log_probs)
        log_beta = self._sweep(log_probs, backwards=True)
        log_weights = np.log(weights)[offsets_to_parent_indices(self.first_stretches)]
        log_beta += (log_weights - log_alpha[self.lasts])[
            offsets_to_parent_indices(self.offsets)
        ]
        arc_counts = np.exp(
            log_alpha[self.starts] + log_probs[self.pieces] + log_beta[self.ends]
        )
        return np.bincount(self.pieces, arc_counts, len(log_probs))

    def _sweep(self, log_probs: np.ndarray, backwards: bool = False) -> np.ndarray:
        """Return each node's forward (or backward) log probability over all paths to it."""
        totals = np.full((self.offsets[-1], *log_probs.shape[1:]), -np.inf)
        totals[self.lasts if backwards else self.firsts] = 0
        sources, targets = (
            (self.ends, self.starts) if backwards else (self.starts, self.ends)
        )
        for bounds in pairwise(self.steps[::-1] if backwards else self.steps):
            arcs = slice(*sorted(bounds))
            path_scores = totals.take(sources[arcs], axis=0) + log_probs.take(
                self.pieces[arcs], axis=0
            )
            totals[targets[arcs]] = np.logaddexp(
                totals.take(targets[arcs], axis=0), path_scores
            )
        return totals


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``log_probs[piece, language]``, at four bytes per entry regardless of corpus size."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_probs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood per text and language, marginalised over segmentations."""
        words, text_scores = split_words(texts), []
        text_indices = words.owners()
        max_length = as_numpy(pc.binary_length(words.distinct)).max(initial=1)
        group_size = min(_LANGUAGES_PER_GROUP, _MAX_LATTICE_CELLS // max_length + 1)
        for start in range(0, len(self.languages), group_size):
            log_probs = np.ascontiguousarray(
                self.log_probs[:, start : start + group_size]
            )
            word_scores = np.zeros((log_probs.shape[1], len(words.distinct)))
            for word_slice in _iter_word_slices(words.distinct, len(word_scores)):
                lattice = Lattice(words.distinct[word_slice], self.trie)
                word_scores[:, word_slice] = lattice.log_likelihoods(log_probs).T
            text_scores += (
                np.bincount(text_indices, row[words.slots], len(texts))
                for row in word_scores
            )
        return np.stack(text_scores, 1)


def fit_language_model(
    docs: DataFrame,
    pieces: Iterable[bytes],
    passes: int = 3,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on all labelled texts with ``passes`` EM iterations over the distinct words.

    Rows without a label or without words are ignored; duplicate rows each count. Empty input
    produces a model with no languages.
    """
    trie = PieceTrie(pieces)
    labelled = docs.select(
        F.col(label).cast("string").alias("lang"), F.col(text).alias("text")
    )
    word_counts = (
        labelled.where(F.isnotnull("lang"))
        .mapInArrow(_count_words, "lang string, word binary, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    with temporary_tables(docs.sparkSession, "language-words") as store:
        counts = store(word_counts)
        languages = tuple(
            sorted(row.lang for row in counts.select("lang").distinct().collect())
        )
        log_probs = np.full((trie.size, len(languages)), -np.log(trie.size), np.float32)
        for start in range(0, len(languages), _LANGUAGES_PER_GROUP):
            columns = slice(start, start + _LANGUAGES_PER_GROUP)
            for _ in range(passes):
                group_model = LanguageModel(
                    trie, languages[columns], log_probs[:, columns]
                )
                log_probs[:, columns] = _maximisation_step(counts, group_model)
    return LanguageModel(trie, languages, log_probs)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the most likely language ``lang_pred`` and its posterior ``score`` under a uniform prior.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Texts and words are never truncated. All
    rows are preserved, including duplicates, and empty input gives empty output. Existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """

    def predict(texts: pa.Array):
        if not model.languages:
            return [UNDETERMINED_LANGUAGE] * len(texts), np.zeros(len(texts))
        likelihoods = model.log_likelihoods(texts)
        posterior = 1 / np.exp(
            likelihoods - likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
        has_letter = as_numpy(
            pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        )
        best_indices = np.where(
            has_letter, likelihoods.argmax(axis=1), len(model.languages)
        )
        return (
            pa.array([*model.languages, UNDETERMINED_LANGUAGE]).take(best_indices),
            posterior * has_letter,
        )

    return apply_text_udf(docs, text, predict, "lang_pred string, score double")


def _maximisation_step(counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return updated log probabilities after one EM iteration for the model's languages."""
    words = counts.where(F.col("lang").isin(*model.languages))
    partial_sums = words.mapInArrow(
        partial(_expectation_step, model), "key long, amount double"
    )
    sums = partial_sums.groupBy("key").agg(F.sum("amount").alias("amount"))
    expected = collect_dense_vector(sums, model.log_probs.size).reshape(
        model.log_probs.shape
    )
    return np.log(
        (1 - _SMOOTHING) * expected / expected.sum(axis=0) + _SMOOTHING / len(expected)
    )


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in _split_by_language(batch):
            for chunk in iter_text_chunks([rows]):
                words = split_words(chunk["text"])
                distinct = words.distinct.cast(pa.binary())
                columns = [pa.repeat(language, len(distinct)), distinct, words.counts()]
                yield pa.record_batch(columns, ["lang", "word", "count"])


def _expectation_step(
    model: LanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected = np.zeros(model.log_probs.shape)
    for batch in batches:
        for language, rows in _split_by_language(batch):
            column = model.languages.index(language)
            log_probs = np.ascontiguousarray(model.log_probs[:, column])
            for word_slice in _iter_word_slices(rows["word"], 4):
                lattice = Lattice(rows["word"][word_slice], model.trie)
                weights = rows["count"][word_slice]
                expected[:, column] += lattice.expected_counts(
                    log_probs, as_numpy(weights)
                )
    keys = np.flatnonzero(expected)
    yield pa.record_batch({"key": keys, "amount": expected.ravel()[keys]})


def _iter_word_slices(words: pa.Array, cells_per_node: int) -> Iterator[slice]:
    node_counts = as_numpy(pc.binary_length(words)) + 2
    return slices_by_weight(node_counts, _MAX_LATTICE_CELLS // max(cells_per_node, 4))
