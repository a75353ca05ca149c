"""Text deobfuscation with a noisy channel model.

The channel may replace a letter with a homoglyph (``l0$er``), insert separators between letters
(``l.o.s.e.r``, ``l o s e r``) or repeat letters (``looooser``). Each input character thus has a few
candidate decodings, which form a lattice. Viterbi search finds the most likely path under the
channel costs and a character language model trained on the corpus's alphabetic words.

A token without letters may be an obfuscated word (``@$$``, ``455``) or a literal number or symbol
sequence. It is decoded as a word if its best path costs less than the literal interpretation.

The search is vectorised across lattices. Long lattices are split into parts that are searched in
the same batch, after propagating states across the splits to find each part's best entry state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.llm.arrays import (
    as_numpy,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    positions_in_runs,
    run_offsets,
    run_start_mask,
    sum_by_key,
)
from gravamen.llm.batches import sum_counts, apply_text_udf
from gravamen.llm.words import Words, split_words

# Maps each symbol to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
}
# Homoglyphs that also serve as punctuation around or within a word.
_PUNCTUATION_HOMOGLYPHS = "!|+("
# Minimum number of letters a letterless token must decode to, since any homoglyph could otherwise
# be a one-letter word. A run of the same symbol counts as one letter.
_MIN_SPELLED_LETTERS = 2

ORDER = 5
# An n-gram is packed into one integer with this many bits per character; 0 is the word boundary.
_BITS_PER_SYMBOL = 12
_BOUNDARY, _DROPPED, _NO_ARC = ord(" "), 0, -1
# Sentinel repeat count for the boundary that terminates a lattice.
_CLOSING = 0
_MAX_TRUST, _HALF_TRUST_COUNT = 0.9, 3.0
# A state packs the n-gram history (low bits) and the number of letters still required (high bits).
_HISTORY_BITS = _BITS_PER_SYMBOL * (ORDER - 1)
# Upper bound on the cost a path's history can save by making the next ORDER - 1 characters certain.
_MAX_ADVANTAGE = (ORDER - 1) * (
    _BITS_PER_SYMBOL * np.log(2) - ORDER * np.log(1 - _MAX_TRUST)
)
_OUTER_PUNCTUATION = ".,;:?\"')"
_LETTER = regex.compile(r"[\p{L}\p{M}]")
_LETTER_OR_HOMOGLYPH_PATTERN = rf"[\pL{regex.escape(''.join(HOMOGLYPHS))}]"


@dataclass(frozen=True)
class ObfuscationCosts:
    """Channel cost of each type of obfuscation, in nats."""

    look_alike: float = 2.0
    separator: float = 2.5
    doubling: float = 4.0
    stretching: float = 0.5
    # A literal number or symbol sequence costs ``non_word`` once, plus ``literal`` per character.
    non_word: float = 6.0
    literal: float = 3.0

    def options(
        self, character: str, repeat: int, is_letterless: bool
    ) -> dict[int, float]:
        """Map each candidate decoding of an input character to its cost."""
        repeat_cost = self.doubling if repeat == 2 else self.stretching
        if repeat == _CLOSING:
            return {_BOUNDARY: 0.0}
        if _LETTER.match(character):
            return {ord(character): 0.0} | (
                {_DROPPED: repeat_cost} if repeat > 1 else {}
            )
        letter_costs = {ord(x): self.look_alike for x in HOMOGLYPHS.get(character, "")}
        gap_costs = {_BOUNDARY: 0.0, _DROPPED: self._separating(repeat)}
        if is_letterless:
            # Zero-cost boundaries would always be cheaper than a word, and dropping digits would
            # produce false matches inside numbers.
            gap_costs[_BOUNDARY] = self.as_written(character, repeat)
            if letter_costs and character not in _PUNCTUATION_HOMOGLYPHS:
                gap_costs = {}
            if letter_costs and repeat > 1:
                gap_costs[_DROPPED] = self.look_alike + repeat_cost
        return letter_costs | gap_costs

    def as_written(self, character: str, repeat: int) -> float:
        """Return a character's literal cost. Separators cost the same in words and non-words."""
        if repeat == _CLOSING:
            return 0.0
        # Runs of zeros are common in round numbers, so they cost the same as repeated separators.
        is_filler = character not in HOMOGLYPHS or (character == "0" and repeat > 2)
        return self._separating(repeat) if is_filler else self.literal

    def _separating(self, repeat: int) -> float:
        return self.separator if repeat == 1 else self.stretching


class CharNgramModel:
    """An interpolated character n-gram model of single words."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._levels = []
        for order in range(1, ORDER + 1):
            grams, gram_counts = sum_by_key(ngrams & _ngram_bitmask(order), counts)
            contexts, context_counts = sum_by_key(
                grams >> _BITS_PER_SYMBOL, gram_counts
            )
            weights = _MAX_TRUST * context_counts / (context_counts + _HALF_TRUST_COUNT)
            scale = (weights / context_counts)[
                np.searchsorted(contexts, grams >> _BITS_PER_SYMBOL)
            ]
            # Missing keys get index -1, which selects the appended default value.
            gram_probs = np.append(gram_counts * scale, 0)
            backoff = np.append(1 - weights, 1)
            self._levels.append(
                (pd.Index(grams), gram_probs, pd.Index(contexts), backoff)
            )

    def cost(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last character given its context."""
        inverse, distinct = pd.factorize(ngrams)
        probability = np.full(len(distinct), 2.0**-_BITS_PER_SYMBOL)
        for order, (grams, gram_probs, contexts, backoff) in enumerate(self._levels, 1):
            suffixes = distinct & _ngram_bitmask(order)
            probability *= backoff[contexts.get_indexer(suffixes >> _BITS_PER_SYMBOL)]
            probability += gram_probs[grams.get_indexer(suffixes)]
        return -np.log(probability)[inverse]


@dataclass(frozen=True)
class _Lattices:
    """A batch of lattices: each input character's class, and each class's arc labels and costs."""

    kinds: np.ndarray
    readings: np.ndarray
    costs: np.ndarray
    # Whether a character differs from the previous one, and whether it ends a lattice or a part.
    is_new: np.ndarray
    ends_lattice: np.ndarray
    ends_part: np.ndarray


class _ViterbiStep(NamedTuple):
    """The lowest-cost path per (position, state), with backpointers into the previous step."""

    position: np.ndarray
    state: np.ndarray
    total: np.ndarray
    reading: np.ndarray
    origin: np.ndarray


# The (state, cost) pairs at a split point, with costs relative to the minimum.
_Frontier = tuple[tuple[int, float], ...]


@dataclass(frozen=True)
class Decoder:
    """Viterbi decoder. ``part_length`` limits the steps per search without affecting the result."""

    language: CharNgramModel
    channel: ObfuscationCosts = ObfuscationCosts()
    part_length: int = 256

    def restore(self, texts: pa.Array) -> Words:
        """Decode each text into its most likely lower-case words."""
        tokens = split_words(texts)
        segments = _join_spaced_letters(
            tokens, self._is_single(_decode_utf8(tokens.distinct))
        )
        normalised = _normalise_tokens(segments.distinct).dictionary_encode()
        decoded = split_words(self._decode(normalised.dictionary))
        words_by_token = build_list_array(decoded.slots, decoded.offsets)
        words_by_segment = words_by_token.take(
            as_numpy(normalised.indices)[segments.slots]
        )
        offsets = as_numpy(words_by_segment.offsets)[segments.offsets]
        return Words(decoded.distinct, as_numpy(words_by_segment.values), offsets)

    def _is_single(self, tokens: pa.Array) -> np.ndarray:
        """Flag one-character tokens, ignoring surrounding symbols unless they form a word."""
        is_single = as_numpy(
            pc.match_substring_regex(tokens, r"^[^\pL\pN]*.[^\pL\pN]*$")
        )
        is_ambiguous = is_single & ~as_numpy(pc.match_substring_regex(tokens, r"\pL"))
        decoded = split_words(
            self._decode(_normalise_tokens(tokens.filter(pa.array(is_ambiguous))))
        )
        is_single[is_ambiguous] = np.diff(decoded.offsets) == 0
        return is_single

    def _decode(self, tokens: pa.Array) -> pa.Array:
        """Decode normalised tokens, searching only the lattices with more than one path."""
        codes, offsets = _to_code_points(tokens)
        is_ambiguous = ~_is_alphabetic(tokens)
        is_ambiguous[offsets_to_parent_indices(offsets)[~run_start_mask(codes)]] = True
        if not is_ambiguous.any():
            return tokens
        codes, offsets = _to_code_points(tokens.filter(pa.array(is_ambiguous)))
        path = self._best_paths(codes, offsets)
        path[offsets[1:] - 1] = ord("\n")
        decoded = (
            path[path != _DROPPED]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .split("\n")
        )
        return pc.replace_with_mask(
            tokens, is_ambiguous, pa.array(decoded[:-1], tokens.type)
        )

    def _best_paths(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run a batched Viterbi search and return the output label for each input character."""
        token_idx = offsets_to_parent_indices(offsets)
        is_letterless = _has_no_letters(codes, offsets)
        ends_lattice = np.append(token_idx[1:] != token_idx[:-1], True)
        ends_part = ends_lattice | (
            (positions_in_runs(token_idx) + 1) % self.part_length == 0
        )
        arcs = self._arcs(codes, offsets)
        lattices = _Lattices(*arcs, run_start_mask(codes), ends_lattice, ends_part)
        ends = np.flatnonzero(ends_part)
        starts = np.append(0, ends[:-1] + 1)
        entry_states = (
            _MIN_SPELLED_LETTERS * is_letterless[token_idx[starts]] << _HISTORY_BITS
        )
        if len(
            split_idx := np.flatnonzero(
                np.diff(offsets)[token_idx[starts]] > self.part_length
            )
        ):
            entry_states[split_idx] = self._states_at_cuts(
                lattices, starts[split_idx], ends[split_idx], entry_states[split_idx]
            )
        # Every lattice ends in a boundary, where all of its paths converge to state 0.
        exit_states = np.full(len(codes), -1)
        path_costs = np.zeros(len(offsets) - 1)
        trellis = []
        exit_states[ends] = np.where(ends_lattice[ends], 0, np.roll(entry_states, -1))
        for step in self._search(lattices, starts, entry_states, np.zeros(len(starts))):
            completed = np.flatnonzero(step.state == exit_states[step.position])
            np.add.at(
                path_costs, token_idx[step.position[completed]], step.total[completed]
            )
            trellis.append(
                (
                    completed,
                    np.array([step.position, step.reading, step.origin], np.int32),
                )
            )

        path = np.zeros(len(codes), np.int64)
        best_idx = np.zeros(0, np.int64)
        for completed, (position, label, backpointer) in reversed(trellis):
            best_idx = np.concatenate([best_idx, completed])
            path[position[best_idx]], best_idx = label[best_idx], backpointer[best_idx]
        is_non_word = is_letterless & (
            self._non_word_costs(codes, offsets) <= path_costs
        )
        return np.where(is_non_word[token_idx], _BOUNDARY, path)

    def _search(
        self,
        lattices: _Lattices,
        position: np.ndarray,
        state: np.ndarray,
        cost: np.ndarray,
    ) -> Iterator[_ViterbiStep]:
        """Yield the Viterbi steps from ``position`` (inclusive) to the end of each path's part."""
        backpointer = np.arange(len(position))
        while len(position):
            parent, arc = np.nonzero(
                lattices.readings[lattices.kinds[position]] != _NO_ARC
            )
            position = position[parent]
            history = state[parent] & _ngram_bitmask(ORDER - 1)
            label = lattices.readings[lattices.kinds[position], arc]
            ngram = history << _BITS_PER_SYMBOL | _to_symbol_ids(label)
            is_epsilon = (label == _DROPPED) | (ngram == 0)
            cost = cost[parent] + lattices.costs[lattices.kinds[position], arc]
            cost += np.where(is_epsilon, 0, self.language.cost(ngram))
            history = np.where(is_epsilon, history, ngram & _ngram_bitmask(ORDER - 1))
            history[label == _BOUNDARY] = 0
            is_new_letter = (
                lattices.is_new[position] & (label != _DROPPED) & (label != _BOUNDARY)
            )
            letters_needed = np.maximum(
                (state[parent] >> _HISTORY_BITS) - is_new_letter, 0
            )
            is_too_short = lattices.ends_lattice[position] & (letters_needed > 0)
            cost[is_too_short], letters_needed[is_too_short] = np.inf, 0

            state = letters_needed << _HISTORY_BITS | history
            best_idx = _select_best_path_per_state(position, state, cost)
            position = position[best_idx]
            state = state[best_idx]
            cost = cost[best_idx]
            yield _ViterbiStep(
                position, state, cost, label[best_idx], backpointer[parent[best_idx]]
            )
            backpointer = np.flatnonzero(~lattices.ends_part[position])
            position = position[backpointer] + 1
            state = state[backpointer]
            cost = cost[backpointer]

    def _states_at_cuts(
        self,
        lattices: _Lattices,
        starts: np.ndarray,
        ends: np.ndarray,
        initial_states: np.ndarray,
    ) -> list[int]:
        """Return the best path's entry state for each part. The parts must cover whole lattices.

        Paths quickly become independent of their initial state, so a speculative search nearly
        always ends in the correct frontier. Two batched passes therefore resolve almost every part.
        A part whose actual entry frontier differs from the predicted one is searched again alone.
        """
        initial_frontiers = [((state, 0.0),) for state in initial_states.tolist()]
        is_first = np.append(True, lattices.ends_lattice[ends[:-1]])
        prev_frontiers = [
            None,
            *(
                frontier
                for frontier, _ in self._cross(lattices, starts, initial_frontiers)
            ),
        ]
        predicted = [
            initial if first else prev
            for first, initial, prev in zip(is_first, initial_frontiers, prev_frontiers)
        ]
        part_keys = [
            lattices.kinds[start : end + 1].tobytes()
            for start, end in zip(starts, ends)
        ]
        cache = dict(
            zip(zip(part_keys, predicted), self._cross(lattices, starts, predicted))
        )
        part_backpointers = []
        frontier = ()
        for part, part_key in enumerate(part_keys):
            frontier = initial_frontiers[part] if is_first[part] else frontier
            if (part_key, frontier) not in cache:
                (cache[part_key, frontier],) = self._cross(
                    lattices, starts[[part]], [frontier]
                )
            frontier, backpointers = cache[part_key, frontier]
            part_backpointers.append(backpointers)
        entry_states = []
        for end, backpointers in zip(ends[::-1], reversed(part_backpointers)):
            entry_states.append(
                backpointers[0 if lattices.ends_lattice[end] else entry_states[-1]]
            )
        return entry_states[::-1]

    def _cross(
        self, lattices: _Lattices, starts: np.ndarray, frontiers: Sequence[_Frontier]
    ) -> list[tuple[_Frontier, dict[int, int]]]:
        """Return each part's exit frontier and a mapping from exit states to entry states."""
        part = np.repeat(
            np.arange(len(starts)), [len(frontier) for frontier in frontiers]
        )
        entry_states, costs = map(
            np.array, zip(*(pair for frontier in frontiers for pair in frontier))
        )
        paths_by_part = [[] for _ in starts]
        for step in self._search(lattices, starts[part], entry_states, costs):
            part, entry_states = part[step.origin], entry_states[step.origin]
            is_complete = lattices.ends_part[step.position]
            columns = (
                values[is_complete].tolist()
                for values in (part, step.state, step.total, entry_states)
            )
            for part_idx, *path in zip(*columns):
                paths_by_part[part_idx].append(path)
        results = []
        for paths in map(sorted, paths_by_part):
            valid_costs = [
                cost for state, cost, _ in paths if not state >> _HISTORY_BITS
            ]
            min_valid_cost, min_cost = min(valid_costs, default=np.inf), min(
                cost for _, cost, _ in paths
            )
            beam = [x for x in paths if x[1] <= min_valid_cost + _MAX_ADVANTAGE]
            frontier = tuple(
                (state, round(cost - min_cost, 9)) for state, cost, _ in beam
            )
            results.append(
                (frontier, {state: entry_state for state, _, entry_state in beam})
            )
        return results

    def _non_word_costs(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cost of treating each token as a literal number or symbol sequence."""
        class_ids, char_classes = _classify_characters(codes, offsets)
        costs = np.array(
            [self.channel.as_written(x, repeat) for x, repeat, _ in char_classes]
        )
        return self.channel.non_word + np.add.reduceat(costs[class_ids], offsets[:-1])

    def _arcs(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each position's character class ID, and each class's arc labels and costs."""
        class_ids, char_classes = _classify_characters(codes, offsets)
        labels = np.full((len(char_classes), 4), _NO_ARC)
        costs = np.zeros((len(char_classes), 4))
        for class_id, char_class in enumerate(char_classes):
            options = self.channel.options(*char_class)
            labels[class_id, : len(options)] = list(options)
            costs[class_id, : len(options)] = list(options.values())
        return class_ids, labels, costs


def fit_decoder(
    docs: DataFrame, text: str = "text", channel: ObfuscationCosts = ObfuscationCosts()
) -> Decoder:
    """Fit a decoder on the character n-gram counts of all texts, without truncation.

    Rare n-grams are not pruned. Null and empty texts are ignored, and duplicate rows are counted
    each time. An empty corpus gives a uniform distribution over characters.
    """
    counts = sum_counts(docs.select(F.col(text).alias("text")), _count_ngrams).toArrow()
    return Decoder(
        CharNgramModel(as_numpy(counts["key"]), as_numpy(counts["amount"])), channel
    )


def deobfuscate_texts(
    docs: DataFrame, decoder: Decoder, text: str = "text"
) -> DataFrame:
    """Add a ``restored`` column of decoded lower-case words, space-separated, without punctuation.

    Numbers and symbols that don't decode to a likely word are dropped. Null or empty text gives an
    empty string, and texts and tokens are never truncated. All rows are preserved, including
    duplicates, and empty input gives empty output. An existing ``restored`` column is replaced.
    """

    def decode_batch(texts: pa.Array):
        words = decoder.restore(texts)
        word_strings = words.distinct.cast(pa.string()).take(words.slots)
        return [pc.binary_join(build_list_array(word_strings, words.offsets), " ")]

    return apply_text_udf(docs, text, decode_batch, "restored string")


def _count_ngrams(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams in alphabetic words only, so obfuscated tokens don't contaminate the model."""
    words = split_words(chunk["text"])
    tokens = _normalise_tokens(words.distinct)
    is_alphabetic = _is_alphabetic(tokens)
    codes, offsets = _to_code_points(tokens.filter(pa.array(is_alphabetic)))
    symbols = _to_symbol_ids(codes)
    token_idx = offsets_to_parent_indices(offsets)
    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        ngrams[lag:] |= (
            symbols[:-lag] * (token_idx[:-lag] == token_idx[lag:])
            << _BITS_PER_SYMBOL * lag
        )
    inverse, distinct = pd.factorize(ngrams)
    return distinct, np.bincount(inverse, words.counts()[is_alphabetic][token_idx])


def _join_spaced_letters(words: Words, is_single: np.ndarray) -> Words:
    """Merge each run of one-character tokens into a segment whose spaces the decoder may drop."""
    single_mask = is_single[words.slots]
    continues_run = np.zeros(len(single_mask) + 1, bool)
    continues_run[1:-1] = single_mask[1:] & single_mask[:-1]
    continues_run[words.offsets] = False
    segment_offsets = np.flatnonzero(~continues_run)
    lengths = np.diff(segment_offsets)
    is_run = lengths > 1
    letters = words.distinct.take(words.slots[np.repeat(is_run, lengths)])
    space = pa.scalar(b" ", letters.type)
    runs = pc.binary_join(
        build_list_array(letters, lengths_to_offsets(lengths[is_run])), space
    )
    indices = words.slots[segment_offsets[:-1]]
    indices[is_run] = len(words.distinct) + np.arange(len(runs))
    distinct = pa.concat_arrays([words.distinct, runs])
    return Words(distinct, indices, np.searchsorted(segment_offsets, words.offsets))


def _classify_characters(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Return each position's class ID and each class's (character, repeat count, is_letterless)."""
    run_lengths = np.diff(run_offsets(codes))
    repeats = np.where(
        run_start_mask(codes), 1, np.repeat(np.minimum(run_lengths, 3), run_lengths)
    )
    repeats[offsets[1:] - 1] = _CLOSING
    is_letterless = np.repeat(_has_no_letters(codes, offsets), np.diff(offsets))
    class_ids, keys = pd.factorize(
        codes.astype(np.int64) << 3 | repeats << 1 | is_letterless
    )
    return class_ids, [
        (chr(key >> 3), key >> 1 & 3, bool(key & 1)) for key in keys.tolist()
    ]


def _has_no_letters(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return ~np.logical_or.reduceat(np.strings.isalpha(codes.view("<U1")), offsets[:-1])


def _select_best_path_per_state(
    position: np.ndarray, state: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the lowest-cost path's index per (position, state), as future costs are identical."""
    group_ids, distinct = pd.factorize(pd.factorize(state)[0] + position * len(state))
    min_costs = np.full(len(distinct), np.inf)
    np.minimum.at(min_costs, group_ids, cost)
    min_cost_idx = np.flatnonzero(cost == min_costs[group_ids])
    best_idx = np.full(len(distinct), len(cost))
    np.minimum.at(best_idx, group_ids[min_cost_idx], min_cost_idx)
    return best_idx


def _decode_utf8(tokens: pa.Array) -> pa.Array:
    try:
        return tokens.cast(pa.large_string())
    except pa.ArrowInvalid:
        decoded = [token.decode(errors="replace") for token in tokens.to_pylist()]
        return pa.array(decoded, pa.large_string())


def _normalise_tokens(tokens: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim(pc.utf8_lower(_decode_utf8(tokens)), _OUTER_PUNCTUATION)
    return pc.if_else(
        pc.match_substring_regex(trimmed, _LETTER_OR_HOMOGLYPH_PATTERN), trimmed, ""
    )


def _is_alphabetic(tokens: pa.Array) -> np.ndarray:
    return as_numpy(pc.match_substring_regex(tokens, r"^[\pL\pM]+$"))


def _to_code_points(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened code points and token offsets, with a boundary appended to each token."""
    empty, space = (pa.scalar(value, tokens.type) for value in ("", " "))
    terminated = pc.binary_join_element_wise(tokens, empty, space)
    codes = np.frombuffer(
        flatten_binary_array(terminated)[0].tobytes().decode().encode("utf-32-le"),
        "<i4",
    )
    return codes, lengths_to_offsets(as_numpy(pc.utf8_length(terminated)))


def _to_symbol_ids(codes: np.ndarray) -> np.ndarray:
    """Map code points to n-gram symbol IDs. Characters in large scripts may collide."""
    return np.where(codes == _BOUNDARY, 0, codes % _ngram_bitmask(1) + 1).astype(
        np.int64
    )


def _ngram_bitmask(order: int) -> int:
    return (1 << _BITS_PER_SYMBOL * order) - 1
