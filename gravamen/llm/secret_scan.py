"""Secret detection and redaction using only built-in Spark expressions.

Three regex rules match well-known secret formats. Other secrets are distinguished from identifiers
by two character-level Markov chains, one for random strings and one for ordinary identifiers: a
long token is flagged if its log-likelihood ratio is high. Scanning requires no shuffle.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.operators.joins import lookup_join


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that flags capture group ``group`` if it has at least ``min_length`` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MODEL_KIND = "random"
KINDS = (*(rule.kind for rule in RULES), MODEL_KIND)

# Abbreviations that are common in code and package names but don't resemble natural language.
_ACRONYMS = (
    "amd64 api arm64 cfg cmd css csv db dns gpu html http id io jdbc jpg json lib pdf pkg png "
    "req rpc sdk sql src ssh ssl svg tcp tls tmp ui url utf8 v2 x86 xml"
).split()
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_ASCII_SIZE = 128
# Interpolation weight of the unigram character frequencies in each transition probability.
_BACKOFF = 0.1
_SCAN_BLOCK, _PAGE = 128, 256
# ``start`` is the offset of the secret; ``match_start`` is the offset of the enclosing match.
_SPANS_SCHEMA = "array<struct<start: int, place: int, end: int, match_start: int>>"


@dataclass(frozen=True)
class RandomnessModel:
    """A character bigram model that distinguishes random strings from identifiers.

    ``log_ratios[a, b]`` is the log-likelihood ratio (random vs. identifier) of ASCII code b
    following a. Code 0 marks the start of the string. A token is a secret if it has at least
    ``min_length`` characters, contains a letter, and its log ratios sum to more than ``threshold``
    nats.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    threshold: float = 10.0

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII string."""
        ratios_json = json.dumps(
            self.log_ratios.round(2).ravel().tolist(), separators=(",", ":")
        )
        table = F.from_json(F.lit(ratios_json), "array<double>")
        return F.aggregate(
            _encode_transitions(token), F.lit(0.0), lambda acc, idx: acc + table[idx]
        )


def generate_training_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Generate training rows (``sample``, ``is_random``, ``occurrences``) from unlabelled text.

    Words are counted over the full, deduplicated texts. Each distinct word is repeated three times
    and formatted in common identifier styles, including variants with acronyms and version numbers.
    These samples are weighted by the word's frequency. The random samples are its digests, encoded
    in common key alphabets. They have a weight of 1, since a repeated string is not random.
    Texts without words produce no rows.
    """
    word_matches = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), 0)
    words = _deduplicate_texts(docs, text).select(F.explode(word_matches).alias("word"))
    word_counts = words.groupBy(F.lower("word").alias("word")).count()
    phrases = word_counts.select(
        F.concat_ws(" ", "word", "word", "word").alias("phrase"),
        F.col("count").alias("occurrences"),
    )

    def join_words(phrase: Column, separator: str) -> Column:
        return F.replace(phrase, F.lit(" "), F.lit(separator))

    phrase = F.col("phrase")
    digest = F.sha2("phrase", 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 40)
    alphanumeric = F.translate(base64, "+/", "")
    number = (F.crc32(phrase.cast("binary")) % 3_000).cast("string")
    acronyms = F.lit(list(_ACRONYMS))
    acronym_a, acronym_b = (
        acronyms[F.pmod(F.hash(phrase, F.lit(i)), len(_ACRONYMS))] for i in range(2)
    )
    version = F.array_join(F.split(number, ""), "_")
    identifier_samples = [
        F.concat(
            F.upper(acronym_a), F.initcap(acronym_b), join_words(F.initcap(phrase), "")
        ),
        F.format_string(
            "%s%s%s-%s_%s",
            join_words(phrase, ""),
            acronym_a,
            version,
            version,
            acronym_b,
        ),
        join_words(phrase, ""),
        join_words(phrase, "_"),
        join_words(phrase, "/"),
        join_words(F.initcap(phrase), ""),
        join_words(F.upper(phrase), "_"),
        join_words(F.concat_ws(" ", phrase, number), "-"),
    ]
    random_samples = [
        F.substring(digest, 1, 32),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
    labelled_samples = [
        F.struct(
            sample.alias("sample"),
            F.lit(is_random).alias("is_random"),
            (F.lit(1) if is_random else F.col("occurrences"))
            .cast("long")
            .alias("occurrences"),
        )
        for is_random, samples in ((False, identifier_samples), (True, random_samples))
        for sample in samples
    ]
    return phrases.select(F.inline(F.array(*labelled_samples)))


def fit_randomness_model(samples: DataFrame, **model_kwargs: float) -> RandomnessModel:
    """Fit the model by counting character transitions in all rows of ``sample`` and ``is_random``.

    Rows are weighted by the ``occurrences`` column if present, and count once otherwise. Rows with
    nulls and characters outside the token alphabet are ignored. If either label is missing, all log
    ratios are 0 and the model flags nothing. ``model_kwargs`` are passed to
    :class:`RandomnessModel`.
    """
    token = F.array_join(
        F.regexp_extract_all("sample", F.lit(f"{_TOKEN_CHARACTER}+"), 0), ""
    )
    # The lookahead matches overlapping bigrams. Unlike a per-character lambda, this uses codegen.
    bigrams = F.regexp_extract_all(F.concat(F.lit("\0"), token), F.lit("(?=(..))"), 1)
    occurrences = F.col("occurrences") if "occurrences" in samples.columns else F.lit(1)
    transitions = samples.filter(F.isnotnull("is_random") & (occurrences > 0)).select(
        F.col("is_random").cast("int").alias("label"),
        F.explode(bigrams).alias("pair"),
        occurrences.alias("occurrences"),
    )
    totals = transitions.groupBy("label", "pair").sum("occurrences")
    counts = np.zeros((2, _ASCII_SIZE * _ASCII_SIZE))
    for label, (prev_char, next_char), count in totals.collect():
        counts[label, ord(prev_char) * _ASCII_SIZE + ord(next_char)] = count
    log_ratios = np.zeros((_ASCII_SIZE, _ASCII_SIZE))
    if counts.any(axis=1).all():
        alphabet_codes = [ord(char) for char in _ALPHABET]
        valid_idx = np.ix_([0, *alphabet_codes], alphabet_codes)
        identifier_logp, random_logp = (
            _transition_log_probs(table.reshape(log_ratios.shape)[valid_idx])
            for table in counts
        )
        log_ratios[valid_idx] = random_logp - identifier_logp
    return RandomnessModel(log_ratios, **model_kwargs)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected span.

    Spans are sorted by start, then in ``KINDS`` order. Offsets are zero-based code point positions,
    and the end is exclusive. A rule's matches are leftmost and non-overlapping, but matches of
    different rules may overlap. The model adds tokens that no rule matched exactly. Null and empty
    texts have no spans, and long texts are scanned in full. All rows, including duplicates, and all
    other columns are preserved; an existing ``secrets`` column is replaced. Empty input produces
    empty output.

    By default, a span covers only the secret, which is the part that gets redacted. With
    ``whole_matches`` it covers the full regex match, so an assignment starts at its keyword.
    """
    kinds = F.lit(list(KINDS))
    spans = _find_secret_spans(F.col(text), model)
    if whole_matches:
        match_spans = F.transform(
            spans, lambda span: span.withField("start", span["match_start"])
        )
        spans = F.sort_array(match_spans)

    def to_output_span(span: Column) -> Column:
        kind = kinds[span["place"]].alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return docs.withColumn("secrets", F.transform(spans, to_output_span))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span from :func:`find_secrets` with ``mask``, merging overlapping spans.

    All rows are preserved, including duplicates. Other columns, null texts and texts without
    secrets are unchanged, and empty input produces empty output. Runtime is linear in text length.
    """
    text_col = F.col(text)

    def redact_spans(spans: Column) -> Column:
        def rebuild_text(pages: Column, max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                gap = _paged_substring(pages, max_ends[i], span["start"])
                return F.when(span["start"] >= max_ends[i], F.concat(gap, F.lit(mask)))

            tail = F.substr(text_col, F.element_at(max_ends, -1) + 1)
            return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

        running_max_ends = _prefix_scan(
            F.transform(spans, lambda span: span["end"]), F.greatest
        )
        text_pages = F.regexp_extract_all(text_col, F.lit(f"(?s).{{1,{_PAGE}}}"), 0)
        redacted = _let(
            text_pages,
            lambda pages: _let(
                running_max_ends, lambda max_ends: rebuild_text(pages, max_ends)
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text_col)

    return docs.withColumn(
        text, _let(_find_secret_spans(text_col, model), redact_spans)
    )


def _deduplicate_texts(docs: DataFrame, text: str) -> DataFrame:
    """Return the distinct ``text`` values. Only texts with a duplicate hash are grouped."""
    hashed = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1")
    with_counts = lookup_join(hashed, duplicate_hashes, "hash", "left")
    deduplicated = with_counts.filter("count IS NOT NULL").select("text").distinct()
    return with_counts.filter("count IS NULL").select("text").union(deduplicated)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Extract a substring from paged text. Plain ``substring`` would scan from the beginning."""
    first_page, last_page = (
        F.floor(offset / _PAGE).cast("int") for offset in (start, end)
    )
    page_text = F.array_join(
        F.transform(F.sequence(first_page, last_page), lambda i: F.get(pages, i)), ""
    )
    return F.substring(page_text, start % _PAGE + 1, end - start)


def _find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.log_ratio(token) > model.threshold)

    def to_model_span(span: Column) -> Column:
        return span.withField("place", F.lit(len(RULES))).withField(
            "match_start", span["start"]
        )

    def add_model_spans(rule_spans: Column) -> Column:
        token_pattern = (
            f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{model.min_length},}}"
        )
        model_spans = _find_rule_matches(
            text, SecretRule(MODEL_KIND, token_pattern), looks_random
        )
        known_spans = F.transform(rule_spans, to_model_span).cast(_SPANS_SCHEMA)
        return F.sort_array(
            F.concat(rule_spans, _exclude_spans(model_spans, known_spans))
        )

    spans_by_rule = [
        _find_rule_matches(
            text,
            rule,
            lambda value, min_length=rule.min_length: F.length(value) >= min_length,
        )
        for rule in RULES
    ]
    return _let(F.concat(*spans_by_rule), add_model_spans)


def _find_rule_matches(
    text: Column, rule: SecretRule, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that satisfy ``predicate``.

    Offsets are computed from the lengths of the matches and the gaps between them.
    """

    def get_secret_length(match: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.when(predicate(value), F.length(value))

    def locate_spans(matches: Column, lengths: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            kind_idx = F.lit(KINDS.index(rule.kind))
            return F.struct(end - lengths[i], kind_idx, end, end - F.length(matches[i]))

        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(
            _prefix_scan(segment_lengths, lambda a, b: a + b), 2, F.size(matches)
        )
        spans = F.transform(ends, build_span).cast(_SPANS_SCHEMA)
        valid_spans = F.filter(spans, lambda span: span["start"].isNotNull())
        return F.when(F.array_max(lengths).isNotNull(), valid_spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return _let(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0),
        lambda matches: _let(
            F.transform(matches, get_secret_length),
            lambda lengths: locate_spans(matches, lengths),
        ),
    )


def _exclude_spans(spans: Column, excluded: Column) -> Column:
    """Apply ``array_except`` to JSON-encoded spans, since on structs it compares every pair."""
    left, right = (
        F.transform(side, lambda span: F.to_json(span)) for side in (spans, excluded)
    )
    remaining_json = F.concat(
        F.lit("["), F.array_join(F.array_except(left, right), ","), F.lit("]")
    )
    return F.from_json(remaining_json, _SPANS_SCHEMA)


def _encode_transitions(token: Column) -> Column:
    """Encode each character transition as ``previous_code * _ASCII_SIZE + code``."""

    def encode_bigrams(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(0)) * _ASCII_SIZE
            + code,
        )

    return _let(
        F.transform(F.split(token, ""), lambda char: F.ascii(char)), encode_bigrams
    )


def _transition_log_probs(counts: np.ndarray) -> np.ndarray:
    unigram_probs = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
    unigram_probs = (1 - _BACKOFF) * unigram_probs + _BACKOFF / len(unigram_probs)
    bigram_probs = (counts + unigram_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return np.log((1 - _BACKOFF) * bigram_probs + _BACKOFF * unigram_probs)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of non-negative integers using ``combine``, with a leading 0.

    Appending to an array copies it, so the scan runs within blocks first and then across them.
    """

    def scan(items: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.aggregate(items, F.array(F.lit(0)).cast("array<int>"), accumulate)

    def scan_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(
            starts, lambda start: scan(F.slice(items, start, _SCAN_BLOCK))
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return F.transform(
                F.slice(block, 2, _SCAN_BLOCK), lambda item: combine(carry, item)
            )

        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        parts = F.zip_with(blocks, F.slice(carries, 1, F.size(blocks)), apply_carry)
        return F.concat(F.array(F.lit(0)), F.flatten(parts))

    return _let(_let(values, scan_blocks), merge_blocks)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
