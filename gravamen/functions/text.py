"""Expressions over complaint narratives. Each looks at the whole text, in linear time."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gravamen.functions.sql import identifier, sql_literals

# Domain stop words that appear in nearly every complaint and carry no topic signal.
BOILERPLATE = (
    "complaint",
    "consumer",
    "cfpb",
    "please",
    "thank",
    "thanks",
    "information",
    "received",
    "stated",
    "provided",
)

# Java lookbehind steps by code point only if the pattern contains a character above U+FFFF.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"
_URL_PATTERN = r"(?U)(?:http|www\.)\S++"
_EMAIL_PATTERN = r"(?U)(?<!\S)\S[^\s@]*+@\S++"
_REDACTION_PATTERN = rf"xx(?<!{_WORD_CHARACTER}xx)x*+(?!{_WORD_CHARACTER})"


def clean_narrative(text_col: str, boilerplate: Sequence[str] = BOILERPLATE) -> Column:
    """Normalize a narrative to lowercase a-z words separated by single spaces.

    URLs are removed first, then email addresses. A final pass collapses each sequence of
    non-letters, redaction masks and boilerplate words into a single space.
    """
    padded = F.lower(F.concat_ws(" ", F.lit(""), text_col, F.lit("")))
    without_urls = F.regexp_replace(padded, _URL_PATTERN, " ")
    without_emails = F.when(
        F.contains(text_col, F.lit("@")),
        F.regexp_replace(without_urls, _EMAIL_PATTERN, " "),
    ).otherwise(without_urls)
    noise_pattern = "|".join(
        [_REDACTION_PATTERN, *_filter_alphabetic_words(boilerplate)]
    )
    return F.trim(
        F.regexp_replace(
            without_emails, rf"[^a-z]++(?:(?:{noise_pattern})[^a-z]++)*+", " "
        )
    )


def has_min_cleaned_length(
    text_col: str, min_chars: int, boilerplate: Sequence[str] = BOILERPLATE
) -> Column:
    """Return whether the output of :func:`clean_narrative` has at least ``min_chars`` characters.

    Most narratives pass a fast check for a long enough sequence of words unaffected by cleaning.
    Only the remaining narratives are fully cleaned and measured.
    """
    noise_pattern = "|".join(
        [
            "xx+ ",
            "[a-z]*http",
            *(f"{word} " for word in _filter_alphabetic_words(boilerplate)),
        ]
    )
    min_words = min_chars // 3 + 1
    passes_fast_check = F.rlike(
        text_col, F.lit(rf"(?i) (?:(?!{noise_pattern})[a-z]{{2,}}+ ){{{min_words}}}+")
    )
    return F.when(passes_fast_check, True).otherwise(
        F.length(clean_narrative(text_col, boilerplate)) >= min_chars
    )


def extract_phrases(text: Column | str, phrases: Iterable[str]) -> Column:
    """Extract all whole-word phrase matches as a lowercase, newline-delimited string.

    The text is scanned once for all phrases. Matches may overlap, and the longest at each position
    is kept, so :func:`contains_any_phrase` finds the same phrases in the result as in the text.
    """
    phrases = sorted({phrase.lower() for phrase in phrases}, key=lambda p: (-len(p), p))
    # Prefilter on leading characters to skip most words before trying the full phrases.
    prefix_pattern = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in zip(*phrases)
    )
    phrase_pattern = f"({_build_alternation_pattern(phrases)})(?!{_WORD_CHARACTER})"
    pattern = f"[^a-z](?={prefix_pattern})(?={phrase_pattern})(?<!{_WORD_CHARACTER})"
    padded = F.lower(F.concat_ws(" ", F.lit(""), text))
    return F.array_join(F.regexp_extract_all(padded, F.lit(pattern), 1), "\n")


def contains_any_phrase(lowercase_text: Column | str, phrases: Iterable[str]) -> Column:
    """Return whether lowercase text contains a whole-word match for any of the phrases."""
    pattern = f"(?<!{_WORD_CHARACTER})(?:{_build_alternation_pattern(phrases)})(?!{_WORD_CHARACTER})"
    return F.rlike(lowercase_text, F.lit(pattern))


def letter_tokens(text: Column | str) -> Column:
    """Tokenize on whitespace, keeping each token's span from its first to its last ASCII letter."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[A-Za-z](?:\S*[A-Za-z])?"), 0)


def extract_content_words(cleaned_col: str, stop_words: Iterable[str]) -> Column:
    """Split a cleaned narrative into words, in order, dropping stop words and single letters."""
    excluded_words = [
        "",
        *"abcdefghijklmnopqrstuvwxyz",
        *_filter_alphabetic_words(stop_words),
    ]
    return F.expr(
        f"filter(split({identifier(cleaned_col)}, ' '), word -> word NOT IN ({sql_literals(excluded_words)}))"
    )


def word_bigrams(words_col: str) -> Column:
    """Build bigrams by joining each pair of adjacent words with a space."""
    words_col = identifier(words_col)
    return F.expr(
        f"""transform(
            slice({words_col}, 2, size({words_col})), (word, i) -> concat({words_col}[i], ' ', word))"""
    )


def _build_alternation_pattern(phrases: Iterable[str]) -> str:
    return "|".join(re.escape(phrase.lower()) for phrase in phrases)


def _filter_alphabetic_words(words: Iterable[str]) -> list[str]:
    """Lowercase the words and keep those that can occur in cleaned text (a-z only)."""
    return [word for word in map(str.lower, words) if re.fullmatch("[a-z]+", word)]
