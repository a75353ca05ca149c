"""Test repeat detection and removal against brute-force substring enumeration."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gravamen.llm import queries
from gravamen.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from gravamen.llm.suffix_array import LEFT_DIVERSE, BlockSize, LcpIntervalTree
from tests.llm.corpus import (
    collect_by_key,
    make_near_duplicate,
    generate_text,
    stored,
    make_text_df,
    with_columns_named,
)
from tests.support import get_physical_plan, records

# With these limits, many anchors have more segments than fit in a single scan.
SMALL_BLOCK_OPTIONS = {"block_bytes": 700, "scan": BlockSize(rows=24, bytes=2**20)}


def maximal_repeats(texts, min_length):
    """Map each maximal repeat to its positions by extending repeated substrings byte by byte."""
    repeats, groups = {}, [
        [(doc_id, pos) for doc_id, text in enumerate(texts) for pos in range(len(text))]
    ]
    length = min_length

    def is_diverse(positions, shift):
        neighbours = [
            texts[doc_id][pos + shift :][:1] if pos + shift >= 0 else b""
            for doc_id, pos in positions
        ]
        return b"" in neighbours or len(set(neighbours)) > 1

    while groups:
        substrings = defaultdict(list)
        for doc_id, pos in (position for positions in groups for position in positions):
            if pos + length <= len(texts[doc_id]):
                substrings[texts[doc_id][pos : pos + length]].append((doc_id, pos))
        substrings = {
            s: positions
            for s, positions in substrings.items()
            if len(positions) > 1 and is_diverse(positions, -1)
        }
        repeats |= {
            s: sorted(positions)
            for s, positions in substrings.items()
            if is_diverse(positions, length)
        }
        groups, length = list(substrings.values()), length + 1
    return repeats


def expected_removed_spans(texts, length):
    window_hashes = [
        [hash(text[pos : pos + length]) for pos in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    for text, hashes in zip(texts, window_hashes):
        mask = bytearray(len(text))
        for pos, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                mask[pos : pos + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", mask)]


def remove_spans(text, spans):
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def encode_texts(texts):
    return [(text or "").encode() for text in texts]


@pytest.fixture(scope="module")
def tangled():
    """Return exact and near duplicates, shared passages, periodic and random texts, and edge cases."""
    rng = random.Random(5)
    base = generate_text(1, 60)
    passage = generate_text(2, 8, "cc")
    return [
        *[base] * 3,
        *(make_near_duplicate(base, seed, 2) for seed in range(40)),
        *(
            f"{generate_text(seed, 4)} {passage} {generate_text(-seed, 4)}"
            for seed in range(10, 90)
        ),
        *("".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)),
        *(generate_text(seed, 30, "bb") for seed in range(100, 110)),
        *(None, "", "twelve bytes", "twelve bytes", "eleven byte", "eleven byte"),
        *("xyz" * 9, "q" * 13),
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=20), max_size=4), st.integers(1, 4))
def test_lcp_scan_finds_all_occurrences_of_maximal_repeats(texts, min_length):
    texts = encode_texts(texts)
    suffixes = sorted(
        (text[pos:], text[pos - 1] if pos else LEFT_DIVERSE, (doc_id, pos))
        for doc_id, text in enumerate(texts)
        for pos in range(len(text) - min_length + 1)
    )
    left_bytes = np.array([entry[1] for entry in suffixes], int)
    tree = LcpIntervalTree.scan(
        [entry[0] for entry in suffixes],
        left_bytes,
        np.ones_like(left_bytes),
        min_length,
    )
    ranks, intervals = tree.members(tree.is_maximal_repeat(), nested=True)
    actual = defaultdict(list)
    for rank, substring in zip(ranks, tree.prefixes(intervals)):
        actual[substring].append(suffixes[rank][2])
    assert {s: sorted(positions) for s, positions in actual.items()} == maximal_repeats(
        texts, min_length
    )


def collect_repeat_groups(spark, texts, repeat_settings):
    groups = defaultdict(list)
    encoded_texts = encode_texts(texts)
    for row in records(
        find_repeats(make_text_df(spark, texts), settings=repeat_settings)
    ):
        substring = encoded_texts[row["doc_id"]][row["start"] :][: row["length"]]
        groups[row["repeat_id"], substring, row["n_occurrences"]].append(
            (row["doc_id"], row["start"])
        )
    assert all(count == len(positions) for (_, _, count), positions in groups.items())
    return {
        substring: sorted(positions) for (_, substring, _), positions in groups.items()
    }


@pytest.mark.parametrize("sizes", [{}, SMALL_BLOCK_OPTIONS], ids=["roomy", "crowded"])
def test_repeat_groups_match_maximal_repeats(spark, tangled, sizes):
    actual = collect_repeat_groups(
        spark, tangled, RepeatSettings(min_length=12, reach=1_000, **sizes)
    )
    assert actual == maximal_repeats(encode_texts(tangled), 12)


def test_split_repeats_include_all_occurrences(spark, tangled):
    texts = [*tangled, "z" * 90, "z" * 40]
    for substring, positions in collect_repeat_groups(
        spark, texts, RepeatSettings(min_length=12, reach=2)
    ).items():
        pattern = re.compile(b"(?=%s)" % re.escape(substring))
        doc_matches = (
            (doc_id, pattern.finditer(text))
            for doc_id, text in enumerate(encode_texts(texts))
        )
        assert positions == [
            (doc_id, match.start())
            for doc_id, matches in doc_matches
            for match in matches
        ]


@pytest.mark.parametrize(
    "sizes",
    [{"reach": 1}, {"reach": 3, **SMALL_BLOCK_OPTIONS}],
    ids=["short", "crowded"],
)
def test_removed_spans_are_independent_of_reach_and_block_size(spark, tangled, sizes):
    texts = [*tangled, "z" * 500, "one two " * 80, "x" + "one two " * 30]
    docs = with_columns_named(
        make_text_df(spark, texts), "kept", "block", "notes", "carried"
    )
    actual = collect_by_key(
        remove_repeats(docs, settings=RepeatSettings(min_length=12, **sizes))
    )
    assert len(actual) == len(texts)
    for doc_id, (text, spans) in enumerate(
        zip(encode_texts(texts), expected_removed_spans(encode_texts(texts), 12))
    ):
        assert [
            tuple(span.values()) for span in actual[doc_id]["removed"]
        ] == spans, text
        assert (actual[doc_id]["kept"], actual[doc_id]["block"]) == (
            remove_spans(text, spans),
            "block",
        )


def test_repeat_removal_query_matches_brute_force(spark, corpus_dir):
    docs = stored(corpus_dir, "documents")
    texts = encode_texts(row["text"] for row in docs)
    assert collect_by_key(queries.repeat_removal(spark, corpus_dir)) == {
        row["doc_id"]: {
            "doc_id": row["doc_id"],
            "n_bytes": len(text),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(remove_spans(text, spans)).hexdigest(),
        }
        for row, text, spans in zip(docs, texts, expected_removed_spans(texts, 200))
    }


def test_texts_larger_than_a_block_are_fully_searched_and_not_shuffled(spark):
    shared = random.Random(1).randbytes(400_000).hex()
    docs = make_text_df(
        spark, [(None, f"<{shared}>"), (None, f"[{shared}]"), (1, "short")]
    )
    result_df = remove_repeats(
        docs, settings=replace(RepeatSettings(), block_bytes=2**18, reach=1)
    )
    assert sorted(row["kept"] for row in records(result_df)) == [b"<>", b"[]", b"short"]
    assert not re.search(r"Exchange\nInput .*texts#", get_physical_plan(result_df))
