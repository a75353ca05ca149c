"""Test token alignment against a linear scan of the tokenizer libraries' whole-text output."""

import hashlib
import random
import struct
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gravamen.llm import queries
from gravamen.llm.alignment import (
    ALIGNMENT_COLUMNS,
    align_tokens,
    count_links,
    score_links,
    find_shared_boundaries,
)
from gravamen.llm.batches import CHUNK_BYTES
from gravamen.llm.tokenizer_files import read_byte_level, read_sentencepiece
from gravamen.llm.vocabulary import read_ranks, vocabulary_path
from gravamen.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    stored,
    make_text_df,
    with_columns_named,
)
from tests.support import records, collect_sorted

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def pair():
    return read_byte_level(vocabulary_path(A_FILE)), read_sentencepiece(
        vocabulary_path(B_FILE)
    )


@pytest.fixture(scope="module")
def groups_of():
    """Return a function that computes a text's alignment groups as pairs of token ID lists."""
    tokenizer_a = tokenizers.Tokenizer.from_file(str(vocabulary_path(A_FILE)))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_path(B_FILE))
    )
    ranks = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    a_bytes = {rank: token for token, rank in ranks.items()}
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in enumerate(map(tokenizer_b.id_to_piece, range(len(tokenizer_b))))
    ]

    def compute_groups(text):
        if not text:
            return []
        ids = tokenizer_a.encode(
            " " + text, add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        token_bytes = [
            [vocab[i] for i in side] for vocab, side in zip((a_bytes, b_bytes), ids)
        ]
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return []
        end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        sides = ([[]], [[]])
        for side, tokens, offsets in zip(sides, ids, end_offsets):
            for token, end in zip(tokens, offsets):
                side[-1].append(token)
                side += [[]] * (end in shared_boundaries)
        return list(zip(*sides))[:-1]

    return compute_groups


def pack_links(*links):
    return b"".join(struct.pack("<2i", *link) for link in links)


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab=", max_size=60), max_size=4))
def test_shared_boundaries_match_set_intersection(texts):
    # Each marker says which tokenizer has a boundary after that byte: A, B or both ("=").
    texts = [text and text + "=" for text in texts]
    markers = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    a_ends, b_ends = (
        np.flatnonzero([marker in (side, "=") for marker in markers]) + 1
        for side in "ab"
    )
    token_offsets = (
        np.searchsorted(ends, text_offsets, "right") for ends in (a_ends, b_ends)
    )
    a_idx, b_idx = find_shared_boundaries(a_ends, b_ends, *token_offsets)
    assert (
        a_ends[a_idx].tolist()
        == b_ends[b_idx].tolist()
        == sorted({*a_ends} & {*b_ends})
    )


def test_token_alignment_query_matches_reference(spark, corpus_dir, groups_of):
    groups_by_doc = {
        row["doc_id"]: groups_of(row["text"]) for row in stored(corpus_dir, "documents")
    }
    links = {
        key: [(a[-1], b[-1]) for a, b in groups]
        for key, groups in groups_by_doc.items()
    }
    counts = Counter(link for doc_links in links.values() for link in doc_links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    assert collect_by_key(queries.token_alignment(spark, corpus_dir)) == {
        key: {
            "doc_id": key,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(links[key]),
            "n_best": sum(counts[link] == max_counts[link[1]] for link in links[key]),
            "count_sum": sum(counts[link] for link in links[key]),
            "groups_sha256": (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        }
        for key, groups in groups_by_doc.items()
    }


def test_per_word_encoding_matches_reference_around_whitespace(spark, pair, groups_of):
    rng = random.Random(3)
    fragments = [
        *"   \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff.é文я😀7",
        "'s",
        "the",
        "<s>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)]
    texts += [*EDGE_CASE_TEXTS, "a▁b", "same", "same"]
    docs = with_columns_named(
        make_text_df(spark, texts), "carried", "_", "links", "a.b"
    )
    actual = collect_by_key(align_tokens(docs, *pair, columns=ALIGNMENT_COLUMNS))
    for key, text in enumerate(texts):
        groups, row = groups_of(text), actual[key]
        assert row["groups"] == format_groups(groups), repr(text)
        assert row["links"] == pack_links(*((a[-1], b[-1]) for a, b in groups))
        for name, side in (("a", 0), ("b", 1)):
            assert row[f"{name}_ids"] == [
                token for group in groups for token in group[side]
            ]
            assert row[f"{name}_sizes"] == [len(group[side]) for group in groups]
        assert (row["carried"], row["_"], row["a.b"]) == ("carried", "_", "a.b")


def test_aligns_text_larger_than_chunk_size(spark, pair, groups_of):
    phrase = "unbelievably tokenized 12345"
    n_repeats = CHUNK_BYTES // len(phrase) + 1
    docs = make_text_df(spark, [" ".join([phrase] * n_repeats), None])
    actual = collect_by_key(align_tokens(docs, *pair, columns=["groups"]))
    assert actual[0]["groups"] == ";".join(
        [format_groups(groups_of(phrase))] * n_repeats
    )


def test_tied_links_are_all_marked_best_and_unknown_links_score_zero(spark):
    packed_links = [pack_links((1, 5), (2, 5), (1, 6)), None]
    counts_df = count_links(
        create_local_df(
            spark, zip([*packed_links, pack_links((1, 6), (2, 6))]), "links binary"
        )
    )
    assert collect_sorted(counts_df) == [
        (1, 5, 1, True),
        (1, 6, 2, True),
        (2, 5, 1, True),
        (2, 6, 1, False),
    ]
    links_df = create_local_df(
        spark, zip([*packed_links, pack_links((0, 9))]), "links binary"
    )
    links_df = with_columns_named(links_df, "n_best", "_results")
    scores = [
        (row["n_best"], row["count_sum"])
        for row in records(score_links(links_df, counts_df))
    ]
    assert sorted(scores) == [(0, 0), (0, 0), (3, 4)]
