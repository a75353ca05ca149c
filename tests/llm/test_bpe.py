import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gravamen.errors import BadSettings
from gravamen.llm import bpe, packing, queries
from gravamen.llm.vocabulary import read_ranks, vocabulary_path
from gravamen.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    stored,
    make_text_df,
    with_columns_named,
)
from tests.support import records


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, corpus_dir, library):
    actual = collect_by_key(queries.token_round_trip(spark, corpus_dir))
    documents = stored(corpus_dir, "documents")
    assert len(actual) == len(documents)
    for document in documents:
        text = document["text"] or ""
        ids = library.encode_ordinary(text)
        assert actual[document["doc_id"]] == {
            "doc_id": document["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }


def test_block_encoding_preserves_duplicates_null_keys_and_extra_columns(
    spark, ranks, library
):
    rng = random.Random(1)
    alphabet = " \t\n\x1c\x1f\x85\xa0᠎​　'sStd1²٣aé文😀.-"
    random_texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(30)]
    rows = [
        (None, "same key"),
        (None, "other text"),
        (7, "twice"),
        (7, "twice"),
        (8, None),
    ]
    rows += [
        (9, text)
        for text in [*EDGE_CASE_TEXTS, *random_texts, generate_text(0, 50_000)]
    ]
    docs = with_columns_named(
        make_text_df(spark, rows), "ids", "block", "carried", "a.b"
    )
    actual = records(bpe.encode_texts(docs, ranks, block_bytes=500))
    assert {(row["block"], row["carried"], row["a.b"]) for row in actual} == {
        ("block", "carried", "a.b")
    }
    expected = [(key, library.encode_ordinary(text or "")) for key, text in rows]
    assert sorted(((row["doc_id"], row["ids"]) for row in actual), key=str) == sorted(
        expected, key=str
    )


def test_multi_hop_shuffle_routes_each_word_to_one_bucket_within_bundle_limit(
    spark, ranks, library, monkeypatch
):
    hops, stored_blocks_cls = [], bpe.StoredBlocks
    monkeypatch.setattr(
        bpe,
        "StoredBlocks",
        lambda *args: hops.append(stored_blocks_cls(*args)) or hops[-1],
    )
    texts = [None, *(generate_text(seed, 300) for seed in range(40))]
    docs = make_text_df(spark, texts).repartition(13)
    actual = collect_by_key(
        bpe.encode_texts(docs, ranks, block_bytes=3_000, max_bundles=3)
    )
    assert [actual[key]["ids"] for key in range(len(texts))] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    hop_bundles = [
        [row["bundles"] for row in records(blocks.read())] for blocks in hops
    ]
    assert len(hop_bundles) >= 3 and all(
        len(bundles) <= 3 for blocks in hop_bundles for bundles in blocks
    )
    word_buckets = {
        (word, bundle["bucket"])
        for bundles in hop_bundles[-1]
        for bundle in bundles
        for word in packing.unpack_binaries(bundle["words"]).to_pylist()
    }
    assert (
        len(word_buckets) == len(dict(word_buckets))
        and len(set(dict(word_buckets).values())) >= 26
    )


def test_encodes_text_larger_than_block_size(spark, ranks, library):
    text = (" " + generate_text(0, 20_000)) * 80
    assert len(text) > bpe.BLOCK_BYTES
    (row,) = records(
        bpe.encode_texts(make_text_df(spark, [text]), ranks, digests=True).drop("ids")
    )
    ids = np.array(library.encode_ordinary(text), "<u4")
    assert row["ids_sha256"] == hashlib.sha256(ids).hexdigest()
    assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(
    st.text("abeinst", min_size=1, max_size=60)
    | st.text("éя文a", min_size=1, max_size=20)
)
def test_merges_match_tiktoken(ranks, library, word):
    assert bpe.encode_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_each_distinct_word_is_encoded_once_across_blocks(ranks, monkeypatch):
    calls = []
    monkeypatch.setattr(bpe, "encode_word", lambda word, _: calls.append(word) or [1])
    words_per_block = [b" the", b" a"], [b" the"], [b" a", b" b"]
    bundles = [packing.pack_binaries(pa.array(words)) for words in words_per_block]
    routing_columns = {"block": [1, 2, 3], "digit": [0, 0, 0], "bucket": [0, 0, 0]}
    batch = pa.record_batch(routing_columns | {"words": bundles})
    list(bpe._encode_buckets(ranks, [batch[:1], batch[1:]]))
    assert calls == [b" the", b" a", b" b"]


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [
        (0, [ranks[b"a"], ranks[b" b"]]),
        (1, []),
        (2, None),
        (3, [None]),
        (4, [-1]),
        (5, [10**6]),
    ]
    encoded_df = with_columns_named(
        create_local_df(spark, rows, "doc_id long, ids array<int>"), "decoded"
    )
    actual = collect_by_key(bpe.decode_ids(encoded_df.coalesce(1), ranks))
    assert [actual[key]["decoded"] for key, _ in rows] == [
        b"a b",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(BadSettings):
        read_ranks(vocabulary_path("short.tiktoken", str(tmp_path)))


@given(
    st.lists(
        st.integers(0, 2**31 - 1) | st.integers(120, 140) | st.integers(32_600, 33_000)
    )
)
def test_integer_packing_round_trips(values):
    assert (
        packing.unpack_integers(packing.pack_integers(np.array(values))).tolist()
        == values
    )
