"""Byte-level byte-pair encoding (BPE) using a global shuffle of distinct words, and decoding.

1. Texts are exploded into pre-tokens ("words") with their positions. Each *block* of a few
   megabytes of text is dictionary-encoded: its positions index into its list of distinct words.
2. The words are hash-partitioned, so all occurrences of a word in the corpus go to one bucket,
   where the word is encoded once. Even the most frequent word is sent only once per block, so
   there are no hot buckets.
3. The token ids are joined back to the stored blocks and ordered by position.

Words, ids and positions are serialized in compressed bundles. A row per occurrence would shuffle
several times the size of the corpus. With many buckets, the shuffle takes multiple hops
(:mod:`gravamen.llm.routes`), and the bundles in each intermediate bucket become the texts of a new
block.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from gravamen.llm import packing
from gravamen.llm.arrays import (
    as_numpy,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    run_offsets,
    slices_by_weight,
)
from gravamen.llm.batches import (
    pack_passthrough_columns,
    iter_groups,
    release_memory,
    iter_text_chunks,
    iter_text_slices,
    unpack_passthrough_columns,
)
from gravamen.llm.blocks import StoredBlocks
from gravamen.llm.routes import ShuffleRoute
from gravamen.llm.words import Words
from gravamen.sources.tables import task_count

# The pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 8 * 2**20
_SPLIT_BYTES = 2**18
_DECODED_IDS = 2**17
_ANSWER = "block long, digit int, ids binary"


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    max_bundles: int = 128,
    digests: bool = False,
) -> DataFrame:
    """Replace the text column with ``ids``, its token ids in order, without special tokens.

    Each input row, including duplicates, produces one output row. Other columns of any type pass
    through, except that an existing ``ids`` column is replaced. A null or empty text has no ids.
    A text larger than a block gets its own block. Empty input produces empty output. Each block
    emits at most ``max_bundles`` bundles; neither that limit nor the block size affects the result.

    ``digests`` also adds or replaces ``ids_sha256``, the hash of the ids as little-endian 32-bit
    integers, and ``decoded_sha256``, the hash of their :func:`decode_ids` output.
    """
    packed_docs = pack_passthrough_columns(
        docs, text, _encoding_output_schema(digests).names
    )
    n_tasks = task_count(docs)
    # With more buckets than input tasks, a bucket has fewer distinct words than a task has.
    route = ShuffleRoute.to(2 * n_tasks, max_bundles)
    passthrough_type = packed_docs.schema["carried"].dataType
    explode_fn = partial(
        _explode_blocks, pattern, block_bytes, route, _block_schema(passthrough_type)
    )
    blocks = _attach_token_ids(
        packed_docs.mapInArrow(explode_fn, _block_schema(passthrough_type)),
        n_tasks,
        route,
        0,
        ranks,
    )
    schema = StructType(
        [
            StructField("carried", passthrough_type.toNullable()),
            *_encoding_output_schema(digests),
        ]
    )
    token_bytes = _build_token_bytes_table(ranks) if digests else None
    return unpack_passthrough_columns(
        blocks.mapInArrow(partial(_reassemble_texts, token_bytes), schema)
    )


def decode_ids(
    encoded_docs: DataFrame, ranks: Mapping[bytes, int], ids: str = "ids"
) -> DataFrame:
    """Decode token ids into the binary column ``decoded``, replacing any column of that name.

    The lookup table has one entry per token, so each task uses its own copy and the ids stay in
    order. An empty list decodes to empty bytes. The result is null if the list is null or contains
    a null or unknown id.
    """
    token_bytes = _build_token_bytes_table(ranks)

    def decode_batch(id_lists):
        lengths = as_numpy(pc.fill_null(pc.list_value_length(id_lists), 0))
        parts = [
            _concat_token_bytes(id_lists[s], token_bytes)
            for s in slices_by_weight(lengths, _DECODED_IDS)
        ]
        return pa.chunked_array(parts, pa.binary()).combine_chunks()

    return encoded_docs.withColumn("decoded", F.arrow_udf(decode_batch, "binary")(ids))


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging the lowest-ranked adjacent pair until no pair forms a token.

    Ties go to the leftmost pair. A heap of candidate merges keeps this fast for any word length.
    """
    if word in ranks:
        return [ranks[word]]
    n_bytes, get_rank = len(word), ranks.get
    # The part that starts at byte i ends at ends[i], which is 0 once merged into the previous part.
    ends = list(range(1, n_bytes + 1))
    prev_starts = list(range(-1, n_bytes))
    pairs = ((get_rank(word[start : start + 2]), start) for start in range(n_bytes - 1))
    merge_heap = sorted(
        (rank, pos, pos + 1, pos + 2) for rank, pos in pairs if rank is not None
    )
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < n_bytes and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _encoding_output_schema(digests: bool) -> StructType:
    digest_fields = ", ids_sha256 string, decoded_sha256 string" if digests else ""
    return StructType.fromDDL(f"ids array<int>{digest_fields}")


def _block_schema(carried: DataType) -> StructType:
    bundles_field = "bundles array<struct<digit: int, bucket: int, words: binary>>"
    base_schema = StructType.fromDDL(
        f"n_words array<int>, positions binary, {bundles_field}"
    )
    return base_schema.add("carried", ArrayType(carried))


def _attach_token_ids(
    blocks: DataFrame,
    n_tasks: int,
    route: ShuffleRoute,
    hop: int,
    ranks: Mapping[bytes, int],
) -> DataFrame:
    """Materialize the blocks and attach the token ids of each bundle's words as ``notes``."""
    stored_blocks = StoredBlocks(blocks, n_tasks, "word-blocks")
    bundles = stored_blocks.read().select("block", F.inline("bundles"))
    shuffled = bundles.repartition(route.buckets, "bucket").sortWithinPartitions(
        "bucket"
    )
    if hop + 1 == route.hops:
        encoded_bundles = shuffled.mapInArrow(
            partial(_encode_buckets, dict(ranks)), _ANSWER
        )
    else:
        schema = _block_schema(StructType.fromDDL("block long, digit int"))
        merged_blocks = shuffled.mapInArrow(
            partial(_merge_bundles, route, hop + 1, schema), schema
        )
        encoded_blocks = _attach_token_ids(
            merged_blocks, route.buckets, route, hop + 1, ranks
        )
        encoded_bundles = encoded_blocks.mapInArrow(_reassemble_bundles, _ANSWER)
    return stored_blocks.with_notes(encoded_bundles, "left").drop("bundles")


def _explode_blocks(
    pattern: str,
    block_bytes: int,
    route: ShuffleRoute,
    schema: StructType,
    batches: Iterable,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, block_bytes):
        words = _pretokenize(chunk["text"], regex.compile(pattern))
        yield _build_block(
            words, chunk["carried"], route.start(words.slots), route, 0, schema
        )


def _merge_bundles(
    route: ShuffleRoute, hop: int, schema: StructType, batches: Iterable
) -> Iterator:
    for bundles in iter_groups(batches, "bucket"):
        word_arrays = [
            packing.unpack_binaries(bundle.as_py()) for bundle in bundles["words"]
        ]
        words = _dictionary_encode_words(
            word_arrays, [len(bundle) for bundle in word_arrays]
        )
        source_keys = bundles.select(["block", "digit"]).to_struct_array()
        yield _build_block(
            words, source_keys, bundles["bucket"][0].as_py(), route, hop, schema
        )


def _build_block(
    words: Words,
    carried: pa.Array,
    source_bucket: int,
    route: ShuffleRoute,
    hop: int,
    schema: StructType,
) -> pa.RecordBatch:
    digits = route.digits(words.hashes(), hop)
    # Sort words by bundle, to match the order in which their ids are returned, and then
    # lexicographically, for better compression.
    order = as_numpy(pc.sort_indices(words.distinct))
    order = order[np.argsort(digits[order], kind="stable")]
    sorted_words = words.distinct.take(order)
    inverse_order = np.argsort(order).astype(np.int32)
    bundle_offsets = run_offsets(digits[order])
    bundle_digits = digits[order[bundle_offsets[:-1]]]
    bundles = [
        {
            "digit": digit,
            "bucket": bucket,
            "words": packing.pack_binaries(sorted_words[start:end]),
        }
        for digit, bucket, (start, end) in zip(
            bundle_digits,
            route.onward(source_bucket, bundle_digits),
            pairwise(bundle_offsets),
        )
    ]
    block = {
        "n_words": [np.diff(words.offsets)],
        "positions": [packing.pack_by_frequency(inverse_order[words.slots])],
        "bundles": [bundles],
        "carried": build_list_array(carried, np.array([0, len(carried)])),
    }
    return pa.record_batch(block, to_arrow_schema(schema))


def _pretokenize(texts: pa.Array, split_regex: regex.Pattern) -> Words:
    word_arrays, counts = [], []
    for row_slice in iter_text_slices(texts, _SPLIT_BYTES):
        matches = [
            split_regex.findall(text or "") for text in texts[row_slice].to_pylist()
        ]
        word_lists = pa.array(matches, pa.list_(pa.string()))
        word_arrays.append(word_lists.values.cast(pa.binary()))
        counts.append(np.diff(word_lists.offsets))
    return _dictionary_encode_words(word_arrays, np.concatenate(counts))


def _dictionary_encode_words(words: list[pa.Array], counts: Iterable[int]) -> Words:
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    return Words(
        encoded.dictionary, as_numpy(encoded.indices), lengths_to_offsets(counts)
    )


def _encode_buckets(
    ranks: Mapping[bytes, int], batches: Iterable
) -> Iterator[pa.RecordBatch]:
    current_bucket, cache = None, {}
    for batch in batches:
        encoded_bundles = []
        for bucket, bundle in zip(batch["bucket"].to_pylist(), batch["words"]):
            if bucket != current_bucket:
                current_bucket, cache = bucket, {}
            words = as_numpy(packing.unpack_binaries(bundle.as_py()))
            for word in words:
                if word not in cache:
                    cache[word] = np.array(encode_word(word, ranks), "<i4").tobytes()
            data, offsets = flatten_binary_array(
                pa.array([cache[word] for word in words], pa.binary())
            )
            encoded_bundles.append(
                packing.pack_lists(build_list_array(data.view("<i4"), offsets // 4))
            )
        yield batch.select(["block", "digit"]).append_column(
            "ids", pa.array(encoded_bundles, pa.binary())
        )
    cache.clear()
    release_memory()


def _iter_encoded_blocks(batches: Iterable) -> Iterator[tuple[pa.Array, Words]]:
    """Yield each block's passthrough columns and its words, with token ids in place of bytes."""
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        encoded_bundles = pa.RecordBatch.from_struct_array(
            block["notes"].flatten()
        ).sort_by("digit")
        id_arrays = map(packing.unpack_lists, encoded_bundles["ids"].to_pylist())
        ids = pa.chunked_array(id_arrays, pa.list_(pa.int32())).combine_chunks()
        positions = packing.unpack_by_frequency(block["positions"][0].as_py())
        word_offsets = lengths_to_offsets(as_numpy(block["n_words"].flatten()))
        yield block["carried"].flatten(), Words(ids, positions, word_offsets)
        release_memory()


def _reassemble_bundles(batches: Iterable) -> Iterator[pa.RecordBatch]:
    for source_keys, words in _iter_encoded_blocks(batches):
        indices_by_bundle = (
            words.slots[start:end] for start, end in pairwise(words.offsets)
        )
        encoded_bundles = pa.array(
            [
                packing.pack_lists(words.distinct.take(indices))
                for indices in indices_by_bundle
            ]
        )
        yield pa.RecordBatch.from_struct_array(source_keys).append_column(
            "ids", encoded_bundles
        )


def _reassemble_texts(
    token_bytes: pa.Array | None, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    for passthrough, words in _iter_encoded_blocks(batches):
        for row_slice in slices_by_weight(np.diff(words.offsets), _DECODED_IDS):
            word_offsets = words.offsets[row_slice.start : row_slice.stop + 1]
            id_lists = words.distinct.take(
                words.slots[word_offsets[0] : word_offsets[-1]]
            )
            token_offsets = as_numpy(id_lists.offsets)[word_offsets - word_offsets[0]]
            columns = {
                "carried": passthrough[row_slice],
                "ids": build_list_array(id_lists.values, token_offsets),
            }
            if token_bytes is not None:
                decoded = _concat_token_bytes(columns["ids"], token_bytes)
                columns["ids_sha256"] = _compute_digests(
                    as_numpy(id_lists.values).astype("<u4"), token_offsets
                )
                columns["decoded_sha256"] = _compute_digests(
                    *flatten_binary_array(decoded)
                )
            yield pa.record_batch(columns)


def _compute_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    parts = (values[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string())


def _build_token_bytes_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build the id-to-bytes lookup table. The last entry is a null for out-of-vocabulary ids."""
    table = [None] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


def _concat_token_bytes(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = as_numpy(pc.fill_null(id_lists.flatten(), -1))
    tokens = token_bytes.take(
        np.where((ids < 0) | (ids >= len(token_bytes)), len(token_bytes) - 1, ids)
    )
    offsets = lengths_to_offsets(
        as_numpy(pc.fill_null(pc.list_value_length(id_lists), 0))
    )
    joined = pc.binary_join(build_list_array(tokens.cast(pa.binary()), offsets), b"")
    return pc.if_else(id_lists.is_valid(), joined, None)
