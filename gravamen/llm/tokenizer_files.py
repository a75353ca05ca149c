"""Pretrained tokenizers that are shipped to executors as serialized file contents."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from gravamen.errors import BadSettings
from gravamen.llm.arrays import (
    as_numpy,
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    slices_by_weight,
)
from gravamen.llm.vocabulary import MAX_TOKENS
from gravamen.llm.words import Words

EncodeFn = Callable[[list[str]], list[list[int]]]

_ENCODE_CHUNK_BYTES = 2**13
# UTF-8 lead bytes of non-ASCII whitespace characters, keyed by encoded length.
_WHITESPACE_LEAD_BYTES = {2: [0xC2], 3: [0xE1, 0xE2, 0xE3]}


@dataclass(frozen=True)
class Tokenizer:
    """The bytes of each token ID, and a ``load`` factory for an encoder of space-prefixed texts.

    If ``splits_at_spaces`` is true, the text after a word is encoded independently of that word.
    """

    token_bytes: pa.Array
    load: Callable[[], EncodeFn]
    splits_at_spaces: bool


def read_byte_level(path: str | Path) -> Tokenizer:
    """Read a byte-level tokenizer from JSON. Special token strings are encoded as plain text."""
    source = Path(path).read_text("utf-8")
    config = json.loads(source)
    byte_table = _build_byte_level_table()
    vocab = tokenizers.Tokenizer.from_str(source).get_vocab(with_added_tokens=True)
    id_to_token = {
        token_id: token.translate(byte_table) for token, token_id in vocab.items()
    }
    token_ids = range(min(max(id_to_token), MAX_TOKENS) + 1)
    tokens = [
        id_to_token.get(token_id, "").encode("latin-1", "ignore")
        for token_id in token_ids
    ]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_at_spaces = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
    return Tokenizer(
        _validate_tokens(tokens, path),
        partial(_load_byte_level, source),
        splits_at_spaces,
    )


def read_sentencepiece(path: str | Path) -> Tokenizer:
    """Read a SentencePiece model. The model must add the leading space itself."""
    source = Path(path).read_bytes()
    model = sentencepiece.SentencePieceProcessor(model_proto=source)
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
    ]
    splits_at_spaces = not any(re.search(rb"[^ ] ", token) for token in tokens)
    return Tokenizer(
        _validate_tokens(tokens, path),
        partial(_load_sentencepiece, source),
        splits_at_spaces,
    )


def split_with_prefix_space(texts: pa.Array, split: bool) -> Words:
    """Prefix each text with a space and, if ``split``, split before each space that follows a word.

    The parts concatenate to the full text, and no part is a single space. Null and empty texts
    produce no parts.
    """
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = flatten_binary_array(prefixed)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split:
        space_positions = np.flatnonzero(data == ord(" "))
        is_boundary[space_positions] = _follows_non_whitespace(data, space_positions)
        is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = build_binary_array(data, boundaries).dictionary_encode()
    return Words(
        encoded.dictionary,
        as_numpy(encoded.indices),
        np.searchsorted(boundaries, offsets),
    )


def encode_words(
    words: pa.Array, tokenizer: Tokenizer, encode: EncodeFn, words_per_string: int = 24
) -> tuple[pa.Array, np.ndarray]:
    """Return each word's token IDs and whether they round-trip. Words that don't get no IDs.

    The libraries' per-string overhead exceeds the cost of encoding a short word, so
    ``words_per_string`` words are concatenated where the tokenizer would split them anyway. Byte
    offsets then map the token IDs back to their words.
    """
    data, offsets = flatten_binary_array(words)
    is_boundary = (
        np.arange(len(offsets))
        % (words_per_string if tokenizer.splits_at_spaces else 1)
        == 0
    )
    is_boundary[1:] |= ~_follows_non_whitespace(data, offsets[1:]) | (
        offsets[1:] == len(data)
    )
    strings = build_binary_array(data, offsets[is_boundary])
    chunks = [
        pa.array(
            encode(strings[row_slice].cast(pa.large_string()).to_pylist()),
            pa.list_(pa.int32()),
        )
        for row_slice in slices_by_weight(
            np.diff(offsets[is_boundary]), _ENCODE_CHUNK_BYTES
        )
    ]
    ids = pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
    tokens = build_list_array(
        tokenizer.token_bytes.take(ids.values), as_numpy(ids.offsets)
    )
    decoded = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))
    matches_input = pc.fill_null(pc.equal(decoded, strings), False)

    is_lossless = np.repeat(
        as_numpy(matches_input), np.diff(np.flatnonzero(is_boundary))
    )
    _, token_offsets = flatten_binary_array(tokens.filter(matches_input).flatten())
    id_offsets = np.searchsorted(
        token_offsets, lengths_to_offsets(np.diff(offsets) * is_lossless)
    )
    ids = build_list_array(ids.filter(matches_input).flatten(), id_offsets)
    if len(retry_idx := np.flatnonzero(~is_lossless)) and not is_boundary.all():
        reencoded_ids, is_lossless[retry_idx] = encode_words(
            words.take(retry_idx), tokenizer, encode, 1
        )
        take_idx = np.arange(len(words))
        take_idx[retry_idx] = len(words) + np.arange(len(retry_idx))
        ids = pa.concat_arrays([ids, reencoded_ids]).take(take_idx)
    return ids, is_lossless


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace."""
    mask = data[positions - 1] > ord(" ")
    for length, lead_bytes in _WHITESPACE_LEAD_BYTES.items():
        mask &= ~np.isin(data.take(positions - length, mode="clip"), lead_bytes)
    return mask


def _load_byte_level(source: str) -> EncodeFn:
    # Spark allocates one core per task, so stop the library from starting a thread per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_str(source)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _load_sentencepiece(source: bytes) -> EncodeFn:
    model = sentencepiece.SentencePieceProcessor(model_proto=source)
    return lambda texts: model.encode([text[1:] for text in texts], num_threads=1)


def _build_byte_level_table() -> dict[int, int]:
    """Map code points from 256 up back to space and non-printable bytes. Others need no mapping."""
    remapped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(remapped_bytes, 256))


def _validate_tokens(tokens: Sequence[bytes], path: str | Path) -> pa.Array:
    """Check the vocabulary size and return the tokens as an Arrow array.

    Empty tokens become null, so any text that uses one fails the round-trip check.
    """
    if len(tokens) > MAX_TOKENS:
        raise BadSettings(f"{path} has more than {MAX_TOKENS} ids")
    return pa.array([token or None for token in tokens], pa.large_binary())
