"""Split a batch of texts into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from gravamen.llm.arrays import (
    as_numpy,
    build_binary_array,
    flatten_binary_array,
    offsets_to_parent_indices,
)

# A word is a run of bytes of the same class. Class 0 (ASCII whitespace) is never part of a word.
WHITESPACE_BYTE_CLASSES = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
WHITESPACE_PUNCTUATION_BYTE_CLASSES = bytes(
    2 if chr(byte) in string.punctuation else WHITESPACE_BYTE_CLASSES[byte]
    for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts.

    Text ``i`` consists of the words ``distinct[slots[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    slots: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word occurrence."""
        return offsets_to_parent_indices(self.offsets)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.slots, minlength=len(self.distinct))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        digests = map(xxhash.xxh3_64_intdigest, as_numpy(self.distinct))
        return np.fromiter(digests, np.uint64, len(self.distinct))


def split_words(texts: pa.Array, class_table: bytes = WHITESPACE_BYTE_CLASSES) -> Words:
    """Split ``texts`` into UTF-8 encoded words of any length. A null text yields no words."""
    data, offsets = flatten_binary_array(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != 0
    encoded = (
        build_binary_array(data, boundaries)
        .filter(pa.array(is_word))
        .dictionary_encode()
    )
    word_offsets = np.searchsorted(boundaries[:-1][is_word], offsets)
    return Words(encoded.dictionary, as_numpy(encoded.indices), word_offsets)
