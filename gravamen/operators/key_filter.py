"""A Bloom filter stored as a small table, used to prune non-matching rows before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.operators.frames import unique_column_name
from gravamen.storage.scratch import checkpoint

# Maximum number of 64-bit words in the filter, regardless of the number of keys.
WORDS = 2**20


def key_hash(key: str) -> Column:
    """Hash a key column for use in a :class:`BloomFilter`."""
    return F.xxhash64(F.col(key).cast("string"))


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each key sets three bits of one word.

    The false positive rate grows as the filter fills. An exact match must follow, so the filter
    affects only shuffle volume, never the result.
    """

    words: DataFrame

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        """Build a filter from a single-column DataFrame of :func:`key_hash` values."""
        word_index, mask = _word_and_mask(F.col("hash"))
        grouped = hashes.toDF("hash").groupBy(word_index.alias("slot"))
        return cls(checkpoint(grouped.agg(F.bit_or(mask).alias("word"))))

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by ``key`` into possible matches and definite non-matches."""
        index_col, word_col = (
            unique_column_name(name, rows) for name in ("_slot", "_word")
        )
        word_index, mask = _word_and_mask(key_hash(key))
        probed = rows.join(
            F.broadcast(self.words.toDF(index_col, word_col)),
            word_index == F.col(index_col),
            "left",
        )
        might_contain = F.col(word_col).bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(might_contain).drop(index_col, word_col), probed.filter(
            ~might_contain
        ).drop(index_col, word_col)


def _word_and_mask(hash_value: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask for a hash."""
    bit_positions = (
        F.shiftrightunsigned(hash_value, shift).bitwiseAND(63) for shift in (46, 52, 58)
    )
    one = F.lit(1).cast("long")
    first, second, third = (
        F.call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
    )
    return F.pmod(hash_value, F.lit(WORDS)), first.bitwiseOR(second).bitwiseOR(third)
