"""Pre-filter rows with a Bloom filter during the scan so that only possible matches are shuffled.

``Sieve`` is a bounded-size Bloom filter stored as a table of 64-bit words. It has no false negatives
but some false positives, so an exact check must follow. Beyond about twenty million keys the false
positive rate keeps rising, which affects performance but not correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tierwise.runtime import materialize

# Width of the word index: a filter has at most 2**WORD_BITS words.
WORD_BITS = 20

_BITS_PER_KEY = 3


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over the ``keys`` columns, with null-safe matching."""

    words: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], at_least: int = 1) -> "Sieve":
        """Build a Bloom filter of the keys that occur ``at_least`` times or more in ``rows``."""
        hashes = rows.select(xxhash64(*keys).alias("hash"))
        if at_least > 1:
            hashes = hashes.groupBy("hash").count().filter(col("count") >= at_least)
        word_index, mask = _word_index_and_mask(col("hash"))
        words = hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return cls(materialize(words), keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        word_index, mask = _word_index_and_mask(xxhash64(*self.keys))
        joined = rows.join(broadcast(self.words), word_index == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            joined.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the word index for a hash and its bitmask within that word."""
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    return shiftrightunsigned(key_hash, 64 - WORD_BITS), reduce(Column.bitwiseOR, masks)
