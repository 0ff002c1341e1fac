"""A Bloom filter as a column expression, used to pre-filter rows before an exact join's shuffle."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
)

from storytide.sources.scratch import materialize

HASHES_PER_WORD = 4
# Caps the filter sent to every executor at 32 MB. Past the cap, the false positive rate rises,
# but there are still no false negatives.
MAX_WORDS = 1 << 22


class BloomFilter(NamedTuple):
    """A blocked Bloom filter in which each 64-bit hash sets three bits in one of ``size`` words."""

    words: Column
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: str, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter from a hash column of a stored or materialized table."""
        size = min(df.count() // HASHES_PER_WORD + 1, max_words)
        bit_masks = df.select(
            pmod(hash_col, lit(size)).alias("id"), _build_bit_mask(col(hash_col))
        )
        zero_words = df.sparkSession.range(size).selectExpr("id", "0L AS bits")
        words = (
            zero_words.union(bit_masks).groupBy("id").agg(bit_or("bits").alias("bits"))
        )
        word_array = words.agg(sort_array(collect_list(struct("id", "bits")))["bits"])
        return cls(materialize(word_array.toDF("words")).scalar(), size)

    def may_hold(self, hash_value: Column) -> Column:
        word = get(self.words, pmod(hash_value, lit(self.size)).cast("int"))
        return _build_bit_mask(hash_value).bitwiseAND(bitwise_not(word)) == 0


def _build_bit_mask(hash_value: Column) -> Column:
    """Build the three-bit mask for a hash.

    ``shiftleft`` uses only the lowest six bits of the shift distance, so no modulo is needed.
    """
    one = lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, shiftright(hash_value, offset).cast("int"))
        for offset in (40, 46, 52)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
