"""Bloom filter for joining a small set of ids to a text or vector table without shuffling the whole table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Caps the broadcast size, at two longs per bitmap word. This is enough for tens of millions of ids.
MAX_WORDS = 2**21
IDS_PER_WORD = 2
SATURATED_FROM = 64 * MAX_WORDS


class IdBloomFilter:
    """A single-hash Bloom filter over materialized ids, with no false negatives and a low false positive rate.

    Only rows that pass the filter need to be shuffled for the exact join. If it is saturated, all rows pass.
    """

    def __init__(self, rows: DataFrame, key: str):
        num_ids = rows.count()
        self._key = key
        self._words = min(MAX_WORDS, num_ids // IDS_PER_WORD + 1)
        word_index, bit_mask = self._place(col(key))
        bitmap = rows.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
        self._bitmap = broadcast(bitmap) if num_ids < SATURATED_FROM else None

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose id may be in the filter."""
        return rows if self._bitmap is None else self._probe(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose id is definitely not in the filter."""
        return rows.limit(0) if self._bitmap is None else self._probe(rows, "left_anti")

    def _place(self, key: Column) -> tuple[Column, Column]:
        bit_index = pmod(xxhash64(key.cast("long")), lit(64 * self._words))
        return shiftright(bit_index, 6), call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )

    def _probe(self, rows: DataFrame, join_type: str) -> DataFrame:
        bitmap, (word_index, bit_mask) = self._bitmap, self._place(rows[self._key])
        return rows.join(
            bitmap,
            (bitmap["word"] == word_index) & (bitmap["bits"].bitwiseAND(bit_mask) != 0),
            join_type,
        )
