"""A blocked Bloom filter stored as a table, built and probed with built-in Spark expressions.

A key's hash selects one block of eight 64-bit words and sets one bit in each (Putze, Sanders and Singler, 2007).
A probe therefore needs a single row of the table, and is an equi-join on the block index.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import Measured, pin

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_BITS_PER_BLOCK = 64 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A sparse Bloom filter that stores its non-zero blocks and the total block count."""

    blocks: Measured
    n_blocks: int

    @classmethod
    def of(
        cls, keys: Measured, key_col: str, bits_per_key: float = 16
    ) -> BlockedBloomFilter:
        """Build the filter. At 16 bits per key, the false positive rate is about 0.1%."""
        n_blocks = max(1, math.ceil(keys.n_rows * bits_per_key / _BITS_PER_BLOCK))
        word_aggs = [
            bit_or(mask).alias(word) for word, mask in _bit_masks(key_col).items()
        ]
        return cls(
            pin(
                keys.frame.groupBy(_block(key_col, n_blocks).alias("_block")).agg(
                    *word_aggs
                )
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add the boolean column ``output_col``, which is false where the key is null or definitely absent."""
        joined_df = join_lookup(
            df.withColumn("_block", _block(key_col, self.n_blocks)),
            self.blocks,
            ["_block"],
        )
        all_bits_set = reduce(
            operator.and_,
            (
                col(word).bitwiseAND(mask) != 0
                for word, mask in _bit_masks(key_col).items()
            ),
        )
        might_contain = col(key_col).isNotNull() & coalesce(all_bits_set, lit(False))
        return joined_df.withColumn(output_col, might_contain).drop(
            "_block", *_WORD_COLUMNS
        )


def _block(key_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(n_blocks))


def _bit_masks(key_col: str) -> dict[str, Column]:
    """Return a single-bit mask for each word, with the position taken from six bits of a secondary hash."""
    secondary_hash = xxhash64(xxhash64(key_col))
    positions = (
        shiftright(secondary_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    )
    one = lit(1).cast("bigint")
    return {
        word: call_function("shiftleft", one, position)
        for word, position in zip(_WORD_COLUMNS, positions)
    }
