"""A Bloom filter for pruning rows with no matching join key before they are parsed or shuffled.

The filter is a table of *blocks* of eight 64-bit words. A key sets one bit in each word of one
block (Putze, Sanders and Singler, 2007). The filter is built with an aggregation and probed with a
broadcast join, so keys are never collected or passed through Python.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# About 50 MB when broadcast.
MAX_BLOCKS = 1 << 19

_WORD_COLUMNS = [f"_bloom_word_{index}" for index in range(8)]
_HASH = "_bloom_hash"
_BLOCK = "_bloom_block"
_PASSES = "_bloom_passes"


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys with occasional false positives but no false negatives."""

    blocks: DataFrame
    n_blocks: int
    key_types: tuple[str, ...]

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, max_blocks: int = MAX_BLOCKS) -> Self:
        """Build a filter sized for about ``n_keys`` rows, using all columns as a composite key.

        The size is capped at ``max_blocks``. Exceeding capacity only raises the false positive rate.
        """
        n_blocks = min(max(math.ceil(n_keys / KEYS_PER_BLOCK), 1), max_blocks)
        one = F.lit(1).cast("long")
        word_aggs = [
            F.bit_or(F.call_function("shiftleft", one, _bit_index(index))).alias(word)
            for index, word in enumerate(_WORD_COLUMNS)
        ]
        hashed = keys.select(F.xxhash64(*keys.columns).alias(_HASH))
        blocks = hashed.groupBy(_block_index(n_blocks).alias(_BLOCK)).agg(*word_aggs)
        return cls(blocks, n_blocks, tuple(dtype for _, dtype in keys.dtypes))

    def passing(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the rows whose key may be in the set, unchanged. Null is treated as a value."""
        return self._tested(df, keys).filter(_PASSES).drop(_PASSES)

    def failing(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return self._tested(df, keys).filter(~F.col(_PASSES)).drop(_PASSES)

    def _tested(self, df: DataFrame, keys: tuple[Column | str, ...]) -> DataFrame:
        key_cols = (F.col(key) if isinstance(key, str) else key for key in keys)
        typed_keys = (
            key.cast(dtype) for key, dtype in zip(key_cols, self.key_types, strict=True)
        )
        bit_checks = (
            F.bit_get(word, _bit_index(index)) == 1
            for index, word in enumerate(_WORD_COLUMNS)
        )
        # Avoid a semi-join: Spark would push it below the projection and recompute the hash per word.
        return (
            df.withColumn(_HASH, F.xxhash64(*typed_keys))
            .join(
                F.broadcast(self.blocks),
                _block_index(self.n_blocks) == F.col(_BLOCK),
                "left",
            )
            .withColumn(_PASSES, F.coalesce(reduce(and_, bit_checks), F.lit(False)))
            .drop(_HASH, _BLOCK, *_WORD_COLUMNS)
        )


def _block_index(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(_HASH), F.lit(n_blocks))


def _bit_index(word_index: int) -> Column:
    return F.shiftrightunsigned(_HASH, 6 * word_index).bitwiseAND(63).cast("int")
