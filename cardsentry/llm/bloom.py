"""A Bloom filter of 64-bit hashes, built by Spark and probed with NumPy."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsentry.operators.bloom import (
    BIT_SHIFTS,
    BLOCK_SHIFT,
    bloom_block_count,
    build_bloom_blocks,
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with no false negatives and a low false positive rate."""

    cells: np.ndarray

    @classmethod
    def of(cls, materialized_df: DataFrame, hash_column: str) -> "BloomFilter":
        """Build a filter from a column of hashes. Its size is capped at 16 MiB regardless of row count."""
        n_blocks = bloom_block_count(materialized_df.count())
        populated_blocks = build_bloom_blocks(
            materialized_df, col(hash_column), n_blocks
        ).toArrow()
        blocks = np.zeros(n_blocks, np.int64)
        blocks[populated_blocks[0].to_numpy()] = populated_blocks[1].to_numpy()
        return cls(blocks)

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed ``hashes`` that may be in the filter."""
        blocks = self.cells[(hashes >> BLOCK_SHIFT) & (len(self.cells) - 1)]
        return np.flatnonzero(
            reduce(
                np.bitwise_and,
                (blocks >> ((hashes >> shift) & 63) for shift in BIT_SHIFTS),
                1,
            )
        )
