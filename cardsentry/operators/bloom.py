"""Bloom filters stored as tables of 64-bit blocks, for key sets that are too large to broadcast directly."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from cardsentry.sources.scratch import materialize

# Caps the filter at 16 MiB for any input. Having more keys than blocks only raises the false positive rate.
MAX_BLOCKS = 1 << 21
# Above this load the false positive rate is about 50% or more, so the filter is not worth building.
MAX_KEYS_PER_BLOCK = 32
# The filter is broadcast through the driver on every action. Above this size it packs 8 to 16 keys per block, for
# a false positive rate of roughly 10%.
SPARSE_FILTER_BLOCKS = 1 << 14

# Each hash sets three bits in one block. Its lowest three 6-bit groups select the bits; the rest select the block.
BIT_SHIFTS = (0, 6, 12)
BLOCK_SHIFT = 18


def bloom_block_count(n_keys: int) -> int:
    """Return the number of blocks for a filter of ``n_keys`` keys, always a power of two."""
    return min(1 << (4 * n_keys).bit_length(), MAX_BLOCKS)


def build_bloom_blocks(
    keys_df: DataFrame, key_hash: Column, n_blocks: int
) -> DataFrame:
    """Aggregate 64-bit key hashes into one row per non-empty block: its index (``cell``) and bitmask (``bits``)."""
    return keys_df.groupBy(_cell(key_hash, n_blocks).alias("cell")).agg(
        bit_or(_bits(key_hash)).alias("bits")
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``key`` is in the materialized ``keys_df``, plus false positives, without shuffling ``df``."""
    return split_by_bloom_filter(df, keys_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass ``apply_bloom_filter`` and the rest. Rows sharing a key stay together."""
    n_keys = keys_df.count()
    if n_keys > MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        return df, df.where(lit(False))
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in key))
    n_blocks = max(
        min(bloom_block_count(n_keys), SPARSE_FILTER_BLOCKS),
        bloom_block_count(n_keys // 64),
    )
    blocks = materialize(build_bloom_blocks(keys_df, key_hash, n_blocks)).toDF(
        "_cell", "_bits"
    )
    all_bits_set = col("_bits").bitwiseOR(_bits(key_hash)) == col("_bits")
    might_match = (_cell(key_hash, n_blocks) == col("_cell")) & all_bits_set
    return df.join(broadcast(blocks), might_match, "left_semi"), df.join(
        broadcast(blocks), might_match, "left_anti"
    )


def _cell(key_hash: Column, n_blocks: int) -> Column:
    return shiftright(key_hash, BLOCK_SHIFT).bitwiseAND(n_blocks - 1)


def _bits(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in BIT_SHIFTS
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), masks)
