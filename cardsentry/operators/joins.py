"""Skew-aware joins between a large table and a table of keys, which avoid sending a hot key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType

from cardsentry.functions.keys import (
    prefixed_key_names,
    null_safe_join_condition,
    with_key_prefix,
)
from cardsentry.operators.bloom import SPARSE_FILTER_BLOCKS, apply_bloom_filter
from cardsentry.operators.slices import Slices
from cardsentry.sources.scratch import materialize

MAX_BROADCAST_SETTING = "spark.cardsentry.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_ROWS = 4_000_000
# Distinct keys cannot compress well enough for files this small to exceed the row limit.
SURELY_SMALL_BYTES = 1024 * 1024
# Wider rows count proportionally more towards ``MAX_BROADCAST_ROWS``.
TYPICAL_KEY_BYTES = 32
# Each broadcast key uses over 100 bytes of driver memory. Above this count, a Bloom filter is worth an extra scan.
SHORT_LIST_ROWS = 200_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate for a table. For a materialized table, this is its total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(keys_df: DataFrame, n_stored: int | None = None) -> bool:
    """Return whether the materialized ``keys_df`` is within the broadcast limits on file size and row count.

    Passing its row count as ``n_stored`` avoids a count.
    """
    max_bytes = int(
        keys_df.sparkSession.conf.get(
            MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    size_bytes = estimated_bytes(keys_df)
    if size_bytes > max_bytes or size_bytes <= SURELY_SMALL_BYTES:
        return size_bytes <= max_bytes
    n_stored = keys_df.count() if n_stored is None else n_stored
    return (
        n_stored * max(keys_df._jdf.schema().defaultSize() / TYPICAL_KEY_BYTES, 1)
        <= MAX_BROADCAST_ROWS
    )


def is_cheap_to_broadcast(keys_df: DataFrame) -> bool:
    """Return whether the materialized ``keys_df`` can be broadcast at negligible cost."""
    return fits_broadcast(keys_df) and keys_df.count() <= SHORT_LIST_ROWS


def find_unmatched_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    condition: Column | bool = True,
) -> DataFrame:
    """Materialize the distinct ``rows`` with no match in ``keys_df``, using a null-safe anti join without broadcast."""
    right_df = with_key_prefix(keys_df, key).hint("merge")
    # Materialize, or Catalyst would join before deduplicating and shuffle every row of a hot key to one task.
    distinct_rows = materialize(rows.distinct())
    return materialize(
        distinct_rows.join(
            right_df, null_safe_join_condition(key) & condition, "left_anti"
        )
    )


def semi_join_groups(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi join like ``join_on_keys``, optimized for input that is cheap to scan and has many rows per ``key``.

    For a large key set, a Bloom filter avoids both broadcasting the keys and shuffling the rows. A key-only scan finds
    the false positives, and removing them makes the result exact. Falls back to ``join_on_keys`` if there are too many.
    """
    if not is_cheap_to_broadcast(keys_df):
        candidates = apply_bloom_filter(rows, keys_df, key)
        false_positives = find_unmatched_keys(candidates.select(*key), keys_df, key)
        if (
            fits_broadcast(false_positives)
            and false_positives.count() < keys_df.count()
        ):
            return join_on_keys(candidates, false_positives, key, "left_anti")
    return join_on_keys(rows, keys_df, key, "left_semi")


def join_on_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    condition: Column | bool = True,
    hot: Slices | None = None,
    n_stored: int | None = None,
) -> DataFrame:
    """Null-safe join ``rows`` to a materialized ``keys_df`` with few rows per ``key`` (inner, left, semi or anti).

    A small ``keys_df`` is broadcast. Otherwise, for inner and semi joins, a Bloom filter drops unmatched rows before
    the shuffle. Rows with ``hot`` keys (detected by sampling unless provided) are salted with a hash of their atomic
    columns, and only those keys' rows in ``keys_df`` are replicated per salt. Passing ``n_stored`` avoids a count.
    """
    can_broadcast = fits_broadcast(keys_df, n_stored)
    if not can_broadcast:
        # Count before applying the Bloom filter to avoid broadcasting it an extra time.
        n_rows = None if hot else rows.count()
        drops_unmatched = how in ("inner", "left_semi")
        # A large Bloom filter costs more than shuffling a table that has fewer rows than the filter has keys.
        if drops_unmatched and (
            n_rows is None
            or (n_stored or keys_df.count()) <= max(n_rows, SPARSE_FILTER_BLOCKS)
        ):
            rows = apply_bloom_filter(rows, keys_df, key)
        hot = hot or Slices.plan(
            rows, key, [monotonically_increasing_id()], n_rows=n_rows
        )
        if hot.cuts:
            n_salts = when(hot.is_hot, hot.most_per_group).otherwise(1)
            atomic_columns = [
                field.name
                for field in rows.schema
                if isinstance(field.dataType, AtomicType)
            ]
            salt = pmod(
                F.hash(spark_partition_id(), *atomic_columns), lit(hot.most_per_group)
            )
            rows = rows.withColumn("_salt", when(hot.is_hot, salt).otherwise(0))
            keys_df = keys_df.withColumn(
                "_salt", explode(sequence(lit(0), n_salts - 1))
            )
            key = [*key, "_salt"]
    right_df = with_key_prefix(keys_df, key)
    joined = rows.join(
        broadcast(right_df) if can_broadcast else right_df,
        null_safe_join_condition(key) & condition,
        how,
    )
    return joined.drop(*prefixed_key_names(key), "_salt")
