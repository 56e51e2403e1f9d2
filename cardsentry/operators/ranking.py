"""Exact order statistics without a global sort.

These functions scan their input several times, so pass a materialized table or a cheap view of one.
Where ``n_rows`` is optional, passing it saves a count.
"""

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from cardsentry.functions.draws import oversampled_size
from cardsentry.functions.literals import array_literal, lookup_by_label
from cardsentry.operators.slices import SLICE, Slices
from cardsentry.schemas import LONG

MAX_SMALL_SAMPLE = 10_000


def get_values_at_ranks(
    df: DataFrame, order: Sequence[Column], ranks: Iterable[int], n_rows: int
) -> dict[int, tuple]:
    """Return the values of ``order`` at each of ``ranks`` (1 through ``n_rows``, ascending, duplicates included).

    Per-slice row counts identify the slices that contain the ranks, and only those are shuffled.
    Duplicate values are pre-aggregated before that shuffle, so a very frequent value causes no skew.
    """
    ranks = sorted(set(ranks))
    if not ranks:
        return {}
    if ranks[0] < 1 or ranks[-1] > n_rows:
        raise ValueError(f"ranks must lie from 1 through {n_rows}")
    names = [f"value{index}" for index in range(len(order))]
    values = df.select(*(column.alias(name) for column, name in zip(order, names)))
    slices = Slices.plan(values, [], names, n_rows=n_rows)
    slice_offsets = {0: 0}
    if slices.cuts:
        slice_offsets = _find_slices_for_ranks(
            ranks, slices.assign(values).groupBy(SLICE).count().collect()
        )
        values = values.where(reduce(or_, map(slices.holds, slice_offsets)))

    running_window = (
        Window.partitionBy(SLICE)
        .orderBy(*names)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_rank = col("last_rank")
    matches = F.filter(
        array_literal(ranks, LONG),
        lambda rank: rank.between(last_rank - col("count") + 1, last_rank),
    )
    ranked_df = (
        slices.assign(values.groupBy(*names).count())
        .fillna(0, [SLICE])
        .withColumn(
            "last_rank",
            lookup_by_label(SLICE, slice_offsets, "long")
            + F.sum("count").over(running_window),
        )
        .select(explode(matches), *names)
    )
    return {rank: tuple(value) for rank, *value in ranked_df.collect()}


def at_or_before(order: Sequence[Column], cutoff: tuple) -> Column:
    """Return a predicate for rows that sort at or before ``cutoff``, a value from ``get_values_at_ranks``."""
    sort_key = struct(
        *(column.alias(f"value{index}") for index, column in enumerate(order))
    )
    return sort_key <= struct(
        *(lit(value).alias(f"value{index}") for index, value in enumerate(cutoff))
    )


def is_in_first_k(
    df: DataFrame, order: Sequence[Column], k: int, n_rows: int | None = None
) -> Column:
    """Return a predicate for the first ``k`` rows of ``df`` by ``order``, including ties with the k-th row."""
    n_rows = df.count() if n_rows is None else n_rows
    if k <= 0 or k >= n_rows:
        return lit(k > 0)
    return at_or_before(order, get_values_at_ranks(df, order, [k], n_rows)[k])


def is_in_random_sample(
    df: DataFrame, random_key: Column, tiebreakers: Sequence[str], k: int
) -> Column:
    """Return a predicate for a random sample of exactly ``k`` rows: ``is_in_first_k`` ordered by ``random_key``.

    The key must be uniform from 0 to 1. That makes the cutoff predictable, so one scan finds it for a small sample.
    """
    order = [random_key, *map(col, tiebreakers)]
    n_rows = df.count()
    if 0 < k < min(n_rows, MAX_SMALL_SAMPLE):
        candidates = df.where(random_key < oversampled_size(k) / n_rows).select(
            struct(*order).alias("position")
        )
        kth_row = candidates.orderBy("position").offset(k - 1).first()
        if kth_row:
            return at_or_before(order, kth_row.position)
    return is_in_first_k(df, order, k, n_rows)


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[Fraction],
    n_rows: int | None = None,
) -> list[float | None]:
    """Compute exact, linearly interpolated quantiles of a column's non-null values; each is ``None`` if it has none.

    Probabilities are ``Fraction`` values, so that rounding error cannot shift a position that should be an integer.
    """
    non_null_df = df.where(col(column).isNotNull())
    n_rows = non_null_df.count() if n_rows is None else n_rows
    if n_rows == 0:
        return [None] * len(probabilities)
    positions = [
        1 + (n_rows - 1) * Fraction(probability) for probability in probabilities
    ]
    rank_bounds = [
        (math.floor(position), math.ceil(position)) for position in positions
    ]
    values = get_values_at_ranks(
        non_null_df,
        [col(column)],
        (rank for pair in rank_bounds for rank in pair),
        n_rows,
    )
    return [
        values[lower][0]
        + float(position - lower) * (values[upper][0] - values[lower][0])
        for position, (lower, upper) in zip(positions, rank_bounds)
    ]


def _find_slices_for_ranks(
    ranks: Sequence[int], slice_sizes: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each slice that contains any of ``ranks`` to its offset, the number of rows before it."""
    slice_offsets, offset = {}, 0
    for slice_id, size in sorted(slice_sizes):
        if any(offset < rank <= offset + size for rank in ranks):
            slice_offsets[slice_id] = offset
        offset += size
    return slice_offsets
