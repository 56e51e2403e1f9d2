"""Range-partition skewed groups into slices small enough for a single task.

A window processes each group in one task, which fails when the group is a very large customer, transaction
id or (for a global ordering) the whole table. A small sample identifies the *hot* keys and their range
boundaries (``cuts``). Windows then partition by key and slice. Sampling only affects load balancing: every
row is processed, and results do not depend on the boundaries.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardsentry.functions.literals import array_literal
from cardsentry.functions.numbers import flag

# Slice index column, increasing with the sort order within a hot group. Null for all other groups.
SLICE = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.cardsentry.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000
# A task sorts this many transactions in about 400 MB, without spilling.
MAX_TASK_ROWS_SETTING = "spark.cardsentry.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 1_200_000
# Above this group size, a straggler task costs more than the extra scan needed for slicing.
STRAGGLER_ROWS = 500_000
# Slices are hash-partitioned, so many small slices are needed to balance the partitions.
SLICES_PER_SHUFFLE_PARTITION = 12
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class Slices:
    """Range boundaries that split the hot groups of ``keys`` by ``order`` (ascending, nulls first).

    A plan has at most about ``MAX_SLICES`` boundaries regardless of data size, and only groups with a boundary
    are hot. Tables with one row per slice or per hot group are therefore bounded and safe to broadcast.
    """

    keys: tuple[str, ...]
    order: tuple[Column, ...]
    position_type: StructType | None = None
    cuts: tuple[tuple, ...] = ()
    # Number of boundaries per hot group, keyed by the hash of the group key.
    hot_groups: Counter[int] = field(default_factory=Counter)
    # Partition count to use when the session has too few shuffle partitions for the data.
    n_tasks: int | None = None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        *,
        few_groups: bool = False,
        n_rows: int | None = None,
    ) -> "Slices":
        """Sample ``rows`` to choose slice boundaries. Key and sort columns must be numeric, string or boolean.

        A group larger than a slice is split if it also exceeds the average shuffle partition size or
        ``STRAGGLER_ROWS``. With ``few_groups`` or no keys, the groups alone give too little parallelism, so
        that second condition and the configured minimum slice size are ignored. Pass ``n_rows`` to skip a count.
        """
        keys = tuple(keys)
        order = tuple(
            col(column) if isinstance(column, str) else column for column in order
        )
        n_rows = rows.count() if n_rows is None else n_rows
        n_tasks = _tasks_needed(rows.sparkSession, n_rows)
        partition_rows = n_rows // (n_tasks or _shuffle_partitions(rows.sparkSession))
        slice_rows = max(
            partition_rows // SLICES_PER_SHUFFLE_PARTITION,
            n_rows // MAX_SLICES,
            SAMPLES_PER_SLICE,
        )
        skew_threshold = slice_rows
        if keys and not few_groups:
            slice_rows = max(slice_rows, min_slice_rows(rows.sparkSession))
            skew_threshold = max(slice_rows, min(partition_rows, STRAGGLER_ROWS))
        if n_rows <= skew_threshold:
            return cls(keys, order)

        sample_df = rows.sample(SAMPLES_PER_SLICE / slice_rows, seed=0).select(
            _group_hash(keys).alias("group"), _position(keys, order).alias("position")
        )
        boundary_indexes = expr(
            f"sequence({SAMPLES_PER_SLICE}, size(sampled) - 1, {SAMPLES_PER_SLICE})"
        )
        boundaries = (
            sample_df.groupBy("group")
            .agg(sort_array(collect_list("position")).alias("sampled"))
            .where(size("sampled") > SAMPLES_PER_SLICE * skew_threshold / slice_rows)
            .select(
                "group",
                explode(
                    transform(boundary_indexes, lambda index: get("sampled", index))
                ),
            )
            .collect()
        )
        positions = _sorted_distinct(tuple(position) for _, position in boundaries)
        hot_groups = Counter(group for group, _ in boundaries)
        return cls(
            keys,
            order,
            sample_df.schema["position"].dataType,
            positions,
            hot_groups,
            n_tasks,
        )

    def spread(self, rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Repartition by ``partition_cols`` into ``n_tasks`` partitions, if set, replacing the window's shuffle."""
        return (
            rows.repartition(self.n_tasks, *partition_cols)
            if self.n_tasks and partition_cols
            else rows
        )

    def echoed(self, offsets: Iterable[int]) -> "Slices":
        """Return a copy that also has every boundary shifted by each of ``offsets`` on the first sort column.

        This keeps rows shifted by those offsets as evenly distributed across slices as the original rows.
        """
        at = len(self.keys)
        shifted = [
            (*cut[:at], cut[at] + offset, *cut[at + 1 :])
            for offset in offsets
            for cut in self.cuts
        ]
        return replace(self, cuts=_sorted_distinct([*self.cuts, *shifted]))

    def assign(self, rows: DataFrame, at: Column | None = None) -> DataFrame:
        """Add the ``SLICE`` column. With ``at``, use the first slice that can contain that value of ``order[0]``.

        Uses a binary search with one projection per level to stay within whole-stage codegen. Catalyst
        would inline every level into a filter on the result, so filter with ``holds`` instead.
        """
        if not self.cuts:
            return rows.withColumn(SLICE, lit(None).cast("int"))
        position = when(self.is_hot, self._position_at(at))
        rows = rows.withColumns({SLICE: when(self.is_hot, 0), "_position": position})
        for search_step in self._search_levels:
            rows = rows.withColumn(SLICE, search_step)
        return rows.drop("_position")

    def holds(self, slice_index: int) -> Column:
        """Return a predicate for whether a row of a hot group falls in slice ``slice_index``."""
        bounds = self._literal(self.cuts[max(slice_index - 1, 0) : slice_index + 1])
        position = self._position_at(None)
        after_start = position > get(bounds, 0) if slice_index > 0 else lit(True)
        return after_start & (
            position <= element_at(bounds, -1) if slice_index < len(self.cuts) else True
        )

    def begins_after(self, value: Column) -> Column:
        """Return a predicate for whether slices before the row's own can contain this ``value`` of ``order[0]``."""
        return get(self._literal(self.cuts), col(SLICE) - 1) >= self._position_at(value)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row belongs to a group that is split into slices."""
        return _group_hash(self.keys).isin(sorted(self.hot_groups))

    @property
    def most_per_group(self) -> int:
        """The maximum number of slices in any group."""
        return 1 + max(self.hot_groups.values(), default=0)

    @cached_property
    def window(self) -> WindowSpec:
        """An unordered window partitioned by key and slice. Groups that are not hot stay in one partition."""
        return Window.partitionBy(*self.keys, SLICE)

    @cached_property
    def _search_levels(self) -> list[Column]:
        strides = [1 << level for level in reversed(range(len(self.cuts).bit_length()))]
        levels = (
            self._literal(self.cuts[stride - 1 :: 2 * stride]) for stride in strides
        )
        left_child = col(SLICE) * 2
        position = col("_position")
        return [
            left_child + flag(get(boundaries, SLICE) < position)
            for boundaries in levels
        ]

    def _literal(self, cuts: Sequence[tuple]) -> Column:
        return array_literal(
            [dict(zip(self.position_type.names, cut)) for cut in cuts],
            self.position_type,
        )

    def _position_at(self, value: Column | None) -> Column:
        if value is None:
            return _position(self.keys, self.order)
        tiebreakers = self.position_type.fields[len(self.keys) + 1 :]
        return _position(
            self.keys,
            [value, *(lit(None).cast(field.dataType) for field in tiebreakers)],
        )


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not split, regardless of table size."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def _shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _tasks_needed(spark: SparkSession, n_rows: int) -> int | None:
    """Return the multiple of the shuffle partition count that meets the task row limit, or None if already met."""
    n_partitions = _shuffle_partitions(spark)
    max_task_rows = int(
        spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS))
    )
    multiplier = math.ceil(n_rows / (n_partitions * max_task_rows))
    return multiplier * n_partitions if multiplier > 1 else None


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("long")


def _position(keys: Sequence[str], order: Sequence[Column]) -> Column:
    columns = [*map(col, keys), *order]
    return struct(*(column.alias(f"p{index}") for index, column in enumerate(columns)))


def _sorted_distinct(positions: Iterable[tuple]) -> tuple[tuple, ...]:
    nulls_first = sorted(
        positions,
        key=lambda position: [(value is not None, value) for value in position],
    )
    return tuple(position for position, _ in groupby(nulls_first))
