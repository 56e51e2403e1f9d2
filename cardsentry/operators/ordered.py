"""Skew-tolerant window computations that stay exact and parallel regardless of group size.

Each operation runs a regular window within each slice (see ``slices``). For hot keys, it also aggregates each
slice to one row, derives cross-slice corrections from those rows, and applies them with a broadcast join.
All operations share a single shuffle. Without hot keys, the plan contains only the regular windows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    greatest,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from cardsentry.functions.keys import null_safe_join_condition, with_key_prefix
from cardsentry.operators.slices import SLICE, Slices
from cardsentry.sources.scratch import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate that can be reapplied to its partial results, with a ``merge`` function to combine two of them."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda a, b: coalesce(a + b, a, b))
MAX = MergeableAggregate(F.max, greatest)


class LaggedAggregate(NamedTuple):
    """An aggregate of ``value`` over the group's rows at least ``age`` older than the current row; null if none exist."""

    fold: MergeableAggregate
    value: Column
    age: int


class _SliceCorrection(NamedTuple):
    """One summary row per hot-key slice, and the expressions that convert per-slice results to group-level results."""

    per_slice: DataFrame
    exact: Mapping[str, Column]


@dataclass(frozen=True)
class Ordered:
    """A builder for windows over ordered groups. Each operation adds columns computed from the original columns."""

    slices: Slices
    original: DataFrame
    placed: DataFrame
    hot: DataFrame | None
    time_windows: dict[str, Column] = field(default_factory=dict)
    row_windows: dict[str, Column] = field(default_factory=dict)
    corrections: tuple[_SliceCorrection, ...] = ()

    @classmethod
    def by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        **plan_options,
    ) -> "Ordered":
        """Partition ``df`` by ``keys`` and order each group. It is read several times, so it should be materialized."""
        return cls.within(df, Slices.plan(df, keys, order_by, **plan_options))

    @classmethod
    def within(cls, df: DataFrame, slices: Slices) -> "Ordered":
        """Order ``df`` using an existing slice plan, which may come from a table with a similar distribution."""
        hot_df = slices.assign(df.where(slices.is_hot)) if slices.cuts else None
        return cls(slices, df, slices.assign(df), hot_df)

    @property
    def rows(self) -> DataFrame:
        """The original rows with all requested window columns added."""
        partition_keys = self.slices.keys if self.hot is None else self._slice_key
        df = self.slices.spread(self.placed, partition_keys)
        if self.time_windows and self.row_windows and self.slices.keys:
            # Sort by all ordering columns up front to avoid a second sort for the row windows.
            df = df if self.slices.n_tasks else df.repartition(*partition_keys)
            df = df.sortWithinPartitions(*partition_keys, *self.slices.order)
        if self.time_windows:
            df = df.withColumns(self.time_windows)
            df = df if self.hot is None else df.where("_is_stand_in IS NULL")
        if self.row_windows:
            df = df.withColumns(self.row_windows)
        if self.corrections:
            summaries_df = broadcast(
                with_key_prefix(self._summaries(), self._slice_key)
            )
            df = df.join(
                summaries_df, null_safe_join_condition(self._slice_key), "left"
            )
        for index, correction in enumerate(self.corrections):
            df = df.withColumn("_summary", col(f"_summary{index}")).withColumns(
                correction.exact
            )
        return df.selectExpr(
            *self.original.columns, *self.time_windows, *self.row_windows
        )

    def storing_hot_rows(self, *columns: str) -> "Ordered":
        """Materialize the hot-key rows for reuse by later operations that need only ``columns``."""
        if self.hot is None:
            return self
        return replace(
            self, hot=materialize(self.hot.select(*self._slice_key, *columns))
        )

    def running_sums(self, **values: Column) -> "Ordered":
        """Add each value's cumulative sum from the start of the group through the current row."""
        cumulative_window = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_row_windows(
            {
                name: F.sum(value).over(cumulative_window)
                for name, value in values.items()
            },
            lambda: self._inherited(
                self.hot.withColumns(values), dict.fromkeys(values, SUM)
            ),
        )

    def numbered(self, name: str) -> "Ordered":
        """Add a 1-based row number within each group."""
        return self.running_sums(**{name: lit(1)})

    def group_totals(self, **aggregates: Column) -> "Ordered":
        """Add aggregates over the row's whole group."""
        unbounded_window = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._with_row_windows(
            {name: agg.over(unbounded_window) for name, agg in aggregates.items()},
            lambda: self._whole_group(aggregates),
        )

    def lags(self, **lags: tuple[str, int]) -> "Ordered":
        """Add lag columns, each given as ``(column, offset)``; null if the offset precedes the start of the group."""
        window = self._in_order
        return self._with_row_windows(
            {
                name: lag(column, offset).over(window)
                for name, (column, offset) in lags.items()
            }
            | {"_nth": row_number().over(window)},
            lambda: self._preceding(lags),
        )

    def elapsed(self, **lagged_aggs: LaggedAggregate) -> "Ordered":
        """Add aggregates over rows at least ``age`` older than the current row. The first ordering column is the time.

        Every frame expands from the start of the group, so the cost is linear; Spark would recompute a sliding
        frame for every row. Subtract two cumulative sums to get a trailing window. Request all aggregates in one
        call, using slices that have been ``echoed`` with the same ages.
        """
        time_col = self.slices.order[0]
        time_window = self.slices.window.orderBy(time_col)

        def aggregate_in_slice(agg: LaggedAggregate, value: Column | str) -> Column:
            return agg.fold.aggregate(value).over(
                time_window.rangeBetween(Window.unboundedPreceding, -agg.age)
            )

        if self.hot is None:
            return replace(
                self,
                time_windows={
                    name: aggregate_in_slice(agg, agg.value)
                    for name, agg in lagged_aggs.items()
                },
            )

        # A row enters the frame in the slice containing time + age, via a placeholder row if that is not its own
        # slice. Its value carries over to all later slices, which at age 0 can include its own.
        contributions_df = self._maturing(lagged_aggs)
        placeholders_df = contributions_df.where("_is_stand_in").withColumnRenamed(
            "_time", self.original.select(time_col).columns[0]
        )
        is_carried_over = self.slices.begins_after(time_col)
        values = {
            name: (
                agg.value
                if agg.age
                else when(is_carried_over, None).otherwise(agg.value)
            )
            for name, agg in lagged_aggs.items()
        }
        slice_values_df = contributions_df.selectExpr(
            "*",
            f"explode(IF(_is_stand_in, array({SLICE}, _home), array({SLICE}))) AS _each",
        ).selectExpr(
            *self.slices.keys,
            f"_each AS {SLICE}",
            *(f"IF(_each = {SLICE}, {name}, NULL) AS {name}" for name in lagged_aggs),
        )
        aggregates = {name: agg.fold for name, agg in lagged_aggs.items()}
        return replace(
            self,
            placed=self.placed.withColumns(values).unionByName(
                placeholders_df.drop("_home"), allowMissingColumns=True
            ),
            time_windows={
                name: aggregate_in_slice(agg, name) for name, agg in lagged_aggs.items()
            },
            corrections=(
                *self.corrections,
                self._inherited(slice_values_df, aggregates),
            ),
        )

    @property
    def _slice_key(self) -> tuple[str, ...]:
        return (*self.slices.keys, SLICE)

    @property
    def _in_order(self) -> WindowSpec:
        return self.slices.window.orderBy(*self.slices.order)

    def _summaries(self) -> DataFrame:
        """Combine all correction summaries into one row per hot-key slice, so only one join is needed."""
        names = [f"_summary{index}" for index in range(len(self.corrections))]
        dfs = [
            correction.per_slice.withColumnRenamed("_summary", name)
            for correction, name in zip(self.corrections, names)
        ]
        if len(dfs) == 1:
            return dfs[0]
        union_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
        return union_df.groupBy(*self._slice_key).agg(
            *(first(name, ignorenulls=True).alias(name) for name in names)
        )

    def _earlier_slices(self, start: int = Window.unboundedPreceding) -> WindowSpec:
        return (
            Window.partitionBy(*self.slices.keys).orderBy(SLICE).rowsBetween(start, -1)
        )

    def _with_row_windows(
        self,
        windows: dict[str, Column],
        build_correction: Callable[[], _SliceCorrection],
    ) -> "Ordered":
        corrections = (
            self.corrections
            if self.hot is None
            else (*self.corrections, build_correction())
        )
        return replace(
            self, row_windows=self.row_windows | windows, corrections=corrections
        )

    def _inherited(
        self, values_df: DataFrame, aggregates: Mapping[str, MergeableAggregate]
    ) -> _SliceCorrection:
        """Build a correction that merges each slice's aggregates with those of the group's preceding slices."""
        agg_exprs = {name: agg.aggregate(name) for name, agg in aggregates.items()}
        per_slice_df = values_df.groupBy(*self._slice_key).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        preceding_window = self._earlier_slices()
        carry_over = struct(
            *(
                expr.over(preceding_window).alias(name)
                for name, expr in agg_exprs.items()
            )
        )
        return _SliceCorrection(
            per_slice_df.select(*self._slice_key, carry_over.alias("_summary")),
            {
                name: agg.merge(col(f"_summary.{name}"), col(name))
                for name, agg in aggregates.items()
            },
        )

    def _whole_group(self, aggregates: Mapping[str, Column]) -> _SliceCorrection:
        """Build a correction that replaces per-slice aggregates with group-level aggregates for hot keys."""
        summary = struct(*(agg.alias(name) for name, agg in aggregates.items()))
        per_group_df = self.hot.groupBy(*self.slices.keys).agg(
            summary.alias("_summary"), collect_set(SLICE).alias(SLICE)
        )
        return _SliceCorrection(
            per_group_df.withColumn(SLICE, explode(SLICE)),
            {
                name: F.expr(f"IF({SLICE} IS NULL, {name}, _summary.{name})")
                for name in aggregates
            },
        )

    def _preceding(self, lags: Mapping[str, tuple[str, int]]) -> _SliceCorrection:
        """Build a correction for lags that cross a slice boundary, using the rows just before the slice, nearest first."""
        max_offset = max(offset for _, offset in lags.values())
        descending_window = self.slices.window.orderBy(
            *(column.desc() for column in self.slices.order)
        )
        entry = struct(
            -col(SLICE), "_from_end", *sorted({column for column, _ in lags.values()})
        )
        tails_df = (
            self.hot.withColumn("_from_end", row_number().over(descending_window))
            .where(f"_from_end <= {max_offset}")
            .groupBy(*self._slice_key)
            .agg(collect_list(entry).alias("tail"))
        )
        preceding_rows = sort_array(
            flatten(collect_list("tail").over(self._earlier_slices(-max_offset)))
        )
        return _SliceCorrection(
            tails_df.select(
                *self._slice_key,
                F.slice(preceding_rows, 1, max_offset).alias("_summary"),
            ),
            {
                name: F.expr(
                    f"IF(_nth > {offset}, {name}, get(_summary, {offset} - _nth).{column})"
                )
                for name, (column, offset) in lags.items()
            },
        )

    def _maturing(self, lagged_aggs: Mapping[str, LaggedAggregate]) -> DataFrame:
        """Aggregate hot-key values by source slice (``_home``) and the slice where they enter the window frame.

        When the two differ, ``_is_stand_in`` is true and the values are also grouped by ``_time``.
        """
        time_col = self.slices.order[0]
        age = col("_age")
        crosses_slice = F.expr(f"_home != {SLICE}")
        ages = lit(sorted({agg.age for agg in lagged_aggs.values()}))
        exploded_df = self.hot.withColumnRenamed(SLICE, "_home").withColumn(
            "_age", explode(ages)
        )
        agg_exprs = [
            agg.fold.aggregate(when(age == agg.age, agg.value)).alias(name)
            for name, agg in lagged_aggs.items()
        ]
        return (
            self.slices.assign(exploded_df, at=time_col + age)
            .groupBy(
                *self._slice_key, "_home", when(crosses_slice, time_col).alias("_time")
            )
            .agg(bool_or(crosses_slice).alias("_is_stand_in"), *agg_exprs)
        )
