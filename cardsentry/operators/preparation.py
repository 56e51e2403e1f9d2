"""Feature preprocessing for the models: imputation, one-hot encoding and scaling.

Fitted parameters are stored in an immutable ``Encoding`` and ``Scaling``. Both hold a few numbers and
strings and build column expressions from them, so the same transformation can be applied to any other rows.
"""

import logging
import math
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType

from cardsentry.functions.literals import array_literal
from cardsentry.functions.numbers import flag
from cardsentry.operators.features import GAP_COL, ROLLING_AVERAGE_COL, ZSCORE_COL
from cardsentry.schemas import DOUBLE, INT, TEXT
from cardsentry.sources.small import collect_bounded

log = logging.getLogger(__name__)

# Model input columns, in feature vector order.
NUMERIC_INPUTS = (
    "transaction_amt",
    "merchant_distance_miles",
    "txns_last_1hr",
    "txns_last_24hr",
    GAP_COL,
    ROLLING_AVERAGE_COL,
    ZSCORE_COL,
    "is_out_of_region",
    "is_late_night",
)
CATEGORICAL_INPUTS = ("card_type", "merchant_category", "product_line")

# Levels are held in memory, and their cost is linear in cardinality. At this limit, a single row's
# vector takes 8 MB.
MAX_LEVELS = 1_000_000


def get_max_gap(features: DataFrame) -> int | None:
    """Return the largest gap across all customers, used as the fill value when there is no earlier transaction."""
    return features.agg(F.max(GAP_COL)).first()[0]


def imputed_feature_columns(gap_fill: int | None) -> dict[str, Column]:
    """Build expressions that impute neutral values for the null history features of new or zero-variance customers."""
    return {
        GAP_COL: coalesce(GAP_COL, lit(gap_fill)),
        ROLLING_AVERAGE_COL: coalesce(ROLLING_AVERAGE_COL, "transaction_amt"),
        ZSCORE_COL: coalesce(ZSCORE_COL, lit(0.0)),
    }


def impute(features: DataFrame) -> DataFrame:
    """Impute null history features. The transaction amount itself is never imputed."""
    return features.withColumns(imputed_feature_columns(get_max_gap(features)))


def category_levels(
    rows: DataFrame, columns: Collection[str] = CATEGORICAL_INPUTS
) -> dict[str, list[str]]:
    """Return each column's distinct non-null values in code point order. No reference level is dropped."""
    levels = {column: [] for column in columns}
    if columns:
        long_df = rows.unpivot([], list(columns), "column", "level").where(
            "level IS NOT NULL"
        )
        for column, level in sorted(
            collect_bounded(long_df.distinct(), MAX_LEVELS, "category levels")
        ):
            levels[column].append(level)
    return levels


def level_index(column: str, levels: Sequence[str]) -> Column:
    """Return the 1-based index of a row's value in ``levels``, or 0 for a null or unseen value."""
    return zeroifnull(array_position(array_literal(levels, TEXT), col(column))).cast(
        "int"
    )


def one_hot(levels: dict[str, list[str]]) -> Column:
    """One-hot encode the categorical columns into one array. A null or unseen value gives zeros for its column."""
    blocks = [
        _set_one_hot_entry(
            [0] * len(names), [1] * len(names), INT, level_index(column, names)
        )
        for column, names in levels.items()
    ]
    return concat(*blocks)


def unseen_count(levels: dict[str, list[str]]) -> Column:
    """Count a row's categorical values that are neither null nor a known level."""
    return sum(
        flag(isnotnull(column) & (level_index(column, names) == 0))
        for column, names in levels.items()
    )


@dataclass(frozen=True)
class Encoding:
    """Fitted mapping from a feature row to a vector: the numeric columns, then one entry per category level."""

    gap_fill: int | None
    numeric: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, features: DataFrame) -> tuple["Encoding", dict[int, int]]:
        """Fit the gap fill value and category levels on a feature table, and log the number of excluded rows.

        Also returns the usable row count per label, computed in the same scan.
        """
        label = (
            when(cls(0, list(NUMERIC_INPUTS), {}).is_usable(), col("is_fraud"))
            .cast("string")
            .alias("label")
        )
        # There are few distinct level combinations, so pre-aggregate by combination before unpivoting.
        grouped = features.groupBy(label, *CATEGORICAL_INPUTS).agg(
            F.count("*").alias("n"), F.max(GAP_COL).alias("gap")
        )
        long_df = grouped.unpivot(["n", "gap"], None, "column", "level")
        stats_df = long_df.groupBy("column", "level").agg(
            F.sum("n").alias("n"), F.max("gap").alias("gap")
        )
        stats = collect_bounded(stats_df, MAX_LEVELS, "category levels")
        gap_fill = max((row.gap for row in stats if row.gap is not None), default=None)
        levels = {
            name: sorted(
                row.level
                for row in stats
                if row.column == name and row.level is not None
            )
            for name in CATEGORICAL_INPUTS
        }
        label_counts = {row.level: row.n for row in stats if row.column == "label"}
        usable_counts = {
            int(label): n
            for label, n in label_counts.items()
            if label is not None and gap_fill is not None
        }
        _log_excluded_rows(sum(label_counts.values()) - sum(usable_counts.values()))
        return cls(gap_fill, list(NUMERIC_INPUTS), levels), dict(
            sorted(usable_counts.items())
        )

    @property
    def columns(self) -> list[str]:
        """The source column of each vector entry."""
        return [
            *self.numeric,
            *(column for column, levels in self.levels.items() for _ in levels),
        ]

    @property
    def terms(self) -> list[str]:
        """The feature name of each vector entry."""
        return [
            *self.numeric,
            *(
                f"{name}_{level}"
                for name, levels in self.levels.items()
                for level in levels
            ),
        ]

    def numbers(self) -> list[Column]:
        """Return the numeric input columns after imputation."""
        imputed = imputed_feature_columns(self.gap_fill)
        return [
            imputed[name] if name in imputed else col(name) for name in self.numeric
        ]

    def level_numbers(self) -> list[Column]:
        """Return the ``level_index`` of each categorical column."""
        return [level_index(column, levels) for column, levels in self.levels.items()]

    def is_usable(self) -> Column:
        """Return a predicate for rows whose numeric inputs are all non-null after imputation."""
        return reduce(and_, map(isnotnull, self.numbers()))

    def vector(self) -> Column:
        """Return the unscaled inputs as an array of doubles."""
        return concat(array(*self.numbers()), one_hot(self.levels)).cast(
            ArrayType(DOUBLE)
        )


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each vector entry. Constant entries get a scale of 1."""

    encoding: Encoding
    centers: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, encoding: Encoding) -> "Scaling":
        """Fit on usable rows in one scan. Statistics for one-hot entries are derived from the level counts."""
        return cls._of(encoding, _tallies(rows, encoding, lit(0), 1))

    @classmethod
    def fit_without_each(
        cls, rows: DataFrame, encoding: Encoding, fold: Column, n_folds: int
    ) -> list["Scaling"]:
        """Fit one scaling per held-out ``fold`` (0-based) on the remaining folds, all in a single scan."""
        stats = _tallies(rows, encoding, fold, n_folds)
        return [
            cls._of(encoding, [row for row in stats if row.fold != held_out])
            for held_out in range(n_folds)
        ]

    @classmethod
    def _of(cls, encoding: Encoding, stats: Sequence[Row]) -> "Scaling":
        if not stats:
            return cls(
                encoding, [0.0] * len(encoding.terms), [1.0] * len(encoding.terms)
            )
        counts = Counter()
        for row in stats:
            counts[row.column, row.level] += row.n
        n_rows = counts["total", ""]
        totals = [row for row in stats if row.column == "total"]
        weights = [row.n / n_rows for row in totals]
        moments = [
            _pooled_mean_stddev(weights, group_stats)
            for group_stats in zip(*(row.measures for row in totals))
        ]
        for column, levels in encoding.levels.items():
            for count in (counts[column, level] for level in levels):
                moments.append(
                    (count / n_rows, math.sqrt(count * (n_rows - count)) / n_rows)
                )
        return cls(
            encoding,
            [center for center, _ in moments],
            [scale or 1.0 for _, scale in moments],
        )

    def without(self, columns: Collection[str]) -> "Scaling":
        """Return a copy of this scaling without the entries derived from ``columns``."""
        indices = [
            index
            for index, column in enumerate(self.encoding.columns)
            if column not in columns
        ]
        encoding = Encoding(
            self.encoding.gap_fill,
            [name for name in self.encoding.numeric if name not in columns],
            {
                name: levels
                for name, levels in self.encoding.levels.items()
                if name not in columns
            },
        )
        return Scaling(
            encoding,
            [self.centers[index] for index in indices],
            [self.scales[index] for index in indices],
        )

    def sparse_vector(self) -> Column:
        """Return the scaled but uncentred inputs in the struct representation of an MLlib sparse vector."""
        encoding, offset = self.encoding, len(self.encoding.numeric)
        indices = [lit(index) for index in range(offset)]
        values = [
            value / scale for value, scale in zip(encoding.numbers(), self.scales)
        ]
        for column, levels in encoding.levels.items():
            if levels:
                level_idx, scales = (
                    level_index(column, levels),
                    self.scales[offset : offset + len(levels)],
                )
                indices.append(offset + greatest(level_idx - 1, lit(0)))
                values.append(
                    get(
                        array_literal([0.0, *(1 / scale for scale in scales)], DOUBLE),
                        level_idx,
                    )
                )
                offset += len(levels)
        return struct(
            lit(0).cast("tinyint").alias("type"),
            lit(len(self.scales)).alias("size"),
            array(*indices).alias("indices"),
            array(*values).alias("values"),
        )

    def numbers(self) -> list[Column]:
        """Return the numeric input columns, centred and scaled."""
        return [
            (x - center) / scale
            for x, center, scale in zip(
                self.encoding.numbers(), self.centers, self.scales
            )
        ]

    def level_entries(self) -> list[tuple[list[float], list[float]]]:
        """Return the scaled one-hot off (0) and on (1) values of each level, per categorical column."""
        moments = iter(
            list(zip(self.centers, self.scales))[len(self.encoding.numeric) :]
        )
        blocks = (
            list(islice(moments, len(levels)))
            for levels in self.encoding.levels.values()
        )
        return [
            tuple(
                [(entry - center) / scale for center, scale in block]
                for entry in (0, 1)
            )
            for block in blocks
        ]

    def vector(self) -> Column:
        """Return the centred and scaled inputs as an array of doubles."""
        blocks = zip(self.level_entries(), self.encoding.level_numbers())
        return concat(
            array(*self.numbers()),
            *(_set_one_hot_entry(*entries, DOUBLE, idx) for entries, idx in blocks),
        )


def report_excluded_rows(features: DataFrame, encoding: Encoding) -> None:
    """Log the number of feature rows excluded from the models because an input is still null after imputation."""
    _log_excluded_rows(features.where(~encoding.is_usable()).count())


def _tallies(
    rows: DataFrame, encoding: Encoding, fold: Column, n_folds: int
) -> list[Row]:
    """Collect per-``fold`` level counts ``n`` and, under 'total', each numeric input's partial means and stddevs."""

    def mean_sql(expr: str) -> str:
        return f"IF(min({expr}) < max({expr}), avg({expr}), min({expr}))"

    def variance_sql(expr: str) -> str:
        return f"IF(min({expr}) < max({expr}), var_pop({expr}), 0D)"

    inputs = rows.select(fold, *encoding.numbers(), *encoding.levels).toDF(
        "fold", *encoding.numeric, *encoding.levels
    )
    # There are few distinct level combinations, so pre-aggregate by combination before unpivoting.
    moments = (
        F.expr(f"array({mean_sql(name)}, {variance_sql(name)}) AS {name}")
        for name in encoding.numeric
    )
    grouped = inputs.groupBy("fold", *encoding.levels).agg(
        F.count("*").alias("n"), *moments
    )
    # Each combination yields one row per level, plus a 'total' row that carries its numeric moments.
    long_df = grouped.withColumn("total", lit("")).unpivot(
        ["fold", "n", *encoding.numeric], None, "column", "level"
    )
    long_df = long_df.withColumns(
        {
            name: F.expr(f"IF(column = 'total', {name}, NULL)")
            for name in encoding.numeric
        }
    )
    # Equal-sized combinations have equal weight, so pool them into one partial aggregate: under sqrt(2 N) for N rows.
    group_size = F.expr("IF(column = 'total', n, NULL) AS part")
    pooled_template = (
        f"array({mean_sql('{0}[0]')}, sqrt({variance_sql('{0}[0]')} + avg({{0}}[1])))"
    )
    measures = array(
        *(F.expr(pooled_template.format(name)) for name in encoding.numeric)
    )
    stats_df = long_df.groupBy("fold", "column", "level", group_size).agg(
        F.sum("n").alias("n"), measures.alias("measures")
    )
    stats = collect_bounded(stats_df, MAX_LEVELS * n_folds, "category levels")
    return sorted(stats, key=lambda row: (row.fold, row.part or 0))


def _pooled_mean_stddev(
    weights: Sequence[float], group_stats: Sequence[Sequence[float]]
) -> tuple[float, float]:
    """Combine ``group_stats`` into the overall mean and stddev. Constant values give a stddev of exactly 0."""
    shift = group_stats[0][0]
    mean = shift + sum(
        weight * (mu - shift) for weight, (mu, _) in zip(weights, group_stats)
    )
    deviations = (
        math.sqrt(weight) * math.hypot(mu - mean, sigma)
        for weight, (mu, sigma) in zip(weights, group_stats)
    )
    return mean, math.hypot(*deviations)


def _log_excluded_rows(n_rows: int) -> None:
    log.log(
        logging.WARNING if n_rows else logging.INFO,
        "%d rows are left out for null inputs",
        n_rows,
    )


def _set_one_hot_entry(
    off_values: Sequence, on_values: Sequence, kind: DataType, number: Column
) -> Column:
    """Return ``off_values`` with the entry at 1-based index ``number`` taken from ``on_values``; unchanged for 0."""
    off_array = array_literal(off_values, kind)
    n_before = greatest(number - 1, lit(0))
    on_entry = F.slice(array_literal(on_values, kind), n_before + 1, number - n_before)
    return concat(
        F.slice(off_array, 1, n_before),
        on_entry,
        F.slice(off_array, number + 1, len(off_values)),
    )
