"""Numeric column expressions for flags, ratios, checksums and monetary amounts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    isnull,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

WIDE_INTEGER = DecimalType(38, 0)


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 for a zero denominator, as is usual for classification metrics."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the columns, including a null indicator for each."""
    return xxhash64(*(expr for name in columns for expr in (isnull(name), col(name))))


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return ``n_rows`` and order-independent ``checksum`` aggregates. Both are additive across partitions."""
    return [
        count("*").alias("n_rows"),
        F.sum(row_hash(columns).cast(WIDE_INTEGER)).alias("checksum"),
    ]


def row_mean(columns: list[Column]) -> Column:
    """Return the row-wise mean of ``columns``, ignoring nulls; null if all values are null."""
    total = sum(coalesce(column, lit(0.0)) for column in columns)
    return try_divide(total, sum(flag(column.isNotNull()) for column in columns))


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the logistic function. Extreme values saturate at exactly 0 or 1."""
    return 1 / (1 + exp(-log_odds))


def cents(dollars: Column) -> Column:
    """Convert dollars to integer cents so that sums and comparisons are exact."""
    return rint(dollars * 100).cast("long")


def sum_dollars(dollars: Column) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none. The result is independent of row order."""
    return sum_or_zero(cents(dollars)) / 100


def square_cents(amount_cents: Column) -> Column:
    """Return the exact square of an amount in cents."""
    return amount_cents.cast(WIDE_INTEGER) * amount_cents


def sample_stddev(n: Column, sum_cents: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation in dollars from exact sums; null for fewer than two amounts.

    Integer sums can be merged in any order and avoid catastrophic cancellation, so equal amounts give exactly 0.
    """
    variance_numerator = (n * sum_squares - square_cents(sum_cents)).cast("double")
    return sqrt(try_divide(variance_numerator, n.cast("double") * (n - 1))) / 100
