"""Inject exact numbers of known defects into a table to test a data quality gate.

Rows are sampled by a seeded hash of their key columns, so the sample does not depend on partitioning or row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from cardsentry.functions.draws import DEFAULT_SEED, DeterministicRandom
from cardsentry.operators.ranking import is_in_random_sample

# Default number of rows per defect type.
N_DUPLICATES = 250
N_NULL_CATEGORIES = 400
N_NEGATIVE_AMOUNTS = 60

SHUFFLE_SEED = 1

COPY_NUMBER_COL = "copy_number"
ID_COLUMNS = ("transaction_id",)


def with_numbered_duplicates(
    df: DataFrame, n: int = N_DUPLICATES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Duplicate ``n`` random rows, with ``COPY_NUMBER_COL`` 0 for originals and 1 for copies. Ids must be unique."""
    n_copies = _is_sampled(df, n, ID_COLUMNS, seed, "duplicates").cast("int")
    return df.withColumn(COPY_NUMBER_COL, explode(sequence(lit(0), n_copies)))


def inject_duplicates(
    df: DataFrame, n: int = N_DUPLICATES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append an exact copy of ``n`` random rows, or of every row if there are fewer. Ids must be unique."""
    return with_numbered_duplicates(df, n, seed).drop(COPY_NUMBER_COL)


def inject_nulls(
    df: DataFrame,
    column: str,
    n: int,
    seed: int = DEFAULT_SEED,
    key_columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Set ``column`` to null in ``n`` random rows. ``key_columns`` must uniquely identify each row."""
    is_selected = _is_sampled(df, n, key_columns, seed, f"null {column}")
    return df.withColumn(column, when(~is_selected, col(column)))


def inject_negatives(
    df: DataFrame,
    column: str,
    n: int,
    seed: int = DEFAULT_SEED,
    key_columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Negate ``n`` random positive values of ``column``. ``key_columns`` must uniquely identify each row."""
    value = col(column)
    is_selected = _is_sampled(
        df.where(value > 0), n, key_columns, seed, f"negative {column}"
    )
    return df.withColumn(
        column, when((value > 0) & is_selected, -value).otherwise(value)
    )


def inject_bad_values(
    df: DataFrame,
    n_nulls: int = N_NULL_CATEGORIES,
    n_negatives: int = N_NEGATIVE_AMOUNTS,
    seed: int = DEFAULT_SEED,
    key_columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Inject null categories and negative amounts. They are sampled independently, so a row can get both."""
    df = inject_nulls(df, "merchant_category", n_nulls, seed, key_columns)
    return inject_negatives(df, "transaction_amt", n_negatives, seed, key_columns)


def corrupt_copies(
    df: DataFrame,
    n_nulls: int = N_NULL_CATEGORIES,
    n_negatives: int = N_NEGATIVE_AMOUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject bad values into ``with_numbered_duplicates`` output, sampling copies and originals independently."""
    return inject_bad_values(
        df, n_nulls, n_negatives, seed, (*ID_COLUMNS, COPY_NUMBER_COL)
    ).drop(COPY_NUMBER_COL)


def shuffle_rows(df: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Sort rows by a pseudorandom ``shuffle_key`` that depends only on their values and the seed.

    Identical rows share a key, so the source partition id breaks ties to spread large groups across tasks.
    """
    hash_inputs = [expr(f"struct(`{name}` IS NULL, `{name}`)") for name in df.columns]
    keyed = df.select(
        "*",
        DeterministicRandom(seed, *hash_inputs).bits("shuffle").alias("shuffle_key"),
    )
    return (
        keyed.withColumn("_origin", spark_partition_id())
        .orderBy("shuffle_key", "_origin")
        .drop("_origin")
    )


def _is_sampled(
    df: DataFrame, n: int, key_columns: Sequence[str], seed: int, stream_name: str
) -> Column:
    return is_in_random_sample(
        df,
        DeterministicRandom(seed, *key_columns).fraction(stream_name),
        key_columns,
        n,
    )
