"""Train/test splits, cross-validation folds and class weights.

Random splits order each class by a hash of the transaction id and look up the few boundary rows. Each row is
then assigned by comparing it with those boundaries, which gives exact split sizes without shuffling the table.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, shiftright, struct, when

from cardsentry.functions.clock import epoch_micros
from cardsentry.functions.draws import (
    DEFAULT_SEED,
    DeterministicRandom,
    oversampled_size,
)
from cardsentry.functions.literals import lookup_by_label
from cardsentry.functions.numbers import flag
from cardsentry.operators.ranking import is_in_first_k, at_or_before
from cardsentry.sources.small import collect_bounded

LABEL = "is_fraud"
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
TEST_SHARE = Fraction(3, 10)
MAX_CLASSES = 100


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count per label, sorted by label."""
    return dict(
        sorted(collect_bounded(df.groupBy(LABEL).count(), MAX_CLASSES, "classes"))
    )


def balanced_weight(sizes: dict[int, int]) -> Column:
    """Return sample weights that give each class equal total weight and sum to the row count."""
    n_rows = sum(sizes.values())
    return lookup_by_label(
        LABEL,
        {label: n_rows / (len(sizes) * n) for label, n in sizes.items()},
        "double",
    )


def allocate_test_counts(sizes: dict[int, int], test_share: Fraction) -> dict[int, int]:
    """Allocate ``test_share`` of all rows, rounded up, across classes using the largest remainder method."""
    n_rows = sum(sizes.values())
    n_test = math.ceil(n_rows * test_share)
    quotas = {label: n_test * size // n_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (quotas[label] * n_rows - n_test * sizes[label], label)
    )
    rounded_up_labels = by_remainder[: n_test - sum(quotas.values())]
    return {
        label: quota + (label in rounded_up_labels) for label, quota in quotas.items()
    }


def stratified_split(
    df: DataFrame,
    test_share: Fraction = TEST_SHARE,
    seed: int = DEFAULT_SEED,
    sizes: dict[int, int] | None = None,
) -> DataFrame:
    """Add a random ``split`` column ('train' or 'test') that preserves class proportions. Ids must be unique.

    Pass precomputed class ``sizes`` to skip a scan.
    """
    sizes = sizes or class_sizes(df)
    boundary_ranks = {
        label: [quota]
        for label, quota in allocate_test_counts(sizes, test_share).items()
    }
    bucket = _stratified_bucket(
        df,
        sizes,
        boundary_ranks,
        DeterministicRandom(seed, "transaction_id").bits("split"),
    )
    return df.withColumn("split", when(bucket == 0, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random zero-based ``fold``. Fold sizes within a class differ by at most one. Ids must be unique."""
    sizes = class_sizes(df)
    boundary_ranks = {
        label: [size * fold // n_folds for fold in range(1, n_folds)]
        for label, size in sizes.items()
    }
    return df.withColumn(
        "fold",
        _stratified_bucket(
            df,
            sizes,
            boundary_ranks,
            DeterministicRandom(seed, "transaction_id").bits("fold"),
        ),
    )


def time_based_split(df: DataFrame, test_share: Fraction = TEST_SHARE) -> DataFrame:
    """Add ``split`` so that every test row is later than every training row. Tied timestamps share a split."""
    n_rows = df.count()
    is_train = is_in_first_k(
        df,
        [epoch_micros("transaction_dt")],
        math.ceil(n_rows * (1 - test_share)),
        n_rows,
    )
    return df.withColumn("split", when(is_train, "train").otherwise("test"))


def split_summary(split_df: DataFrame) -> DataFrame:
    """Return the row count, fraud count and fraud rate of each split."""
    return split_df.groupBy("split").agg(
        count("*").alias("n"),
        F.sum(LABEL).alias("n_fraud"),
        avg(LABEL).alias("fraud_rate"),
    )


def _stratified_bucket(
    df: DataFrame,
    sizes: dict[int, int],
    ranks: dict[int, list[int]],
    random_key: Column,
) -> Column:
    """Return each row's zero-based bucket, ordering each class by ``random_key`` and splitting after its ``ranks``."""
    order = [random_key, col("transaction_id")]
    boundaries = _get_values_at_class_ranks(
        df,
        sizes,
        {(label, rank) for label in sizes for rank in ranks[label] if rank},
        order,
    )
    bucket = lit(0)
    for label in sizes:
        for rank in ranks[label]:
            is_after_boundary = (
                ~at_or_before(order, boundaries[label, rank]) if rank else lit(True)
            )
            bucket += flag((col(LABEL) == label) & is_after_boundary)
    return bucket


def _get_values_at_class_ranks(
    df: DataFrame,
    sizes: dict[int, int],
    ranks: set[tuple[int, int]],
    order: list[Column],
) -> dict[tuple[int, int], tuple]:
    """Return the ``order`` values at each (label, rank in class) in one scan. ``order[0]`` is a random 64-bit key.

    The key is uniform, so its value at each rank can be estimated. Only rows near those estimates are ranked
    individually (about 20 * sqrt(n) rows); the rest are counted in coarse bins.
    """
    if not ranks:
        return {}
    bin_bits = sum(sizes.values()).bit_length() // 2 + 1
    bin_id = shiftright(order[0], 64 - bin_bits)
    bin_quantile = (bin_id + 0.5) / 2**bin_bits + 0.5
    is_candidate = lit(False)
    for label, rank in ranks:
        margin = (oversampled_size(rank) - rank) / sizes[label] + 2**-bin_bits
        is_candidate |= (col(LABEL) == label) & (
            F.abs(bin_quantile - rank / sizes[label]) <= margin
        )
    counts_df = df.groupBy(
        LABEL, bin_id.alias("bin"), when(is_candidate, struct(*order)).alias("values")
    ).count()
    ranked_df = counts_df.withColumn(
        "rank", F.sum("count").over(Window.partitionBy(LABEL).orderBy("bin", "values"))
    )
    target_df = ranked_df.where(
        " OR ".join(f"{LABEL} = {label} AND rank = {rank}" for label, rank in ranks)
    )
    return {
        (label, rank): tuple(values)
        for label, rank, values in target_df.select(LABEL, "rank", "values").collect()
    }
