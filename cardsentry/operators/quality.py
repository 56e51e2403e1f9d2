"""Data quality gate: each row is either clean or quarantined with failure reasons, never dropped or repaired.

Rows that share a transaction id are ranked before the value rules apply, so an id whose top-ranked row
is invalid has no clean row at all.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    broadcast,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)

from cardsentry import schemas
from cardsentry.functions.clock import epoch_micros
from cardsentry.functions.numbers import flag, sum_or_zero
from cardsentry.operators.bloom import split_by_bloom_filter
from cardsentry.operators.joins import (
    MAX_BROADCAST_ROWS,
    estimated_bytes,
    fits_broadcast,
)
from cardsentry.operators.ordered import Ordered
from cardsentry.operators.slices import Slices, min_slice_rows
from cardsentry.sources.scratch import materialize

DUPLICATE_ID = "duplicate_transaction_id"
NULL_CATEGORY = "null_merchant_category"
NEGATIVE_AMOUNT = "negative_transaction_amt"

# Above this size, first estimate the number of duplicate ids from a 1-in-TRIAL_SHARE sample of ids.
TRIAL_FROM_BYTES = 1024**3
TRIAL_SHARE = 1024
# Above this size, it is worth a count to check whether the ids need more tasks than the session default.
SPREAD_FROM_BYTES = 128 * 1024**2
# Below this many rows per id, materializing the duplicates separately is cheaper than shuffling all rows.
FEW_ROWS_PER_ID = 1.25
# A Bloom filter has false positives, so use it only if duplicates are under this fraction of all rows.
MAX_FILTERED_SHARE = 0.1

# Maps each failure reason to its failure condition. A condition that evaluates to null passes.
Rules = Mapping[str, Callable[[], Column]]
VALUE_RULES: Rules = {
    NULL_CATEGORY: lambda: col("merchant_category").isNull(),
    NEGATIVE_AMOUNT: lambda: col("transaction_amt") < 0,
}


def defect_count(rules: Rules = VALUE_RULES) -> Column:
    """Count the value rules that a row fails."""
    return sum((flag(rule()) for rule in rules.values()), lit(0))


class DuplicateSplit(NamedTuple):
    """Rows whose id is known to be unique, possible duplicates, and the ``count`` per duplicate id if there are few."""

    singles: DataFrame
    copies: DataFrame
    counts: DataFrame | None


def gate(
    staged: DataFrame, rules: Rules = VALUE_RULES, *, read_once: bool = False
) -> DataFrame:
    """Validate each row, adding a ``failure_reasons`` array and an ``is_clean`` flag that is true when it is empty.

    With ``read_once``, the full result is not materialized for reuse.
    """
    conditions = {DUPLICATE_ID: col("dup_rank") > 1} | {
        reason: rule() for reason, rule in rules.items()
    }
    reasons = array(
        *(
            when(condition, reason).otherwise("")
            for reason, condition in conditions.items()
        )
    )
    result_cols = {
        "failure_reasons": array_remove(reasons, ""),
        "is_clean": sum(map(flag, conditions.values())) == 0,
    }
    return (
        rank_duplicates(staged, rules, read_once)
        .withColumns(result_cols)
        .drop("dup_rank")
    )


def get_clean_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed ``gate``, with their original columns."""
    return validated_df.where("is_clean").drop("is_clean", "failure_reasons")


def quarantined(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed ``gate``, with their failure reasons."""
    return validated_df.where("NOT is_clean").drop("is_clean")


def is_first_copy() -> Column:
    """Return a predicate for stored rows that rank first for their id. Clean rows have null ``failure_reasons``."""
    return ~array_contains("failure_reasons", DUPLICATE_ID).eqNullSafe(True)


def clean_rows(staged: DataFrame, rules: Rules = VALUE_RULES) -> DataFrame:
    """Return the same rows as ``get_clean_rows(gate(staged))``, without ranking the discarded duplicates."""
    return deduplicate(staged, rules).where(defect_count(rules) == 0)


def deduplicate(
    staged: DataFrame, rules: Rules = VALUE_RULES, precedence: Sequence[str] = ()
) -> DataFrame:
    """Keep the top-ranked row for each id, valid or not. The ``precedence`` columns are the leading sort keys.

    Spark keeps one row per id in each map task before the shuffle, so a hot id cannot overload a reducer.
    """
    unique_df, duplicates_df, _ = split_duplicates(staged)
    rank = row_number().over(
        Window.partitionBy("transaction_id").orderBy(*precedence, *dedup_order(rules))
    )
    return unique_df.union(
        materialize(
            duplicates_df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
        )
    )


def rank_duplicates(
    staged: DataFrame, rules: Rules = VALUE_RULES, read_once: bool = False
) -> DataFrame:
    """Add ``dup_rank``, the 1-based row number within each id. Identical rows get consecutive ranks.

    If few ids are duplicated, only their rows are shuffled and materialized. Otherwise all rows are shuffled once,
    with hot ids handled separately in slices, and the result is materialized unless ``read_once`` is set.
    """

    def add_rank(df: DataFrame, may_be_hot: bool) -> DataFrame:
        return assign_dup_rank(df, rules, may_be_hot).rows.selectExpr(
            *staged.columns, "dup_rank"
        )

    if (not read_once or _duplicates_seem_rare(staged)) and (
        split := split_duplicates(staged)
    ).counts is not None:
        unique_df, duplicates_df, counts = split
        may_be_hot = not counts.where(
            col("count") > min_slice_rows(staged.sparkSession)
        ).isEmpty()
        return unique_df.withColumn("dup_rank", lit(1).cast("long")).union(
            materialize(add_rank(duplicates_df, may_be_hot))
        )
    plan = Slices.plan(staged, ["transaction_id"], [monotonically_increasing_id()])
    non_hot_df = add_rank(
        plan.spread(staged.where(~plan.is_hot) if plan.cuts else staged, plan.keys),
        may_be_hot=False,
    )
    ranked_df = (
        non_hot_df.union(add_rank(staged.where(plan.is_hot), may_be_hot=True))
        if plan.cuts
        else non_hot_df
    )
    return ranked_df if read_once else materialize(ranked_df)


def assign_dup_rank(
    df: DataFrame, rules: Rules = VALUE_RULES, may_be_hot: bool = True
) -> Ordered:
    """Sort each id's rows by ``dedup_order`` and add their row number as ``dup_rank``."""
    key = ("transaction_id",)
    order = tuple(dedup_order(rules))
    slices = Slices(key, order)
    if may_be_hot:
        with_row_id = df.withColumn("_serial", monotonically_increasing_id())
        plan = Slices.plan(with_row_id, key, [*order, "_serial"])
        if plan.cuts:
            # The row id distributes identical rows across slices, so it must stay stable across task retries.
            df, slices = materialize(with_row_id), plan
    return Ordered.within(df, slices).numbered("dup_rank")


def split_duplicates(staged: DataFrame) -> DuplicateSplit:
    """Split rows with a unique id from the possible duplicates that need ranking.

    Nearly every id is unique. Counting id hashes finds the duplicates without shuffling the unique rows
    in full. If there are too many duplicate ids to broadcast, a Bloom filter is used instead. If duplicates
    are also common, every row is treated as a possible duplicate. Large tables check for that case on a sample
    of ids first, to avoid an unnecessary full count.
    """
    id_hash = xxhash64("transaction_id")
    fallback = DuplicateSplit(staged.where(lit(False)), staged, None)
    duplicate_hashes = (
        staged.groupBy(id_hash.alias("_id_hash")).count().where("count > 1")
    )
    if estimated_bytes(staged) > TRIAL_FROM_BYTES:
        estimated_duplicate_ids = (
            duplicate_hashes.where(col("_id_hash") % TRIAL_SHARE == 0).count()
            * TRIAL_SHARE
        )
        if estimated_duplicate_ids > MAX_BROADCAST_ROWS and not _duplicates_seem_rare(
            staged
        ):
            return fallback
    counts = materialize(_count_by_id_hash(staged, id_hash).where("count > 1"))
    if not fits_broadcast(counts):
        if (
            counts.agg(sum_or_zero("count")).first()[0]
            >= MAX_FILTERED_SHARE * staged.count()
        ):
            return fallback
        duplicates_df, unique_df = split_by_bloom_filter(
            staged.withColumn("_id_hash", id_hash), counts, ["_id_hash"]
        )
        return DuplicateSplit(
            unique_df.drop("_id_hash"), duplicates_df.drop("_id_hash"), counts
        )
    dup_ids = broadcast(counts)
    same_id = id_hash == col("_id_hash")
    return DuplicateSplit(
        staged.join(dup_ids, same_id, "left_anti"),
        staged.join(dup_ids, same_id, "left_semi"),
        counts,
    )


def union_with_failure_reasons(
    clean_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Union clean and quarantined rows, with ``failure_reasons`` as a comma-separated string (empty if clean)."""
    return clean_df.withColumn("failure_reasons", lit("")).unionByName(
        quarantine_df.withColumn("failure_reasons", array_join("failure_reasons", ",")),
        allowMissingColumns=True,
    )


def dedup_order(rules: Rules = VALUE_RULES) -> list[Column]:
    """Return the sort keys: earliest first, then fewest failed rules, then other columns in schema order, nulls last."""
    tiebreakers = [
        name
        for name in schemas.TRANSACTIONS.names
        if name not in ("transaction_id", "transaction_dt")
    ]
    leading_keys = [
        isnull("transaction_dt"),
        epoch_micros("transaction_dt"),
        defect_count(rules),
    ]
    return leading_keys + [
        F.expr(expr) for name in tiebreakers for expr in (f"{name} IS NULL", name)
    ]


def _count_by_id_hash(staged: DataFrame, id_hash: Column) -> DataFrame:
    """Count rows per ``_id_hash``, keeping each task's hash table bounded regardless of table size."""
    hashes = staged.select(id_hash.alias("_id_hash"))
    is_large = estimated_bytes(staged) > SPREAD_FROM_BYTES
    slices = (
        Slices.plan(hashes, ["_id_hash"], [monotonically_increasing_id()])
        if is_large
        else None
    )
    if slices is None or slices.n_tasks is None:
        return hashes.groupBy("_id_hash").count()
    non_hot_df = hashes.where(~slices.is_hot) if slices.cuts else hashes
    counts = slices.spread(non_hot_df, slices.keys).groupBy("_id_hash").count()
    # Hot ids are aggregated map-side before the shuffle, so that none overloads a task.
    return (
        counts.union(hashes.where(slices.is_hot).groupBy("_id_hash").count())
        if slices.cuts
        else counts
    )


def _duplicates_seem_rare(staged: DataFrame) -> bool:
    """Estimate from a sample of ids whether duplicates are rare. Only selects between two exact ranking strategies."""
    sample_df = staged.where(xxhash64("transaction_id") % TRIAL_SHARE == 0)
    n_rows, n_ids = sample_df.agg(count("*"), count_distinct("transaction_id")).first()
    return n_rows < FEW_ROWS_PER_ID * n_ids
