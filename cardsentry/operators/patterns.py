"""Fraud pattern analysis: transaction bursts, fraud episodes, card testing and suspicious amounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    when,
)

from cardsentry.functions.clock import HOUR, MINUTE
from cardsentry.functions.numbers import cents, flag, sum_or_zero, sum_dollars
from cardsentry.operators import runs
from cardsentry.operators.features import build_customer_timeline
from cardsentry.operators.joins import join_on_keys
from cardsentry.operators.ordered import MAX, SUM, LaggedAggregate
from cardsentry.operators.slices import Slices
from cardsentry.sources.scratch import materialize

# Maximum gaps, in microseconds, within a burst, within an episode, and between a probe and its follow-up.
BURST_GAP = 15 * MINUTE - 1
EPISODE_GAP = HOUR
FOLLOW_UP_WINDOW = HOUR

# Amounts typical of fraud: micro test charges, multiples of the customer's average spend, and round amounts.
MICRO_DOLLARS = (1, 5)
OUTLIER_MULTIPLES = (3, 8)
ROUND_DOLLARS = (100, 200, 500, 1000, 1500)


def transaction_bursts(clean_df: DataFrame, max_gap: int = BURST_GAP) -> DataFrame:
    """Return one row per burst: a run of two or more of a customer's transactions at most ``max_gap`` apart."""
    cells = clean_df.groupBy("customer_id", runs.cell(max_gap), "merchant_region").agg(
        *runs.time_bounds(),
        count("*").alias("n_txns"),
        F.sum("is_fraud").alias("n_fraud"),
        F.sum(cents(col("transaction_amt"))).alias("cents"),
    )
    return runs.merge_spans(
        cells,
        max_gap,
        F.sum("n_txns").alias("n_txns"),
        F.sum("n_fraud").alias("n_fraud"),
        (sum_or_zero("cents") / 100).alias("total_amt"),
        count_distinct("merchant_region").alias("n_regions"),
        drop_if_alone=col("n_txns") == 1,
    )


def fraud_episodes(mart: DataFrame, max_gap: int = EPISODE_GAP) -> DataFrame:
    """Return one row per run of a customer's fraudulent transactions, with its first alert and the losses before it."""
    fraud_df = materialize(
        mart.where("is_fraud = 1").select(
            "customer_id",
            "transaction_dt",
            "transaction_id",
            "transaction_amt",
            "lr_flagged",
            runs.cell(max_gap),
        )
    )
    sort_key = struct("transaction_dt", "transaction_id")
    cells = fraud_df.groupBy("customer_id", "cell").agg(
        *runs.time_bounds(),
        F.min(when(col("lr_flagged") == 1, sort_key)).alias("alert"),
    )
    episode_by_cell = runs.with_run_start(cells, max_gap).select(
        "customer_id",
        "cell",
        col("run_start").alias("start_dt"),
        F.min("alert")
        .over(Window.partitionBy("customer_id", "run_start"))
        .alias("alert"),
    )
    amount = col("transaction_amt")
    is_missed = isnull("alert") | (sort_key < col("alert"))
    episodes = (
        join_on_keys(
            fraud_df, materialize(episode_by_cell), ["customer_id", "cell"], "inner"
        )
        .groupBy(
            "customer_id",
            "start_dt",
            col("alert.transaction_id").alias("first_alert_id"),
            col("alert.transaction_dt").alias("first_alert_dt"),
        )
        .agg(
            count("*").alias("n_txns"),
            count_if(is_missed).alias("missed_txns"),
            sum_dollars(amount).alias("total_amt"),
            sum_dollars(when(is_missed, amount)).alias("missed_amt"),
        )
    )
    return episodes.select(
        "customer_id",
        "start_dt",
        "n_txns",
        "first_alert_id",
        "first_alert_dt",
        "missed_txns",
        "total_amt",
        "missed_amt",
    )


def card_testing_followups(
    clean_df: DataFrame,
    customers: DataFrame,
    lookback: int = FOLLOW_UP_WINDOW,
    busy: Slices | None = None,
) -> DataFrame:
    """Find unusually large charges within ``lookback`` after a probe (micro test charge) for the same customer.

    Uses running counts over each customer's probes and large charges to avoid joining the two.
    """
    amount = cents(col("transaction_amt"))
    is_large = (amount > 100 * MICRO_DOLLARS[1]) & (
        amount >= OUTLIER_MULTIPLES[0] * col("usual_cents")
    )
    charges = clean_df.select(
        "transaction_id", "customer_id", "transaction_dt", "transaction_amt", "is_fraud"
    )
    candidates = materialize(
        _with_avg_spend(charges, customers, busy)
        .withColumn("is_probe", _is_micro(amount))
        .where(col("is_probe") | is_large)
    )
    probe = when(col("is_probe"), struct("transaction_dt", "transaction_id"))
    history = build_customer_timeline(candidates, ages=(1, lookback + 1)).elapsed(
        earlier=LaggedAggregate(SUM, flag(col("is_probe")), 1),
        expired=LaggedAggregate(SUM, flag(col("is_probe")), lookback + 1),
        latest=LaggedAggregate(MAX, probe, 1),
    )
    followups = history.rows.where("NOT is_probe").selectExpr(
        "transaction_id",
        "customer_id",
        "transaction_amt",
        "is_fraud",
        "earlier - zeroifnull(expired) AS n_probes",
        "latest.transaction_id AS probe_id",
        "latest.transaction_dt AS probe_dt",
    )
    return followups.where("n_probes > 0")


def amount_pattern_recall(
    mart: DataFrame, customers: DataFrame, busy: Slices | None = None
) -> DataFrame:
    """Compute each amount pattern's share and flag rate within each class."""
    amount = cents(col("transaction_amt"))
    avg_spend = col("usual_cents")
    pattern = (
        when(amount.isNull(), "missing")
        .when(_is_micro(amount), "micro")
        .when(amount.isin([100 * dollars for dollars in ROUND_DOLLARS]), "round")
        .when(
            amount.between(*(multiple * avg_spend for multiple in OUTLIER_MULTIPLES)),
            "outlier",
        )
        .otherwise("other")
    )
    return (
        _with_avg_spend(mart, customers, busy)
        .groupBy("is_fraud", pattern.alias("pattern"))
        .agg(count("*").alias("n"), F.sum("lr_flagged").alias("n_flagged"))
        .selectExpr(
            "*",
            "n / sum(n) OVER (PARTITION BY is_fraud) AS class_share",
            "n_flagged / n AS flag_rate",
        )
    )


def _is_micro(amount_cents: Column) -> Column:
    return amount_cents.between(*(100 * dollars for dollars in MICRO_DOLLARS))


def _with_avg_spend(
    df: DataFrame, customers: DataFrame, busy: Slices | None
) -> DataFrame:
    avg_df = customers.where("avg_txn_amt > 0").select(
        "customer_id", cents(col("avg_txn_amt")).alias("usual_cents")
    )
    return join_on_keys(df, avg_df, ["customer_id"], "left", hot=busy)
