"""Per-customer velocity, recency and spending features for clean transactions.

All features share a single shuffle by customer. To mitigate skew, a high-volume customer's history is split into
time slices, which produce the same results as a single window.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    hour,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cardsentry import schemas
from cardsentry.functions.clock import DAY, HOUR, MINUTE, epoch_micros, time_bucket
from cardsentry.functions.numbers import (
    cents,
    flag,
    row_mean,
    sample_stddev,
    square_cents,
)
from cardsentry.operators.ordered import SUM, LaggedAggregate, Ordered
from cardsentry.operators.slices import Slices

VELOCITY_SPANS = {"txns_last_1hr": HOUR, "txns_last_24hr": DAY}
ROLLING_ROWS = 5
LATE_NIGHT_HOURS = (0, 1, 2, 3, 4)

GAP_COL = "minutes_since_last_txn"
ROLLING_AVERAGE_COL = "rolling_avg_amt_prior_5txns"
ZSCORE_COL = "amt_zscore_vs_customer_baseline"
HISTORY_FEATURES = (*VELOCITY_SPANS, GAP_COL, ROLLING_AVERAGE_COL, ZSCORE_COL)
HISTORY_INPUTS = ("transaction_id", "customer_id", "transaction_dt", "transaction_amt")
# Count, mean and z-score based on strictly earlier amounts only. ZSCORE_COL also uses later amounts.
POINT_IN_TIME_FEATURES = ("n_prior", "prior_mean", "zscore")

MICROS_COL = "_micros"


def build_feature_table(
    clean: DataFrame, skew_plan: Slices | None = None, only: Column | None = None
) -> DataFrame:
    """Add the five history features and two risk flags, optionally returning just the rows that match ``only``.

    Excluded rows still count as customer history, but carry only ``HISTORY_INPUTS`` through the windows.
    """
    if only is None:
        return with_features(clean, HISTORY_FEATURES, skew_plan).select(
            *schemas.FEATURES.names
        )
    payload = struct(
        *(name for name in schemas.TRANSACTIONS.names if name not in HISTORY_INPUTS)
    )
    rows = with_history(
        clean.select(*HISTORY_INPUTS, when(only, payload).alias("_rest")),
        HISTORY_FEATURES,
        skew_plan,
    )
    return with_risk_flags(
        rows.where("_rest IS NOT NULL").select("*", "_rest.*")
    ).select(*schemas.FEATURES.names)


def with_features(
    clean: DataFrame,
    feature_names: Collection[str],
    skew_plan: Slices | None = None,
    *,
    flags_first: bool = False,
) -> DataFrame:
    """Add the two risk flags and the requested history features (see ``with_history``).

    If the caller needs neither the region columns nor the timestamp, ``flags_first`` keeps them out of the shuffle.
    """
    if flags_first:
        return with_history(with_risk_flags(clean), feature_names, skew_plan)
    return with_risk_flags(with_history(clean, feature_names, skew_plan))


def with_risk_flags(rows: DataFrame) -> DataFrame:
    """Add the out-of-region and late-night flags, which need no customer history."""
    return rows.withColumns(
        {"is_out_of_region": out_of_region(), "is_late_night": late_night()}
    )


def out_of_region() -> Column:
    """Return 1 if the merchant's region and the customer's home region are both non-null and differ."""
    return flag(col("merchant_region") != col("customer_home_region"))


def late_night(hours: Sequence[int] = LATE_NIGHT_HOURS) -> Column:
    """Return 1 if the transaction's hour of day is in ``hours``."""
    return flag(hour("transaction_dt").isin(*hours))


def busy_customers(
    rows: DataFrame, keys: Sequence[str] = ("customer_id",), n_rows: int | None = None
) -> Slices:
    """Sample ``rows`` to find customers with too many rows for one task and choose their time slice boundaries.

    The plan can be reused for any table with a similar distribution. If clean rows are expensive to compute,
    plan on the staged rows and pass the result as ``skew_plan``. Passing ``n_rows`` avoids a count.
    """
    with_micros = rows.withColumn(MICROS_COL, epoch_micros("transaction_dt"))
    return Slices.plan(with_micros, keys, [MICROS_COL, "transaction_id"], n_rows=n_rows)


def build_customer_timeline(
    rows: DataFrame, ages: Collection[int], skew_plan: Slices | None = None
) -> Ordered:
    """Add ``MICROS_COL`` and order each customer's rows by time, then id, for the lookback offsets in ``ages``."""
    skew_plan = skew_plan or busy_customers(rows)
    return Ordered.within(
        rows.withColumn(MICROS_COL, epoch_micros("transaction_dt")),
        skew_plan.echoed(ages),
    )


def trailing_totals(
    weight: Column, prefix: str = ""
) -> tuple[dict[str, LaggedAggregate], dict[str, Column]]:
    """Return lagged cumulative sums of ``weight`` and the derived sum per velocity window (bounds inclusive)."""
    aggregates = {f"{prefix}_until_now": LaggedAggregate(SUM, weight, 0)}
    window_sums = {}
    for name, span in VELOCITY_SPANS.items():
        aggregates[f"{prefix}_before_{name}"] = LaggedAggregate(SUM, weight, span + 1)
        window_sums[name] = zeroifnull(f"{prefix}_until_now") - zeroifnull(
            f"{prefix}_before_{name}"
        )
    return aggregates, window_sums


def with_history(
    rows: DataFrame, feature_names: Collection[str], skew_plan: Slices | None = None
) -> DataFrame:
    """Compute and add only the requested features from ``HISTORY_FEATURES`` and ``POINT_IN_TIME_FEATURES``.

    * Velocity counts the customer's other rows in the trailing window, including those with the same timestamp.
    * The gap is the number of minute boundaries crossed since the previous row.
    * The rolling average is over the non-null amounts of up to five previous rows.
    * A z-score is null unless the row has an amount and its baseline has nonzero variance.
    """
    amount = col("transaction_amt")
    aggregates, lags, features = {}, {}, {}
    if any(name in feature_names for name in VELOCITY_SPANS):
        aggregates, window_counts = trailing_totals(lit(1))
        features |= {name: count - 1 for name, count in window_counts.items()}
    if any(name in feature_names for name in POINT_IN_TIME_FEATURES):
        sums = {
            "_n": flag(amount.isNotNull()),
            "_cents": cents(amount),
            "_squares": square_cents(cents(amount)),
        }
        aggregates |= {
            name: LaggedAggregate(SUM, value, 1) for name, value in sums.items()
        }
        features |= _point_in_time_stats(amount, *map(col, sums))
    if GAP_COL in feature_names:
        lags["_previous_time"] = (MICROS_COL, 1)
        features[GAP_COL] = time_bucket(col(MICROS_COL), MINUTE) - time_bucket(
            col("_previous_time"), MINUTE
        )
    if ROLLING_AVERAGE_COL in feature_names:
        amount_lags = {
            f"_amount_{offset}": ("transaction_amt", offset)
            for offset in range(ROLLING_ROWS, 0, -1)
        }
        lags |= amount_lags
        features[ROLLING_AVERAGE_COL] = row_mean([col(name) for name in amount_lags])

    history = build_customer_timeline(
        rows, {aggregate.age for aggregate in aggregates.values()}, skew_plan
    )
    if lags or ZSCORE_COL in feature_names:
        amount_columns = (
            ["transaction_amt"] if "transaction_amt" in rows.columns else []
        )
        history = history.storing_hot_rows(
            MICROS_COL, "transaction_id", *amount_columns
        )
    if aggregates:
        history = history.elapsed(**aggregates)
    if lags:
        history = history.lags(**lags)
    if ZSCORE_COL in feature_names:
        history = history.group_totals(
            _mean=avg(amount),
            _deviation=stddev_samp(amount),
            _low=F.min(amount),
            _high=F.max(amount),
        )
        zscore = try_divide(amount - col("_mean"), "_deviation")
        features[ZSCORE_COL] = when(col("_low") < col("_high"), zscore)
    return history.rows.select(
        *rows.columns, *(features[name].alias(name) for name in feature_names)
    )


def class_separation(features: DataFrame) -> DataFrame:
    """Return feature means per class as a quick check of how well they separate fraud from non-fraud."""
    return (
        features.groupBy("is_fraud")
        .agg(
            F.count("*").alias("n"),
            *(F.round(avg(name), 3).alias(f"avg_{name}") for name in VELOCITY_SPANS),
            F.round(avg(GAP_COL), 1).alias(f"avg_{GAP_COL}"),
            F.round(avg("is_late_night"), 3).alias("pct_late_night"),
            F.round(avg("is_out_of_region"), 3).alias("pct_out_of_region"),
        )
        .orderBy("is_fraud")
    )


def _point_in_time_stats(
    amount: Column, n: Column, sum_cents: Column, sum_squares: Column
) -> dict[str, Column]:
    mean_cents = try_divide(sum_cents, n)
    zscore = try_divide(
        (cents(amount) - mean_cents) / 100, sample_stddev(n, sum_cents, sum_squares)
    )
    return dict(zip(POINT_IN_TIME_FEATURES, (zeroifnull(n), mean_cents / 100, zscore)))
