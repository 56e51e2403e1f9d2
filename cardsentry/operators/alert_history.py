"""Compute when each alert was raised and withdrawn without rebuilding the mart for every delivery.

The mart has an initial *state* for the historical data and one after each delivery, identified by the delivery
timestamp. A record *version* is a transaction's clean row over a contiguous range of states, its validity interval.
A single pass bounds each version's velocity features across all states, pruning most versions as alert candidates.
The remaining candidates are scored exactly, but only in states that change the customer's data for the same or
previous day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    struct,
    to_date,
)

from cardsentry import schemas
from cardsentry.errors import CardSentryError
from cardsentry.functions.clock import epoch_micros, from_epoch_micros
from cardsentry.functions.numbers import flag
from cardsentry.operators import features, quality
from cardsentry.operators.joins import join_on_keys
from cardsentry.operators.logistic import Scorecard
from cardsentry.operators.mart import SCORE_COL, needs_only_velocity, with_scores
from cardsentry.sources.scratch import materialize

# Sentinels for the initial state and an open-ended interval. All delivery timestamps (microseconds) fall between them.
FIRST, NEVER = -(2**62), 2**62
CUSTOMER_DAY = ["customer_id", "day"]


def build_alert_intervals(
    history_df: DataFrame, deliveries_df: DataFrame, model: Scorecard
) -> DataFrame:
    """Return one row per interval of consecutive states in which a transaction is flagged, numbered by ``spell``.

    ``raised_at`` is null for alerts raised in the initial state; ``withdrawn_at`` and ``cause`` are null for active
    alerts. ``cause`` is 'removed' if the transaction no longer has a clean row, and 'rescored' otherwise.
    """
    if not needs_only_velocity(model):
        raise CardSentryError(
            "the history of alerts needs a model that uses no history feature but velocity"
        )
    versions_df = materialize(_build_record_versions(history_df, deliveries_df))
    candidates_df = materialize(
        _filter_alert_candidates(versions_df, model).select(
            "transaction_id", *CUSTOMER_DAY
        )
    )
    scored_df = _score_snapshots(
        versions_df, materialize(candidates_df.select(CUSTOMER_DAY).distinct()), model
    )

    # A transaction's non-candidate versions are never flagged, so only their validity boundaries are needed.
    boundary_events = "array(struct(born AS state, true AS is_there), struct(died AS state, false AS is_there))"
    presence_df = versions_df.selectExpr(
        "transaction_id", f"inline({boundary_events})"
    ).where(col("state") < NEVER)
    presence_df = presence_df.union(
        scored_df.selectExpr("transaction_id", "state", "true")
    )
    alerts_df = scored_df.where("lr_flagged = 1").select(
        "transaction_id", "state", "customer_id", SCORE_COL
    )
    states_df = (
        join_on_keys(
            presence_df,
            materialize(alerts_df.select("transaction_id").distinct()),
            ["transaction_id"],
            "left_semi",
        )
        .unionByName(alerts_df, allowMissingColumns=True)
        .groupBy("transaction_id", "state")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("is_there", "customer_id", SCORE_COL)
            )
        )
    )
    return _pair_alert_transitions(states_df)


def _build_record_versions(
    history_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Return all clean record versions, each valid from state ``born`` until superseded in state ``died``."""
    records_df = history_df.withColumn("born", lit(FIRST)).union(
        deliveries_df.select(*schemas.TRANSACTIONS.names, epoch_micros("delivered_at"))
    )
    # Only the top-ranked record per transaction and delivery can become current, so the rest are dropped map-side.
    delivery_window = Window.partitionBy("transaction_id", "born").orderBy(
        *quality.dedup_order()
    )
    dedup_window = Window.partitionBy("transaction_id").orderBy(
        *quality.dedup_order(), "born"
    )
    superseded_at = F.min("born").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    unique_df, duplicates_df, _ = quality.split_duplicates(records_df)
    top_ranked_df = (
        duplicates_df.withColumn("_rank", row_number().over(delivery_window))
        .where("_rank = 1")
        .drop("_rank")
    )
    return (
        unique_df.withColumn("died", lit(NEVER))
        .union(top_ranked_df.withColumn("died", coalesce(superseded_at, lit(NEVER))))
        .where((col("born") < col("died")) & (quality.defect_count() == 0))
        .withColumn("day", to_date("transaction_dt"))
    )


def _filter_alert_candidates(versions_df: DataFrame, model: Scorecard) -> DataFrame:
    """Return the versions that are flagged when each velocity feature is set to its score-maximizing bound."""
    # Compute the flags before the window so its sort does not carry the region or validity interval columns.
    always_valid_flag = flag((col("born") == FIRST) & (col("died") == NEVER))
    flags_df = features.with_risk_flags(versions_df).withColumn(
        "is_lasting", always_valid_flag
    )
    is_always_valid = col("is_lasting")
    upper_totals, upper_bounds = features.trailing_totals(lit(1), "_ever")
    lower_totals, lower_bounds = features.trailing_totals(is_always_valid, "_always")
    totals = upper_totals | lower_totals
    bounds = {
        name: (
            upper_bounds[name] - 1
            if model.weights.get(name, 0) > 0
            else lower_bounds[name] - is_always_valid
        )
        for name in features.VELOCITY_SPANS
    }
    counts_df = (
        features.build_customer_timeline(
            flags_df, {total.age for total in totals.values()}
        )
        .elapsed(**totals)
        .rows
    )
    return with_scores(counts_df.withColumns(bounds), model).where("lr_flagged = 1")


def _score_snapshots(
    versions_df: DataFrame, customer_days_df: DataFrame, model: Scorecard
) -> DataFrame:
    """Score the rows for the given customer-days in each ``state`` that changes that day or the previous day."""
    changes_df = (
        versions_df.select(*CUSTOMER_DAY, explode(array("born", "died")).alias("state"))
        .where(col("state") < NEVER)
        .withColumn("day", explode(array("day", col("day") + 1)))
    )
    scope_df = materialize(
        join_on_keys(changes_df, customer_days_df, CUSTOMER_DAY, "left_semi")
        .withColumn("days_back", explode(lit([0, 1])))
        .groupBy("customer_id", expr("day - days_back AS day"), "state")
        .agg((F.min("days_back") == 0).alias("is_wanted"))
    )
    active_df = join_on_keys(
        versions_df,
        scope_df,
        CUSTOMER_DAY,
        "inner",
        condition=expr("born <= state AND state < died"),
    )
    snapshots_df = materialize(active_df)
    busy_customers_by_state = features.busy_customers(
        snapshots_df, keys=("customer_id", "state")
    )
    scored_df = with_scores(
        features.with_features(
            snapshots_df, features.VELOCITY_SPANS, busy_customers_by_state
        ),
        model,
    )
    return materialize(
        scored_df.where("is_wanted").select(
            "transaction_id", "state", "customer_id", SCORE_COL, "lr_flagged"
        )
    )


def _pair_alert_transitions(states_df: DataFrame) -> DataFrame:
    """Pair each state that raises an alert with the next state that withdraws it. Only flagged states have a score."""
    state_window = Window.partitionBy("transaction_id").orderBy("state")
    is_flagged = isnotnull(SCORE_COL)
    transitions_df = states_df.withColumn(
        "turns", is_flagged != lag(is_flagged, 1, False).over(state_window)
    ).where("turns")
    next_transition = lead(struct("state", "is_there")).over(state_window)
    raised_df = transitions_df.withColumns(
        {"next": next_transition, "spell": F.sum(flag(is_flagged)).over(state_window)}
    ).where(is_flagged)
    return raised_df.select(
        "transaction_id",
        col("spell").cast("int"),
        "customer_id",
        _delivery_time(col("state")).alias("raised_at"),
        col(SCORE_COL).alias("raised_score"),
        _delivery_time(col("next.state")).alias("withdrawn_at"),
        expr(
            "CASE next.is_there WHEN true THEN 'rescored' WHEN false THEN 'removed' END AS cause"
        ),
    )


def _delivery_time(state: Column) -> Column:
    return from_epoch_micros(nullif(state, lit(FIRST)))
