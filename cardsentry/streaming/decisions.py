"""Point-in-time scoring: each new transaction is scored once, using only the data available when it arrived."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, to_date
from pyspark.sql.streaming import StreamingQuery

from cardsentry import schemas
from cardsentry.errors import IngestionConflictError, CardSentryError
from cardsentry.functions.clock import epoch_micros, timestamp_ntz_literal
from cardsentry.operators.features import (
    VELOCITY_SPANS,
    busy_customers,
    build_customer_timeline,
    trailing_totals,
    with_risk_flags,
)
from cardsentry.operators.joins import join_on_keys
from cardsentry.operators.logistic import Model
from cardsentry.operators.mart import SCORE_COL, needs_only_velocity, with_scores
from cardsentry.operators.ordered import Ordered
from cardsentry.operators.quality import clean_rows, defect_count, deduplicate
from cardsentry.plans.erasures import exclude_erased_customers
from cardsentry.sources.scratch import materialize
from cardsentry.sources.warehouse import Change, Table, Warehouse
from cardsentry.streaming.feed import Feed

EVENT_COLUMNS = ("transaction_id", "customer_id", "transaction_dt")

# Includes rejected IDs, so that a later duplicate does not cause them to be reprocessed.
DECIDED_IDS = Table(
    "decided_ids", schemas.build_schema(transaction_id=schemas.TEXT), time_column=None
)
DECISIONS = Table(
    "first_decisions",
    schemas.build_schema(
        *(schemas.DELIVERIES[name] for name in (*EVENT_COLUMNS, "delivered_at")),
        *(schemas.MART[name] for name in (*VELOCITY_SPANS, SCORE_COL, "lr_flagged")),
    ),
)
# Rows buffered until their delivery and all earlier deliveries are complete.
PENDING_ROWS = Table(
    "waiting_rows",
    schemas.DELIVERIES,
    key=("delivered_at",),
    time_column="delivered_at",
)
# Row counts per batch and delivery, with the high-water mark (last decided delivery) after that batch.
ARRIVALS = Table(
    "decision_arrivals",
    schemas.build_schema(
        delivered_at=schemas.TIME, n_rows=schemas.LONG, decided_through=schemas.TIME
    ),
    time_column=None,
)


def decide_on_arrival(
    feed: Feed,
    warehouse: Warehouse,
    history_df: DataFrame,
    model: Model,
    hold_latest: bool = False,
) -> StreamingQuery:
    """Score the first occurrence of each ID not in the staged ``history_df`` and append it to ``DECISIONS``.

    An invalid first occurrence is rejected, and decisions are never revised. A delivery is decided once all its
    available rows, and those of all earlier deliveries, have been read, so results do not depend on file or batch
    boundaries. If a delivery's files appear one at a time, set ``hold_latest`` to also wait for the next delivery
    to begin. Late rows for an already decided delivery fail the stream.
    """
    if not needs_only_velocity(model):
        raise CardSentryError(
            "a model that decides on arrival can use no history feature but velocity"
        )
    for table in (DECIDED_IDS, DECISIONS, PENDING_ROWS, ARRIVALS):
        warehouse.create(table)
    clean_history_df = clean_rows(history_df).select(*EVENT_COLUMNS)

    def build_decisions(ready_df: DataFrame) -> list[Change]:
        ids_df = materialize(ready_df.select("transaction_id").distinct())
        known_ids_df = history_df.select("transaction_id").union(
            warehouse.read(DECIDED_IDS)
        )
        duplicate_ids_df = join_on_keys(
            known_ids_df, ids_df, ["transaction_id"], "left_semi"
        ).distinct()
        deduplicated_df = deduplicate(ready_df, precedence=["delivered_at"])
        new_df = materialize(
            deduplicated_df.join(duplicate_ids_df, "transaction_id", "left_anti")
        )
        prior_events_df = clean_history_df.union(
            warehouse.read(DECISIONS).select(*EVENT_COLUMNS)
        )
        accepted_df = add_velocity_on_arrival(
            new_df.where(defect_count() == 0), prior_events_df
        )
        return [
            Change(DECIDED_IDS, new_df),
            Change(DECISIONS, with_scores(with_risk_flags(accepted_df), model)),
        ]

    def plan_batch_changes(batch: DataFrame) -> list[Change]:
        batch_counts_df = materialize(_count_rows_per_delivery(batch))
        cutoff = timestamp_ntz_literal(
            _last_complete_delivery(
                warehouse.read(ARRIVALS), batch_counts_df, feed.on_offer(), hold_latest
            )
        )
        is_ready = col("delivered_at") <= cutoff
        batch = exclude_erased_customers(warehouse, batch)
        released_df = warehouse.read(PENDING_ROWS).where(is_ready)
        ready_df = batch.where(is_ready).union(released_df)
        return [
            Change(ARRIVALS, batch_counts_df.withColumn("decided_through", cutoff)),
            Change(PENDING_ROWS, batch.where(~is_ready), removed=released_df),
            *([] if ready_df.isEmpty() else build_decisions(ready_df)),
        ]

    return feed.maintain(warehouse, "decisions", plan_batch_changes)


def _last_complete_delivery(
    arrivals_df: DataFrame,
    batch_counts_df: DataFrame,
    source_df: DataFrame,
    hold_latest: bool,
) -> datetime:
    """Return the latest delivery time up to which all rows have been read, including the current batch."""
    high_water_mark = (
        arrivals_df.agg(F.max("decided_through")).first()[0] or datetime.min
    )
    is_pending = col("delivered_at") > timestamp_ntz_literal(high_water_mark)
    if late := batch_counts_df.where(~is_pending).first():
        raise IngestionConflictError(
            f"{late.n_rows} rows came for {late.delivered_at}, but all is decided up to {high_water_mark}"
        )
    read_counts_df = (
        arrivals_df.drop("decided_through").union(batch_counts_df).where(is_pending)
    )
    signed_counts_df = _count_rows_per_delivery(source_df.where(is_pending)).union(
        read_counts_df.selectExpr("delivered_at", "-n_rows")
    )
    backlog_df = signed_counts_df.groupBy("delivered_at").agg(
        F.sum("n_rows").alias("n_unread")
    )
    first_incomplete, latest = backlog_df.selectExpr(
        "min(IF(n_unread > 0, delivered_at, NULL))", "max(delivered_at)"
    ).first()
    pending_from = first_incomplete or (latest if hold_latest else None) or datetime.max
    complete_df = read_counts_df.where(
        col("delivered_at") < timestamp_ntz_literal(pending_from)
    )
    return complete_df.agg(F.max("delivered_at")).first()[0] or high_water_mark


def _count_rows_per_delivery(df: DataFrame) -> DataFrame:
    return df.groupBy("delivered_at").agg(F.count("*").alias("n_rows"))


def add_velocity_on_arrival(
    accepted_df: DataFrame, prior_events_df: DataFrame
) -> DataFrame:
    """Add velocity features to materialized rows, counting prior events and accepted rows delivered no later.

    Deliveries are numbered and grouped into aligned blocks of size 1, 2, 4, ... as in a Fenwick tree. Any prefix
    of the deliveries decomposes into a few such blocks, so each row queries those blocks for a trailing count and
    sums the results. A backlog of d deliveries thus takes one pass over log d entries per row instead of d passes.
    """
    deliveries_df = materialize(accepted_df.select("delivered_at").distinct())
    n_deliveries = deliveries_df.count()
    numbered = Ordered.by(
        deliveries_df, [], [epoch_micros("delivered_at")], n_rows=n_deliveries
    ).numbered("nth")
    levels_df = join_on_keys(
        accepted_df, numbered.rows, ["delivered_at"], "inner"
    ).selectExpr(
        *EVENT_COLUMNS,
        "nth",
        f"explode(sequence(0, {max(n_deliveries.bit_length() - 1, 0)})) AS level",
    )
    updates_df = levels_df.where("getbit(nth - 1, level) = 0").selectExpr(
        *EVENT_COLUMNS, "level", "shiftright(nth - 1, level) AS block", "1 AS weight"
    )
    queries_df = levels_df.where("getbit(nth, level) = 1").selectExpr(
        *EVENT_COLUMNS, "level", "shiftright(nth, level) - 1", "0"
    )
    # Prior events form an extra block at level -1, which every row queries.
    entries_df = materialize(
        updates_df.union(queries_df)
        .union(
            _filter_lookback_events(prior_events_df, accepted_df).selectExpr(
                *EVENT_COLUMNS, "-1", "0", "1"
            )
        )
        .union(accepted_df.selectExpr(*EVENT_COLUMNS, "-1", "0", "0"))
    )

    totals, window_counts = trailing_totals(col("weight"))
    hot_keys = busy_customers(entries_df, keys=("customer_id", "level", "block"))
    timeline = build_customer_timeline(
        entries_df, {total.age for total in totals.values()}, hot_keys
    )
    velocity_df = (
        timeline.elapsed(**totals)
        .rows.where("weight = 0")
        .groupBy("transaction_id")
        .agg(*((F.sum(count) - 1).alias(name) for name, count in window_counts.items()))
    )
    return accepted_df.join(velocity_df, "transaction_id")


def _filter_lookback_events(events_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return events for the same customer as an accepted row, on the same day or the day before."""
    day = to_date("transaction_dt")
    lookback_keys_df = materialize(
        accepted_df.select(
            "customer_id", explode(array(day, day - 1)).alias("day")
        ).distinct()
    )
    return join_on_keys(
        events_df.withColumn("day", day),
        lookback_keys_df,
        ["customer_id", "day"],
        "left_semi",
    )
