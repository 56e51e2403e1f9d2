"""Per-event velocity and recency features, recomputed when late events arrive."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators.changes import affected_differences, new_rows, old_rows
from cardsentry.operators.features import GAP_COL, VELOCITY_SPANS, with_history
from cardsentry.operators.quality import defect_count
from cardsentry.plans.erasures import exclude_erased_customers
from cardsentry.schemas import DATE, LONG, TEXT, TRANSACTIONS, build_schema
from cardsentry.sources.scratch import materialize
from cardsentry.sources.warehouse import Change, Table, Warehouse, distinct_periods
from cardsentry.streaming.feed import Feed

EVENT_COLUMNS = ("transaction_id", "customer_id", "transaction_dt")
FEATURE_COLUMNS = (*VELOCITY_SPANS, GAP_COL)
CUSTOMER_DAY_KEY = ["customer_id", "day"]

EVENT_VELOCITY = Table(
    "event_velocity",
    build_schema(
        *(TRANSACTIONS[name] for name in EVENT_COLUMNS),
        **dict.fromkeys(FEATURE_COLUMNS, LONG),
    ),
    key=EVENT_COLUMNS,
)
# Index of each customer's active days. A micro-batch looks up its recompute scope here and reads only those months.
ACTIVE_DAYS = Table(
    "active_days", build_schema(customer_id=TEXT, day=DATE), time_column=None
)


def track_velocity(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Stream updates into ``EVENT_VELOCITY``, skipping invalid rows and deduplicating events."""
    warehouse.create(EVENT_VELOCITY)
    event_feed = feed.transform(
        lambda df: df.where(defect_count() == 0).select(*EVENT_COLUMNS)
    )
    return event_feed.maintain(
        warehouse, "velocity", partial(_recompute_velocity, warehouse)
    )


def _recompute_velocity(warehouse: Warehouse, batch: DataFrame) -> list[Change]:
    events_df = materialize(exclude_erased_customers(warehouse, batch).distinct())
    derived_columns = {"day": to_date("transaction_dt")}
    new_days_df = (
        events_df.withColumns(derived_columns).select(CUSTOMER_DAY_KEY).distinct()
    )
    if not warehouse.folders(EVENT_VELOCITY):
        return [
            Change(EVENT_VELOCITY, with_history(events_df, FEATURE_COLUMNS)),
            Change(ACTIVE_DAYS, new_days_df),
        ]

    new_days_df = materialize(new_days_df)
    known_days_df = warehouse.read(
        ACTIVE_DAYS, matching=new_days_df.select("customer_id").distinct()
    )
    scope_df = materialize(_find_recompute_scope(known_days_df, new_days_df))
    existing_df = materialize(
        warehouse.read(
            EVENT_VELOCITY, scope_df, distinct_periods(scope_df, "day"), derived_columns
        ).drop("day", "is_known")
    )
    recomputed_df = with_history(
        materialize(existing_df.select(*EVENT_COLUMNS).union(events_df).distinct()),
        FEATURE_COLUMNS,
    )
    changes_df = affected_differences(existing_df, recomputed_df, EVENT_COLUMNS)
    return [
        Change(EVENT_VELOCITY, new_rows(changes_df), old_rows(changes_df)),
        Change(ACTIVE_DAYS, scope_df.where("NOT is_known")),
    ]


def _find_recompute_scope(
    known_days_df: DataFrame, new_days_df: DataFrame
) -> DataFrame:
    """Return the customer-days to recompute, plus the lookback days they depend on.

    A new event affects its own day and the customer's next active day, regardless of the gap between them.
    Recomputing its own day also requires the previous active day.
    """
    active_days_df = (
        known_days_df.withColumn("is_new", lit(False))
        .union(new_days_df.select(*CUSTOMER_DAY_KEY, lit(True)))
        .groupBy(CUSTOMER_DAY_KEY)
        .agg(
            bool_or("is_new").alias("is_new"), bool_or(~col("is_new")).alias("is_known")
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    flagged_df = active_days_df.select(
        *CUSTOMER_DAY_KEY,
        "is_known",
        bool_or("is_new").over(customer_window.rowsBetween(-1, 0)).alias("is_affected"),
        bool_or("is_new").over(customer_window.rowsBetween(-1, 1)).alias("is_needed"),
    )
    return flagged_df.where("is_needed").drop("is_needed")
