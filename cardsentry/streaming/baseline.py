"""Per-customer spending baselines for scoring the next transaction.

Each baseline stores exact sums and its most recent events, so batches are merged without rereading history.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    isnotnull,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from cardsentry.functions.numbers import (
    WIDE_INTEGER,
    cents,
    sample_stddev,
    square_cents,
)
from cardsentry.operators.features import ROLLING_ROWS
from cardsentry.operators.quality import defect_count
from cardsentry.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from cardsentry.sources.scratch import materialize
from cardsentry.sources.warehouse import Change, Table, Warehouse
from cardsentry.streaming.feed import Feed, filter_new_events

# The field order defines the sort order of a customer's events.
PAYMENT = build_schema(transaction_dt=TIME, transaction_id=TEXT, transaction_amt=DOUBLE)

BASELINE_EVENTS = Table("baseline_events", build_schema(*PAYMENT, customer_id=TEXT))
CUSTOMER_BASELINES = Table(
    "customer_baselines",
    build_schema(
        customer_id=TEXT,
        n_txns=LONG,
        mean_amt=DOUBLE,
        stddev_amt=DOUBLE,
        last_dt=TIME,
        avg_last_5=DOUBLE,
        sum_cents=LONG,
        sum_squares=WIDE_INTEGER,
        latest=ArrayType(PAYMENT),
    ),
    key=("customer_id",),
    time_column=None,
)


def track_baselines(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Start a query that upserts ``CUSTOMER_BASELINES`` from valid, deduplicated events with a non-null amount."""
    warehouse.create(BASELINE_EVENTS)
    warehouse.create(CUSTOMER_BASELINES)
    is_valid_payment = (defect_count() == 0) & isnotnull("transaction_amt")
    event_feed = feed.transform(
        lambda df: df.where(is_valid_payment).select(*BASELINE_EVENTS.schema.names)
    )
    return event_feed.maintain(
        warehouse, "baselines", partial(_merge_baselines, warehouse)
    )


def current_baselines(warehouse: Warehouse) -> DataFrame:
    """Return the stored baselines without the internal state columns used for merging."""
    return warehouse.read(CUSTOMER_BASELINES).drop("sum_cents", "sum_squares", "latest")


def _merge_baselines(warehouse: Warehouse, batch: DataFrame) -> list[Change]:
    events_df = filter_new_events(warehouse, BASELINE_EVENTS, batch)
    amount = cents(col("transaction_amt"))
    sums_df = materialize(
        events_df.groupBy("customer_id").agg(
            count("*").alias("n_txns"),
            F.sum(amount).alias("sum_cents"),
            F.sum(square_cents(amount)).alias("sum_squares"),
        )
    )
    # Spark also applies this limit map-side, so a hot customer's events are never all shuffled to one task.
    recency_window = Window.partitionBy("customer_id").orderBy(
        *map(desc, PAYMENT.names)
    )
    latest_df = (
        events_df.withColumn("age", row_number().over(recency_window))
        .where(col("age") <= ROLLING_ROWS)
        .groupBy("customer_id")
        .agg(collect_list(struct(*PAYMENT.names)).alias("latest"))
    )
    existing_df = warehouse.read(
        CUSTOMER_BASELINES, matching=sums_df.select("customer_id")
    )
    merged_df = (
        existing_df.unionByName(
            sums_df.join(latest_df, "customer_id"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_txns", "sum_cents", "sum_squares")
            ),
            F.slice(
                sort_array(flatten(collect_list("latest")), asc=False), 1, ROLLING_ROWS
            ).alias("latest"),
        )
    )
    stats = {
        "mean_amt": expr("sum_cents / n_txns / 100"),
        "stddev_amt": sample_stddev(
            col("n_txns"), col("sum_cents"), col("sum_squares")
        ),
        "last_dt": expr("latest[0].transaction_dt"),
        "avg_last_5": expr(
            "aggregate(latest.transaction_amt, 0D, (total, amount) -> total + amount) / size(latest)"
        ),
    }
    return [
        Change(BASELINE_EVENTS, events_df),
        Change(CUSTOMER_BASELINES, merged_df.withColumns(stats), existing_df),
    ]
