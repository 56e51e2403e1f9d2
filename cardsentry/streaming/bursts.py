"""Incremental detection of transaction bursts, with support for out-of-order events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators import runs
from cardsentry.operators.changes import differences, new_rows, old_rows
from cardsentry.operators.patterns import BURST_GAP
from cardsentry.schemas import LONG, TEXT, TIME, build_schema
from cardsentry.sources.warehouse import Change, Table, Warehouse
from cardsentry.streaming.feed import Feed, filter_new_events

BURST_EVENTS = Table(
    "burst_events",
    build_schema(transaction_id=TEXT, customer_id=TEXT, transaction_dt=TIME),
)
# Single-event runs are stored too, since a late event can turn one into a burst.
CUSTOMER_RUNS = Table(
    "customer_runs",
    build_schema(customer_id=TEXT, start_dt=TIME, end_dt=TIME, n_txns=LONG),
    key=("customer_id", "start_dt"),
    time_column="start_dt",
)


def track_bursts(
    feed: Feed, warehouse: Warehouse, max_gap: int = BURST_GAP
) -> StreamingQuery:
    """Start a query that updates ``CUSTOMER_RUNS`` from deduplicated events, replacing runs that grow or merge."""
    warehouse.create(BURST_EVENTS)
    warehouse.create(CUSTOMER_RUNS)
    event_feed = feed.transform(lambda df: df.select(*BURST_EVENTS.schema.names))
    return event_feed.maintain(
        warehouse, "bursts", partial(_merge_runs, warehouse, max_gap)
    )


def current_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the stored runs with two or more events, including those that may still grow."""
    return warehouse.read(CUSTOMER_RUNS).where("n_txns > 1")


def _merge_runs(warehouse: Warehouse, max_gap: int, batch: DataFrame) -> list[Change]:
    """Merge new events into their customers' stored runs, using each run's aggregates instead of its events."""
    events_df = filter_new_events(warehouse, BURST_EVENTS, batch)
    buckets_df = events_df.groupBy("customer_id", runs.cell(max_gap)).agg(
        *runs.time_bounds(), count("*").alias("n_txns")
    )
    existing_df = warehouse.read(
        CUSTOMER_RUNS, matching=events_df.select("customer_id").distinct()
    )
    merged_df = runs.merge_spans(
        existing_df.unionByName(buckets_df.drop("cell")),
        max_gap,
        F.sum("n_txns").alias("n_txns"),
    )
    changes = differences(existing_df, merged_df, CUSTOMER_RUNS.key)
    return [
        Change(BURST_EVENTS, events_df),
        Change(CUSTOMER_RUNS, new_rows(changes), old_rows(changes)),
    ]
