"""Streaming queries. Each job runs until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from cardsentry import tables
from cardsentry.operators.quality import union_with_failure_reasons
from cardsentry.plans.drills import landing_drill
from cardsentry.queries.upstream import (
    BASELINE_SCORECARD,
    create_temp_warehouse,
    build_history_warehouse,
)
from cardsentry.sources.inputs import DELIVERIES, TRANSACTIONS, Input
from cardsentry.streaming import baseline, bursts, decisions, monitor, velocity
from cardsentry.streaming.feed import Feed
from cardsentry.streaming.layers import update_layers


def stream_land_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest deliveries exactly once across a restart and return row counts per month and delivery."""
    return landing_drill(_create_feed(spark, source_dir, DELIVERIES)).delivery_summary()


def stream_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream deliveries through the quality gate and return the union of the clean and quarantine tables."""
    warehouse = create_temp_warehouse(spark)
    update_layers(
        _create_feed(spark, source_dir, DELIVERIES), warehouse
    ).awaitTermination()
    return union_with_failure_reasons(
        warehouse.read(tables.CLEAN), warehouse.read(tables.QUARANTINE)
    )


def stream_refresh_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update the historical mart with each micro-batch of deliveries and return the final table."""
    warehouse = build_history_warehouse(
        spark, source_dir, tables.CLEAN, tables.QUARANTINE, tables.MART
    )
    update_layers(
        _create_feed(spark, source_dir, DELIVERIES), warehouse, BASELINE_SCORECARD
    ).awaitTermination()
    return warehouse.read(tables.MART)


def stream_first_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each new transaction once, using the data available on arrival, and return the decision log."""
    warehouse = create_temp_warehouse(spark)
    history_df = TRANSACTIONS.read(spark, source_dir)
    feed = _create_feed(spark, source_dir, DELIVERIES)
    decisions.decide_on_arrival(
        feed, warehouse, history_df, BASELINE_SCORECARD
    ).awaitTermination()
    return warehouse.read(decisions.DECISIONS)


def stream_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream historical transactions and return velocity and recency features for each event."""
    warehouse = create_temp_warehouse(spark)
    velocity.track_velocity(
        _create_feed(spark, source_dir, TRANSACTIONS), warehouse
    ).awaitTermination()
    return warehouse.read(velocity.EVENT_VELOCITY)


def stream_customer_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream historical transactions and return each customer's final spending baseline."""
    warehouse = create_temp_warehouse(spark)
    baseline.track_baselines(
        _create_feed(spark, source_dir, TRANSACTIONS), warehouse
    ).awaitTermination()
    return baseline.current_baselines(warehouse)


def stream_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect bursts of rapid transactions in the delivery stream."""
    warehouse = create_temp_warehouse(spark)
    bursts.track_bursts(
        _create_feed(spark, source_dir, DELIVERIES), warehouse
    ).awaitTermination()
    return bursts.current_bursts(warehouse)


def stream_hourly_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate volume, invalid rows and fraud in the delivery stream by hour and home region."""
    warehouse = create_temp_warehouse(spark)
    monitor.monitor_hourly(
        _create_feed(spark, source_dir, DELIVERIES), warehouse
    ).awaitTermination()
    return warehouse.read(monitor.HOURLY_MONITOR)


def _create_feed(spark: SparkSession, source_dir: str, source: Input) -> Feed:
    return Feed.of_files(spark, source.path(source_dir), source.schema)
