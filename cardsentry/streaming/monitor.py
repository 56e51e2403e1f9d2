"""Streaming metrics for transaction volume, data quality and fraud by hour and home region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from cardsentry.functions.clock import hour_start
from cardsentry.functions.numbers import sum_dollars
from cardsentry.operators.features import out_of_region
from cardsentry.operators.quality import NEGATIVE_AMOUNT, NULL_CATEGORY, VALUE_RULES
from cardsentry.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from cardsentry.sources.scratch import materialize
from cardsentry.sources.warehouse import Change, Table, Warehouse
from cardsentry.streaming.feed import Feed

HOURLY_MONITOR = Table(
    "hourly_monitor",
    build_schema(
        hour_start=TIME,
        customer_home_region=TEXT,
        n_rows=LONG,
        n_null_category=LONG,
        n_negative=LONG,
        n_fraud=LONG,
        n_out_of_region=LONG,
        positive_amt=DOUBLE,
    ),
    key=("hour_start", "customer_home_region"),
    time_column="hour_start",
)


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by hour and home region, including invalid, duplicate and late rows."""
    amount = col("transaction_amt")
    return rows.groupBy(
        hour_start("transaction_dt").alias("hour_start"), "customer_home_region"
    ).agg(
        count("*").alias("n_rows"),
        count_if(VALUE_RULES[NULL_CATEGORY]()).alias("n_null_category"),
        count_if(VALUE_RULES[NEGATIVE_AMOUNT]()).alias("n_negative"),
        F.sum("is_fraud").alias("n_fraud"),
        F.sum(out_of_region()).alias("n_out_of_region"),
        sum_dollars(when(amount > 0, amount)).alias("positive_amt"),
    )


def monitor_hourly(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Stream upserts into ``HOURLY_MONITOR``. State is one row per hour and region, so no watermark is needed."""

    def upsert(batch_df: DataFrame) -> list[Change]:
        updates_df = materialize(batch_df)
        return [Change(HOURLY_MONITOR, added=updates_df, removed=updates_df)]

    warehouse.create(HOURLY_MONITOR)
    return feed.transform(hourly_totals).maintain(
        warehouse, "monitor", upsert, output_mode="update"
    )
