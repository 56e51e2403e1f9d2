"""Backfill one month of the mart to pick up late-arriving data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsentry import tables
from cardsentry.functions.clock import timestamp_ntz_literal
from cardsentry.operators.features import busy_customers
from cardsentry.operators.joins import join_on_keys
from cardsentry.operators.logistic import Model
from cardsentry.operators.mart import mart_from_clean, needs_only_velocity
from cardsentry.operators.quality import clean_rows
from cardsentry.plans.erasures import exclude_erased_customers
from cardsentry.plans.layers import load_mart_model
from cardsentry.sources.scratch import materialize
from cardsentry.sources.warehouse import Warehouse


def backfill_month(
    warehouse: Warehouse, staged_df: DataFrame, period: str, model: Model | None = None
) -> DataFrame:
    """Overwrite the mart partition ``period`` (``yyyy_MM``) from the full staged data and return its new rows.

    Features need the month plus a one-day lookback or, if the mart's model looks further back, the full history
    of the month's customers. Only those transaction ids are deduplicated, but against duplicates in every month.
    Erased customers and expired rows are excluded.
    """
    model = load_mart_model(warehouse, model)
    staged_df = exclude_erased_customers(warehouse, staged_df)
    month_start = datetime.strptime(period, "%Y_%m").date()
    event_time = col("transaction_dt")
    is_before_end = event_time < timestamp_ntz_literal(
        (month_start + timedelta(days=31)).replace(day=1)
    )
    if needs_only_velocity(model):
        is_in_range = (
            event_time >= timestamp_ntz_literal(month_start - timedelta(days=1))
        ) & is_before_end
        input_df = staged_df.where(is_in_range)
        clean_df = clean_rows(
            _filter_by_matching_keys("transaction_id", staged_df, input_df)
        ).where(is_in_range)
    else:
        month_df = staged_df.where(
            (event_time >= timestamp_ntz_literal(month_start)) & is_before_end
        )
        input_df = _filter_by_matching_keys("customer_id", staged_df, month_df)
        clean_df = clean_rows(
            _filter_by_matching_keys("transaction_id", staged_df, input_df)
        )
    mart_df = mart_from_clean(clean_df, model, busy_customers(input_df))
    return warehouse.replace_period(tables.MART, f"{month_start:%Y_%m}", mart_df)


def _filter_by_matching_keys(
    join_key: str, df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return the rows of ``df`` whose ``join_key`` appears in ``keys_df`` (left semi join)."""
    return join_on_keys(
        df, materialize(keys_df.select(join_key).distinct()), [join_key], "left_semi"
    )
