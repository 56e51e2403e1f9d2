"""Upstream layers shared by the queries, built directly from the source files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsentry import tables
from cardsentry.operators import quality
from cardsentry.operators.features import (
    HISTORY_FEATURES,
    busy_customers,
    build_feature_table,
    with_features,
)
from cardsentry.operators.logistic import Scorecard
from cardsentry.operators.mart import (
    required_features,
    mart_from_clean,
    mart_from_features,
    filter_scored,
)
from cardsentry.operators.slices import Slices
from cardsentry.plans.layers import write_clean_and_quarantine, store_mart
from cardsentry.plans.training import Examples, store_model_columns
from cardsentry.session import run_concurrently
from cardsentry.sources import inputs
from cardsentry.sources.scratch import materialize, scratch_path
from cardsentry.sources.warehouse import Table, Warehouse

# Predefined model used to score the mart that reports and dashboards read.
BASELINE_SCORECARD = Scorecard(
    intercept=-4.01,
    weights={
        "txns_last_1hr": 2.5,
        "txns_last_24hr": -0.25,
        "is_out_of_region": 2.0,
        "is_late_night": 0.8,
        "transaction_amt": 0.003,
    },
)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch location."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the historical transactions that pass the quality gate."""
    return quality.clean_rows(inputs.TRANSACTIONS.read(spark, source_dir))


def get_clean_with_hot_slices(staged_df: DataFrame) -> tuple[DataFrame, Slices]:
    """Return the clean staged rows and the slices for hot-key customers."""
    actions = [
        partial(quality.clean_rows, staged_df),
        partial(busy_customers, staged_df),
    ]
    return tuple(run_concurrently(staged_df.sparkSession, actions))


def get_gated_with_hot_slices(staged_df: DataFrame) -> tuple[DataFrame, Slices]:
    """Return the staged rows with their failure reasons, and the slices for hot-key customers."""
    actions = [partial(quality.gate, staged_df), partial(busy_customers, staged_df)]
    return tuple(run_concurrently(staged_df.sparkSession, actions))


def quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the historical transactions that fail the quality gate."""
    return quality.quarantined(
        quality.gate(inputs.TRANSACTIONS.read(spark, source_dir))
    )


def features(
    spark: SparkSession,
    source_dir: str,
    feature_names: Sequence[str] = HISTORY_FEATURES,
    *,
    flags_first: bool = False
) -> DataFrame:
    """Return the clean historical transactions with risk flags and the requested history features."""
    clean_df, hot_slices = get_clean_with_hot_slices(
        inputs.TRANSACTIONS.read(spark, source_dir)
    )
    return with_features(clean_df, feature_names, hot_slices, flags_first=flags_first)


def examples(spark: SparkSession, source_dir: str) -> Examples:
    """Return the historical feature rows that are usable as model input."""
    return Examples.of(
        store_model_columns(features(spark, source_dir, flags_first=True))
    )


def mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the mart from the historical transactions, scored with the baseline scorecard."""
    clean_df, hot_slices = get_clean_with_hot_slices(
        inputs.TRANSACTIONS.read(spark, source_dir)
    )
    return mart_from_clean(clean_df, BASELINE_SCORECARD, hot_slices)


def scored_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows of ``mart`` that have a score."""
    return filter_scored(mart(spark, source_dir))


def build_history_warehouse(
    spark: SparkSession, source_dir: str, *layers: Table
) -> Warehouse:
    """Build a new warehouse with the given ``layers`` of historical data. The mart uses the baseline scorecard."""
    staged_df = inputs.TRANSACTIONS.read(spark, source_dir)
    gated_df, hot_slices = get_gated_with_hot_slices(staged_df)
    warehouse = create_temp_warehouse(spark)
    table_builders = {
        tables.STAGED_TRANSACTIONS: lambda: staged_df,
        tables.STAGED_CUSTOMERS: lambda: inputs.CUSTOMERS.read(spark, source_dir),
        tables.QUARANTINE: lambda: quality.quarantined(gated_df),
    }

    def write_table(table: Table) -> None:
        warehouse.replace(table, table_builders[table]())

    def write_dependent_layers() -> None:
        df = quality.get_clean_rows(gated_df)
        if tables.CLEAN in layers:
            df = warehouse.replace(tables.CLEAN, df)
        if tables.FEATURES in layers:
            df = warehouse.replace(tables.FEATURES, build_feature_table(df, hot_slices))
        elif tables.MART in layers:
            df = with_features(df, required_features(BASELINE_SCORECARD), hot_slices)
        if tables.MART in layers:
            store_mart(
                warehouse,
                mart_from_features(df, BASELINE_SCORECARD),
                BASELINE_SCORECARD,
            )

    independent_writes = [
        partial(write_table, table) for table in layers if table in table_builders
    ]
    run_concurrently(spark, [write_dependent_layers, *independent_writes])
    return warehouse


def published_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``mart`` to a table and read it back, matching how reports read it in production."""
    return store_mart(
        create_temp_warehouse(spark), mart(spark, source_dir), BASELINE_SCORECARD
    )


def build_fitted_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """Build a new warehouse with clean and quarantine tables and a mart scored by a model fitted on all history."""
    warehouse = create_temp_warehouse(spark)
    write_clean_and_quarantine(warehouse, inputs.TRANSACTIONS.read(spark, source_dir))
    features_df = materialize(build_feature_table(warehouse.read(tables.CLEAN)))
    model = Examples.of(features_df).fit_logistic()
    store_mart(warehouse, mart_from_features(features_df, model), model)
    return warehouse
