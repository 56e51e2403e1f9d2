"""Raw ingestion, staging and full refresh queries."""

from pyspark.sql import DataFrame, SparkSession

from cardsentry import tables
from cardsentry.errors import MissingDataError
from cardsentry.plans import drills, layers
from cardsentry.plans.refresh import FullRefresh, Site, count_layer_rows
from cardsentry.queries import upstream
from cardsentry.sources import inputs, raw_zone
from cardsentry.sources.raw_zone import RawZone
from cardsentry.sources.scratch import scratch_path


def land_raw_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest customers and month-partitioned transactions into a write-once raw zone; return one row per folder."""
    return _build_raw_zone(spark, source_dir).summary()


def raw_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every file in the raw zone with its size, for auditing."""
    return _build_raw_zone(spark, source_dir).manifest()


def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both inputs into the staging tables, including invalid rows, and return row counts and the fraud rate."""
    transactions_df, customers_df = (
        table.read(spark, source_dir)
        for table in (inputs.TRANSACTIONS, inputs.CUSTOMERS)
    )
    return layers.stage(
        upstream.create_temp_warehouse(spark), transactions_df, customers_df
    )


def stage_one_month(
    spark: SparkSession, source_dir: str, period: str | None = None
) -> DataFrame:
    """Stage one monthly raw partition (``yyyy_MM``, the latest by default) without scanning the others."""
    lakehouse = Site(spark, scratch_path(spark, "site"))
    lakehouse.raw.land_transactions(inputs.TRANSACTIONS.read(spark, source_dir))
    period = period or max(lakehouse.raw.periods(raw_zone.TRANSACTIONS), default=None)
    if period is None:
        raise MissingDataError("no month of transactions was landed")
    return lakehouse.warehouse.replace(
        tables.STAGED_TRANSACTIONS, lakehouse.raw.read(raw_zone.TRANSACTIONS, period)
    )


def refresh_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every layer, from the raw zone to the mart export, and return row and fraud counts per layer."""
    lakehouse = Site(spark, scratch_path(spark, "site"))
    refresh = FullRefresh(lakehouse, source_dir)
    refresh.run()
    return count_layer_rows(
        lakehouse.layers() | {"fraud_mart_csv": lakehouse.exported_mart()},
        "is_fraud",
        "n_fraud",
        refresh.sizes,
    )


def restart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show that an interrupted refresh can be restarted without data loss or duplicates."""
    return drills.restart_drill(spark, source_dir, upstream.BASELINE_SCORECARD)


def _build_raw_zone(spark: SparkSession, source_dir: str) -> RawZone:
    lakehouse = Site(spark, scratch_path(spark, "site"))
    FullRefresh(lakehouse, source_dir).land()
    return lakehouse.raw
