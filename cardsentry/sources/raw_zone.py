"""The append-only raw zone: a permanent record of all ingested data, including invalid and duplicate rows."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    month,
    spark_partition_id,
    substring_index,
    to_date,
    year,
    zeroifnull,
)

from cardsentry import schemas
from cardsentry.errors import IngestionConflictError, MissingDataError
from cardsentry.functions.numbers import fingerprint
from cardsentry.session import MAX_CONCURRENT_WRITERS, MAX_CONCURRENT_WRITERS_SETTING
from cardsentry.sources.receipts import (
    RECEIPTS,
    filter_unapplied_deliveries,
    build_receipts,
)
from cardsentry.sources.small import create_local_df
from cardsentry.sources.warehouse import Change, Periods, Table, Warehouse

log = logging.getLogger(__name__)

TRANSACTIONS = Table("transactions", schemas.TRANSACTIONS)
CUSTOMERS = Table(
    "customers", schemas.CUSTOMERS, key=("customer_id",), time_column=None
)
# Deliveries share the transactions' monthly partitions. Bulk-loaded rows read back with a null delivered_at.
DELIVERIES = Table("transactions", schemas.DELIVERIES)

MANIFEST = schemas.build_schema(
    dataset=schemas.TEXT, period=schemas.TEXT, key=schemas.TEXT, size_bytes=schemas.LONG
)
TRANSACTIONS_WITH_LINEAGE = schemas.build_schema(
    *schemas.TRANSACTIONS, raw_file=schemas.TEXT, raw_row=schemas.LONG
)


class RawZone:
    """Append-only Parquet storage under ``<root>/raw/<dataset>``, partitioned by month.

    A load becomes visible once its commit marker is written. Files left by an interrupted load are never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = Warehouse(spark, f"{root}/raw")

    def land_transactions(self, df: DataFrame) -> None:
        """Ingest the months of ``df`` that have not been ingested yet, without modifying any rows.

        The remaining months must match the stored data. Conflicting rows can be neither written nor
        silently dropped, so they fail the load; late-arriving rows belong in a delivery.
        """
        if self.periods(TRANSACTIONS):
            incoming_checksums = _period_checksums(TRANSACTIONS, df)
            stored_checksums = _period_checksums(
                TRANSACTIONS, self.history(incoming_checksums)
            )
            conflicts = sorted(
                period
                for period in stored_checksums
                if stored_checksums[period] != incoming_checksums[period]
            )
            if conflicts:
                raise IngestionConflictError(
                    f"transactions of {', '.join(conflicts)} were landed with other rows"
                )
            if stored_checksums == incoming_checksums:
                log.info("all transactions are landed already")
                return
            df = df.where(~TRANSACTIONS.period().isin(list(stored_checksums)))
        self.store.commit([Change(TRANSACTIONS, _repartition_by_month_if_needed(df))])

    def land_customers(self, df: DataFrame) -> None:
        """Ingest a full customer snapshot unless it matches the current one. Earlier snapshot files are retained."""
        current_df = self.read(CUSTOMERS) if self.periods(CUSTOMERS) else None
        if current_df is not None and _period_checksums(
            CUSTOMERS, current_df
        ) == _period_checksums(CUSTOMERS, df):
            log.info("these customers are landed already")
            return
        self.store.commit([Change(CUSTOMERS, df, removed=current_df)])

    def land_deliveries(self, deliveries_df: DataFrame) -> None:
        """Append deliveries that have not been ingested yet to their monthly partitions as new files.

        The load fails if a delivery was previously ingested with different rows.
        """
        pending_df = filter_unapplied_deliveries(self.store, deliveries_df)
        self.store.commit([Change(DELIVERIES, pending_df), build_receipts(pending_df)])

    def history(self, periods: Periods = None) -> DataFrame:
        """Return bulk-loaded transactions for ``periods`` (all by default), excluding later deliveries."""
        return (
            self.store.read(DELIVERIES, periods=periods)
            .where("delivered_at IS NULL")
            .drop("delivered_at")
        )

    def receipts(self) -> DataFrame:
        """Return the receipts of all ingested deliveries."""
        self.store.create(RECEIPTS)
        return self.store.read(RECEIPTS)

    def periods(self, dataset: Table) -> list[str]:
        """Return a dataset's ingested periods in ascending order."""
        return sorted(
            {
                folder.split("/")[0].removeprefix("period=")
                for folder in self.store.folders(dataset)
            }
        )

    def read(self, dataset: Table, period: str | None = None) -> DataFrame:
        """Read a dataset's ingested rows. If ``period`` is given, other partitions are pruned before file listing."""
        if period is None:
            return self.store.read(dataset)
        if not self.store.folders(dataset, [period]):
            raise MissingDataError(f"no {dataset.name} were landed for {period}")
        return self.store.read(dataset, periods=[period])

    def located(self) -> DataFrame:
        """Return ingested transactions with lineage columns: ``raw_file`` (manifest key) and ``raw_row`` (row index)."""
        dataset_folder = self.store.root / TRANSACTIONS.name
        subfolders = self.store.folders(TRANSACTIONS)
        if not subfolders:
            return create_local_df(self.store.spark, [], TRANSACTIONS_WITH_LINEAGE)
        reader = self.store.spark.read.schema(TRANSACTIONS.schema)
        df = reader.parquet(
            *((dataset_folder / subfolder).path for subfolder in subfolders)
        )
        return df.select(
            "*",
            _relative_path(TRANSACTIONS, "_metadata.file_path"),
            "_metadata.row_index",
        ).toDF(*TRANSACTIONS_WITH_LINEAGE.names)

    def manifest(self) -> DataFrame:
        """List every ingested file with its size, without reading file contents."""
        return self._files(TRANSACTIONS).unionByName(self._files(CUSTOMERS))

    def summary(self) -> DataFrame:
        """Return the stored row count, file count and total file size per dataset and period."""
        transactions_df, customers_df = (
            self.read(dataset).select(
                lit(dataset.name).alias("dataset"), dataset.period()
            )
            for dataset in (TRANSACTIONS, CUSTOMERS)
        )
        row_counts_df = (
            transactions_df.union(customers_df)
            .groupBy("dataset", "period")
            .agg(count("*").alias("n_rows"))
        )
        file_stats_df = (
            self.manifest()
            .groupBy("dataset", "period")
            .agg(count("*").alias("n_files"), F.sum("size_bytes").alias("size_bytes"))
        )
        return row_counts_df.join(file_stats_df, ["dataset", "period"])

    def delivery_summary(self) -> DataFrame:
        """Count ingested rows and distinct transaction IDs per month and delivery."""
        return (
            self.read(DELIVERIES)
            .where("delivered_at IS NOT NULL")
            .groupBy(DELIVERIES.period(), "delivered_at")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("transaction_id").alias("n_ids"),
            )
        )

    def _files(self, dataset: Table) -> DataFrame:
        spark = self.store.spark
        dataset_folder = self.store.root / dataset.name
        subfolders = self.store.folders(dataset)
        if not subfolders:
            return create_local_df(spark, [], MANIFEST)
        reader = spark.read.format("binaryFile").options(
            basePath=dataset_folder.path, pathGlobFilter="*.parquet"
        )
        return reader.load(
            [(dataset_folder / subfolder).path for subfolder in subfolders]
        ).select(
            lit(dataset.name).alias("dataset"),
            col("period").cast("string"),
            _relative_path(dataset, "path").alias("key"),
            col("length").alias("size_bytes"),
        )


def _repartition_by_month_if_needed(df: DataFrame) -> DataFrame:
    """Repartition by month if a task would hit the concurrent writer limit and sort its remaining input.

    The rebalance hint gives each task about the same number of bytes, so a large month is split across tasks.
    """

    def month_index(time_col: Column) -> Column:
        return 12 * year(to_date(time_col)) + month(to_date(time_col))

    time_col = col(TRANSACTIONS.time_column)
    max_writers = int(
        df.sparkSession.conf.get(MAX_CONCURRENT_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)
    )
    month_span = df.agg(
        zeroifnull(month_index(F.max(time_col)) - month_index(F.min(time_col)) + 1)
    ).first()[0]
    months_per_task_df = (
        df.select(spark_partition_id().alias("task"), month_index(time_col))
        .distinct()
        .groupBy("task")
        .count()
    )
    if (
        month_span < max_writers
        or months_per_task_df.where(col("count") >= max_writers).isEmpty()
    ):
        return df
    return (
        df.select("*", TRANSACTIONS.period()).hint("rebalance", "period").drop("period")
    )


def _relative_path(dataset: Table, path_column: str) -> Column:
    """Return the file path relative to the storage root."""
    return concat(lit(f"raw/{dataset.name}/"), substring_index(path_column, "/", -3))


def _period_checksums(dataset: Table, df: DataFrame) -> dict[str, tuple]:
    """Compute a row count and an order-independent checksum for each period."""
    checksums_df = df.groupBy(dataset.period()).agg(*fingerprint(dataset.schema.names))
    return {period: tuple(totals) for period, *totals in checksums_df.collect()}
