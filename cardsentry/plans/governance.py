"""Data governance jobs: subject access requests, erasure and retention.

These jobs operate on the warehouse and never modify the write-once raw zone or the source files. Directories
from earlier runs are superseded but not deleted, so a deletion is only complete once their owner removes them.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cardsentry import tables
from cardsentry.errors import ReconciliationError
from cardsentry.functions.clock import timestamp_ntz_literal
from cardsentry.operators.access import requesters, subject_records
from cardsentry.operators.joins import join_on_keys
from cardsentry.operators.quality import is_first_copy
from cardsentry.plans.erasures import (
    count_erased_rows,
    record_erased_customers,
    exclude_erased_customers,
)
from cardsentry.schemas import DATE, LONG, TEXT, TIME, build_schema
from cardsentry.session import run_concurrently
from cardsentry.sources.outputs import VersionedOutput
from cardsentry.sources.scratch import materialize
from cardsentry.sources.small import create_local_df
from cardsentry.sources.warehouse import Change, Table, Warehouse

# Retention period per table, in calendar days including today.
RETENTION_DAYS = {
    tables.STAGED_TRANSACTIONS: 30,
    tables.QUARANTINE: 75,
    tables.MART: 60,
}

SUBJECT_EXPORTS = ("subject_transactions", "subject_customers")

ERASURE_REPORT = build_schema(
    layer=TEXT,
    rows_before=LONG,
    rows_erased=LONG,
    rows_after=LONG,
    customers_erased=LONG,
)
PURGE_REPORT = build_schema(
    layer=TEXT, keep_from=DATE, rows_before=LONG, rows_after=LONG, oldest_dt=TIME
)


def get_access_requesters(requests_df: DataFrame) -> DataFrame:
    """Materialize and return the customers with an access request, each with their first such ``request_id``."""
    return materialize(requesters(requests_df, "access"))


def export_subject_data(
    mart_df: DataFrame,
    quarantine_df: DataFrame,
    customers_df: DataFrame,
    subjects_df: DataFrame,
    export_dir: str,
) -> DataFrame:
    """Export transactions and customer records for ``get_access_requesters`` output and return the transactions."""
    spark = mart_df.sparkSession
    records_df = subject_records(mart_df, quarantine_df, subjects_df)
    for name, df in zip(
        SUBJECT_EXPORTS, (records_df, customers_df.join(subjects_df, "customer_id"))
    ):
        VersionedOutput(spark, export_dir, name).replace(df.write.parquet)
    return spark.read.schema(records_df.schema).parquet(
        VersionedOutput(spark, export_dir, SUBJECT_EXPORTS[0]).path()
    )


def erase_from_subject_exports(warehouse: Warehouse, export_dir: str) -> None:
    """Rewrite any existing ``export_subject_data`` outputs without the erased customers."""
    for export in (
        VersionedOutput(warehouse.spark, export_dir, name) for name in SUBJECT_EXPORTS
    ):
        if export.is_published():
            export.replace(
                exclude_erased_customers(
                    warehouse, warehouse.spark.read.parquet(export.path())
                ).write.parquet
            )


def erase_customers(
    warehouse: Warehouse,
    requests_df: DataFrame,
    layers: Sequence[Table] = tables.LAYERS,
) -> DataFrame:
    """Delete customers with an erasure request from each table's files and return a reconciliation report.

    Remaining rows are unchanged and are not revalidated or rescored. Later loads suppress these customers' rows.
    """
    subjects_df = materialize(requesters(requests_df, "erasure").select("customer_id"))
    record_erased_customers(warehouse, subjects_df)

    def count_rows_and_subjects(table: Table) -> tuple[int, int]:
        df = join_on_keys(
            warehouse.read(table),
            subjects_df.withColumn("asked", lit(True)),
            ["customer_id"],
            "left",
        )
        return df.selectExpr(
            "count(*)", "count(DISTINCT IF(asked, customer_id, NULL))"
        ).first()

    def erase_from_table(table: Table) -> tuple:
        rows_before, n_subjects = count_rows_and_subjects(table)
        warehouse.delete_matching(table, subjects_df)
        rows_after, n_remaining = count_rows_and_subjects(table)
        if n_remaining:
            raise ReconciliationError(
                f"{n_remaining} erased customers remain in {table.name}"
            )
        return table.name, rows_before, rows_before - rows_after, rows_after, n_subjects

    report_rows = run_concurrently(
        warehouse.spark, [partial(erase_from_table, table) for table in layers]
    )
    return create_local_df(warehouse.spark, report_rows, ERASURE_REPORT)


def purge_expired(
    warehouse: Warehouse,
    as_of_date: date | None,
    retention_days: Mapping[Table, int] = RETENTION_DAYS,
) -> DataFrame:
    """Delete rows past their retention period from each table's files and return a purge report.

    Only the monthly partition containing the cutoff date is rewritten, and later updates respect the cutoff.
    If ``as_of_date`` is None, nothing expires.
    """

    def purge_table(table: Table, days: int) -> tuple:
        rows_before = warehouse.read(table).count()
        cutoff_date = as_of_date and as_of_date - timedelta(days=days - 1)
        if cutoff_date and table == tables.QUARANTINE:
            expired_df = warehouse.read(table).where(
                col(table.time_column) < timestamp_ntz_literal(cutoff_date)
            )
            warehouse.commit(
                [Change(tables.EXPIRED_FIRST_COPIES, expired_df.where(is_first_copy()))]
            )
        if cutoff_date:
            warehouse.expire(table, cutoff_date)
        rows_after, oldest_dt = (
            warehouse.read(table).agg(count("*"), F.min(table.time_column)).first()
        )
        return table.name, cutoff_date, rows_before, rows_after, oldest_dt

    report_rows = run_concurrently(
        warehouse.spark,
        [partial(purge_table, *rule) for rule in retention_days.items()],
    )
    return create_local_df(warehouse.spark, report_rows, PURGE_REPORT)


def check_deletions(warehouse: Warehouse, layers: Sequence[Table]) -> None:
    """Raise ``ReconciliationError`` if any table has erased customers or rows older than its last purge cutoff."""

    def check_table(table: Table) -> None:
        df = warehouse.read(table)
        n_erased = count_erased_rows(warehouse, df)
        n_expired = df.where(~warehouse.is_retained(table)).count()
        if n_erased or n_expired:
            raise ReconciliationError(
                f"{table.name} holds {n_erased} erased and {n_expired} expired rows"
            )

    run_concurrently(warehouse.spark, [partial(check_table, table) for table in layers])
