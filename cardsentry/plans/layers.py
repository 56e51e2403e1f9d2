"""Jobs that build the warehouse layers. Each overwrites its tables using the upstream layer."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from cardsentry import tables
from cardsentry.errors import MissingDataError, ReconciliationError, ModelMismatchError
from cardsentry.operators import audits, quality
from cardsentry.operators.features import class_separation, build_feature_table
from cardsentry.operators.logistic import Model
from cardsentry.operators.mart import SCORE_COL, mart_summary
from cardsentry.operators.slices import Slices
from cardsentry.schemas import LONG, TEXT, build_schema
from cardsentry.session import run_concurrently
from cardsentry.sources.model_store import serialize_model, deserialize_model
from cardsentry.sources.scratch import scratch_scope
from cardsentry.sources.small import log_report, create_local_df
from cardsentry.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

COMPACTION_TOTALS = ("n_rows", "amt_cents", "sum_txns_last_24hr", "n_flagged")
COMPACTION_REPORT = build_schema(
    layer=TEXT,
    **dict.fromkeys(COMPACTION_TOTALS, LONG),
    file_rows_before=LONG,
    file_rows_after=LONG,
)


class TableCounts(NamedTuple):
    """A table's row count and, if the table is labeled, its fraud count."""

    n_rows: int
    n_fraud: int | None = None


# Keyed by table name. Jobs update this mapping in place with the reported counts of the tables they write.
CountsByTable = dict[str, TableCounts]


def get_known_row_count(counts: CountsByTable | None, table: Table) -> int | None:
    """Return the table's recorded row count, or None if no job has recorded it."""
    return counts[table.name].n_rows if counts and table.name in counts else None


def stage(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    customers_df: DataFrame,
    *,
    with_fraud: bool = False,
) -> DataFrame:
    """Overwrite the staging tables with the raw rows, including invalid ones, and return their profile."""
    staged_dfs = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(tables.STAGED_TRANSACTIONS, transactions_df),
            lambda: warehouse.replace(tables.STAGED_CUSTOMERS, customers_df),
        ],
    )
    return audits.staging_profile(*staged_dfs, with_fraud=with_fraud)


def write_clean_and_quarantine(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Overwrite the clean and quarantine tables together, directly from the quality gate's output."""
    with scratch_scope(warehouse.spark):
        routes = {tables.CLEAN: col("is_clean"), tables.QUARANTINE: ~col("is_clean")}
        warehouse.replace_routed(quality.gate(staged_df, read_once=True), routes)


def run_quality_gate(
    warehouse: Warehouse, staged_df: DataFrame, counts: CountsByTable | None = None
) -> tuple[DataFrame, DataFrame]:
    """Route staged rows to the clean and quarantine tables, reconcile the row counts, and return both tables.

    If ``counts`` has an entry for staged transactions, it is used as the row count of ``staged_df``.
    """
    write_clean_and_quarantine(warehouse, staged_df)
    clean_df = warehouse.read(tables.CLEAN)
    quarantine_df = warehouse.read(tables.QUARANTINE)
    n_staged = get_known_row_count(counts, tables.STAGED_TRANSACTIONS)
    summary_df = audits.quality_summary(
        staged_df,
        clean_df,
        quarantine_df,
        n_staged=n_staged,
        with_fraud=counts is not None,
    )
    [summary] = log_report(log, "quality gate", summary_df)
    if summary.total != summary.clean + summary.quarantined:
        raise ReconciliationError(
            f"staged rows are not clean plus quarantined ones: {summary.asDict()}"
        )
    log_report(log, "quarantined", audits.reason_counts(quarantine_df))
    if counts is not None:
        counts[tables.CLEAN.name] = TableCounts(summary.clean, summary.clean_fraud)
        counts[tables.QUARANTINE.name] = TableCounts(
            summary.quarantined, summary.quarantined_fraud
        )
    return clean_df, quarantine_df


def store_features(
    warehouse: Warehouse,
    clean_df: DataFrame,
    hot_slices: Slices | None = None,
    counts: CountsByTable | None = None,
) -> DataFrame:
    """Rebuild the feature table from ``clean_df`` and log the feature means per class."""
    features_df = warehouse.replace(
        tables.FEATURES, build_feature_table(clean_df, hot_slices)
    )
    class_counts = {
        row.is_fraud: row.n
        for row in log_report(log, "feature means", class_separation(features_df))
    }
    if counts is not None:
        counts[tables.FEATURES.name] = TableCounts(
            sum(class_counts.values()), class_counts.get(1, 0)
        )
    return features_df


def store_mart(warehouse: Warehouse, mart_df: DataFrame, model: Model) -> DataFrame:
    """Overwrite the mart and, in the same commit, save its scoring ``model`` as a table property."""
    return warehouse.replace(tables.MART, mart_df, {"model": serialize_model(model)})


def publish_mart(
    warehouse: Warehouse,
    mart_df: DataFrame,
    model: Model,
    counts: CountsByTable | None = None,
) -> DataFrame:
    """Overwrite the mart, then log flagged versus actual fraud and the number of unscored rows."""
    published_df = store_mart(warehouse, mart_df, model)
    [summary] = log_report(
        log,
        "mart",
        mart_summary(published_df, count_if(isnull(SCORE_COL)).alias("unscored")),
    )
    if counts is not None:
        counts[tables.MART.name] = TableCounts(summary.n, summary.fraud)
    return published_df


def load_mart_model(warehouse: Warehouse, expected_model: Model | None = None) -> Model:
    """Load the mart's scoring model. Raise if ``expected_model`` differs, since new rows must use the same model."""
    serialized_model = warehouse.properties(tables.MART).get("model")
    if serialized_model is None:
        raise MissingDataError(
            f"no mart was published with its model in {warehouse.root.path}"
        )
    model = deserialize_model(serialized_model)
    if expected_model not in (None, model):
        raise ModelMismatchError(
            "the mart was scored with another model; refresh it to change the model"
        )
    return model


def compact_tables(warehouse: Warehouse, target_tables: Sequence[Table]) -> DataFrame:
    """Compact each table and return its totals, with physical row counts before and after compaction."""

    def compact_table(table: Table) -> tuple:
        file_rows_before = warehouse.count_file_rows(table)
        warehouse.compact(table)
        totals = audits.table_totals(warehouse.read(table), COMPACTION_TOTALS)
        return table.name, *totals, file_rows_before, warehouse.count_file_rows(table)

    report_rows = run_concurrently(
        warehouse.spark, [partial(compact_table, table) for table in target_tables]
    )
    return create_local_df(warehouse.spark, report_rows, COMPACTION_REPORT)
