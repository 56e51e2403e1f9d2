"""Suppression list that prevents later loads from reintroducing erased customers."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2

from cardsentry.operators.joins import join_on_keys
from cardsentry.schemas import TEXT, build_schema
from cardsentry.sources.warehouse import Change, Table, Warehouse

log = logging.getLogger(__name__)

# Store hashes so that no table contains the erased customer ids themselves.
CUSTOMER_HASH_COLUMN = "customer_sha256"
ERASED_CUSTOMERS = Table(
    "erased_customers", build_schema(customer_sha256=TEXT), time_column=None
)


def record_erased_customers(warehouse: Warehouse, subjects_df: DataFrame) -> None:
    """Add customers to the suppression list unless already present. ``subjects_df`` must be deduplicated."""
    warehouse.create(ERASED_CUSTOMERS)
    hashes_df = subjects_df.select(sha2("customer_id", 256).alias(CUSTOMER_HASH_COLUMN))
    warehouse.commit(
        [
            Change(
                ERASED_CUSTOMERS,
                hashes_df.join(
                    warehouse.read(ERASED_CUSTOMERS), CUSTOMER_HASH_COLUMN, "left_anti"
                ),
            )
        ]
    )


def has_erased_customers(warehouse: Warehouse) -> bool:
    """Return whether the suppression list has any entries."""
    return bool(warehouse.folders(ERASED_CUSTOMERS))


def count_erased_rows(warehouse: Warehouse, df: DataFrame) -> int:
    """Count the rows of ``df`` that belong to erased customers."""
    return (
        _join_erased(warehouse, df, "left_semi").count()
        if has_erased_customers(warehouse)
        else 0
    )


def exclude_erased_customers(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out rows that belong to erased customers and log how many were dropped."""
    if not has_erased_customers(warehouse):
        return df
    log.info(
        "%d rows of erased customers are suppressed", count_erased_rows(warehouse, df)
    )
    return _join_erased(warehouse, df, "left_anti")


def _join_erased(warehouse: Warehouse, df: DataFrame, how: str) -> DataFrame:
    hashed_df = df.withColumn(CUSTOMER_HASH_COLUMN, sha2("customer_id", 256))
    return join_on_keys(
        hashed_df, warehouse.read(ERASED_CUSTOMERS), [CUSTOMER_HASH_COLUMN], how
    ).drop(CUSTOMER_HASH_COLUMN)
