"""Helpers for moving small, bounded datasets between Spark and the Python driver."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsentry.errors import SizeLimitExceededError

MAX_REPORT_ROWS = 1_000


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df``, raising if it exceeds ``max_rows`` rather than truncating or running out of memory."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SizeLimitExceededError(f"expected at most {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which can be read without Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def log_report(logger: logging.Logger, title: str, report_df: DataFrame) -> list[Row]:
    """Log a short report, one line per row, and return the collected rows."""
    rows = collect_bounded(report_df, MAX_REPORT_ROWS, f"rows in the report '{title}'")
    for row in rows:
        logger.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    return rows
