"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from cardsentry.operators.joins import join_on_keys

# IDs may be null or duplicated, so results are joined back on a composite key of ID and text hash.
DOC_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def doc_key_columns() -> dict[str, Column]:
    """Return the expressions for the ``DOC_KEY`` columns, keyed by name."""
    return {
        "doc_id": col("doc_id").cast("long"),
        "text_hash": xxhash64(text_or_empty()),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in a ``select`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def struct_of(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return struct(*alias_columns(fields))


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row: Catalyst inlines projections into downstream filters, but not generators.
    """
    fields = inline(array(result))
    passthrough_columns = df.drop(*df.select(fields).columns).columns
    return df.select(
        *(col(f"`{name.replace('`', '``')}`") for name in passthrough_columns), fields
    )


def join_packed(
    df: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on computed keys, packing its columns into a ``row`` struct to avoid name clashes."""
    return join_on_keys(
        df.select(struct("*").alias("row"), *alias_columns(join_keys)),
        lookup_df,
        list(join_keys),
        how,
    )


def unpack_with_fields(packed_df: DataFrame, result: Column) -> DataFrame:
    """Unpack ``join_packed`` output and add fields as ``with_struct_fields`` does, dropping other joined columns."""
    result_df = packed_df.select("row", inline(array(result)))
    _, *fields = result_df.columns
    passthrough_columns = packed_df.select("row.*").drop(*fields).columns
    return result_df.select(
        *(col("row").getField(name).alias(name) for name in passthrough_columns),
        *fields,
    )
