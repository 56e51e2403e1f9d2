"""Helpers for null-safe join conditions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def prefixed_key_names(join_keys: Sequence[str]) -> list[str]:
    """Return the column names that ``with_key_prefix`` assigns to ``join_keys``."""
    return [f"_other_{name}" for name in join_keys]


def with_key_prefix(df: DataFrame, join_keys: Sequence[str] | None = None) -> DataFrame:
    """Prefix the right side's ``join_keys`` (all columns by default) for use with ``null_safe_join_condition``."""
    join_keys = df.columns if join_keys is None else join_keys
    return df.withColumnsRenamed(dict(zip(join_keys, prefixed_key_names(join_keys))))


def null_safe_join_condition(join_keys: Sequence[str]) -> Column:
    """Build a null-safe equality condition between ``join_keys`` and their prefixed counterparts."""
    return expr(
        " AND ".join(
            f"{left} <=> {right}"
            for left, right in zip(join_keys, prefixed_key_names(join_keys))
        )
    )
