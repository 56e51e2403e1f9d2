"""Profiling, consistency and drift checks on staged data, for issues that the quality rules don't catch."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour, lit, log, when
from pyspark.sql.types import StringType, StructField

from cardsentry.functions.numbers import flag
from cardsentry.operators.ranking import get_values_at_ranks

DRIFT_CATEGORIES = ("card_type", "merchant_category", "product_line", "merchant_region")
AMOUNT_BINS = 10
# Additive smoothing for bin counts, which keeps the PSI finite when a bin is empty in one table.
SMOOTHING = 0.5


def column_profile(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blank count and maximum length for strings.

    Each column is read and aggregated separately, which in Parquet costs the same as one scan of the table.
    """

    def profile_field(field: StructField) -> DataFrame:
        is_string = isinstance(field.dataType, StringType)
        blank_count_sql = (
            "zeroifnull(sum(IF(trim(value) = '', count, 0)))"
            if is_string
            else "bigint(NULL)"
        )
        max_length_sql = "max(length(value))" if is_string else "int(NULL)"
        metrics = [
            "zeroifnull(sum(count)) AS n_rows",
            "zeroifnull(sum(IF(value IS NULL, count, 0))) AS n_null",
            "count(value) AS n_distinct",
            f"{blank_count_sql} AS n_blank",
            f"{max_length_sql} AS max_length",
        ]
        value_counts = df.groupBy(col(field.name).alias("value")).count()
        return value_counts.agg(
            lit(field.name).alias("column_name"), *map(expr, metrics)
        )

    return reduce(DataFrame.union, map(profile_field, df.schema))


def customer_consistency(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count transactions whose region or product differs from the customer record, per customer in either table."""
    txn_counts = transactions.groupBy(
        "customer_id", "customer_home_region", "product_line"
    ).count()
    reference_df = customers.selectExpr(
        "customer_id", "struct(home_region, product_line) AS on_file"
    )

    def count_mismatches(txn_col: str, reference_col: str) -> Column:
        mismatch_sql = (
            f"IF({txn_col} <=> on_file.{reference_col}, 0, zeroifnull(count))"
        )
        return expr(f"sum(IF(on_file IS NULL, NULL, {mismatch_sql}))")

    mismatch_counts = (
        txn_counts.join(reference_df, "customer_id", "full")
        .groupBy("customer_id")
        .agg(
            expr("zeroifnull(sum(count)) AS n_txns"),
            count_mismatches("customer_home_region", "home_region").alias(
                "region_mismatches"
            ),
            count_mismatches("product_line", "product_line").alias(
                "product_mismatches"
            ),
        )
    )
    status = """CASE WHEN region_mismatches IS NULL THEN 'unknown'
                     WHEN n_txns = 0 THEN 'inactive'
                     WHEN region_mismatches + product_mismatches > 0 THEN 'mismatch'
                     ELSE 'ok' END AS status"""
    return mismatch_counts.selectExpr(
        "customer_id", status, "n_txns", "region_mismatches", "product_mismatches"
    )


def input_drift(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each raw model input, binning amounts at baseline deciles."""
    bins = {
        "transaction_amt": _amount_bin(baseline_df),
        "transaction_hour": hour("transaction_dt"),
    }
    bins |= {name: col(name) for name in DRIFT_CATEGORIES}
    bin_cols = [column.cast("string").alias(name) for name, column in bins.items()]
    counts = (
        baseline_df.select(*bin_cols, lit(False).alias("is_new"))
        .union(current_df.select(*bin_cols, lit(True)))
        .unpivot("is_new", list(bins), "column_name", "bin")
        .groupBy("column_name", "bin")
        .agg(expr("count_if(NOT is_new) AS n_old"), expr("count_if(is_new) AS n_new"))
    )
    # Each table's bin proportions sum to 1, so the totals cancel out of the logarithm and one aggregation suffices.
    expected = col("n_old") + SMOOTHING
    actual = col("n_new") + SMOOTHING
    log_ratio = log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    return counts.groupBy("column_name").agg(
        count("*").alias("n_bins"),
        expr("count_if(n_old = 0) AS n_new_bins"),
        psi.alias("psi"),
    )


def _amount_bin(baseline_df: DataFrame) -> Column:
    amount = col("transaction_amt")
    non_null_df = baseline_df.where(amount.isNotNull())
    n_rows = non_null_df.count()
    ranks = (
        [
            math.ceil(Fraction(edge * n_rows, AMOUNT_BINS))
            for edge in range(1, AMOUNT_BINS)
        ]
        if n_rows
        else []
    )
    edges = get_values_at_ranks(non_null_df, [amount], ranks, n_rows)
    return when(
        amount.isNotNull(), sum(flag(amount > edges[rank][0]) for rank in ranks)
    )
