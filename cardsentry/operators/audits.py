"""Audit and reconciliation reports for the staging layer and the data quality gate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    struct,
    to_date,
    when,
)

from cardsentry import schemas
from cardsentry.errors import ReconciliationError
from cardsentry.functions.numbers import cents, sum_or_zero
from cardsentry.operators.joins import join_on_keys
from cardsentry.operators.mart import SCORE_COL
from cardsentry.operators.quality import (
    DUPLICATE_ID,
    defect_count,
    assign_dup_rank,
    split_duplicates,
)
from cardsentry.sources.scratch import materialize

LATE_AFTER_HOURS = 24

# Control totals for verifying a table's contents, as name -> (required column, SQL aggregate).
TABLE_TOTALS = {
    "n_rows": (None, "count(*)"),
    "n_fraud": ("is_fraud", "count_if(is_fraud = 1)"),
    "amt_cents": (
        "transaction_amt",
        "zeroifnull(sum(bigint(rint(transaction_amt * 100))))",
    ),
    "sum_txns_last_24hr": ("txns_last_24hr", "zeroifnull(sum(txns_last_24hr))"),
    "n_flagged": ("lr_flagged", "count_if(lr_flagged = 1)"),
}


def staging_profile(
    transactions: DataFrame, customers: DataFrame, *, with_fraud: bool = False
) -> DataFrame:
    """Return one row with the row counts of both staged tables and the fraud rate before cleaning.

    ``with_fraud`` adds the fraud count.
    """
    combined = transactions.selectExpr("true AS is_transaction", "is_fraud").union(
        customers.selectExpr("false", "NULL")
    )
    return combined.selectExpr(
        "count_if(is_transaction) AS txn_count",
        "count_if(NOT is_transaction) AS cust_count",
        "avg(is_fraud) AS fraud_rate",
        *(["count_if(is_fraud = 1) AS fraud_count"] if with_fraud else []),
    )


def quality_summary(
    staged: DataFrame,
    clean: DataFrame,
    quarantine: DataFrame,
    *,
    n_staged: int | None = None,
    with_fraud: bool = False,
) -> DataFrame:
    """Return one row with independent row counts of the quality gate's input and its two outputs.

    Passing ``n_staged`` avoids counting the input. ``with_fraud`` adds the fraud count of each output.
    """
    total, passed, failed = (
        df.select(lit(side).alias("side"), *(["is_fraud"] if with_fraud else []))
        for side, df in enumerate((staged, clean, quarantine))
    )
    count_exprs = ["count_if(side = 1) AS clean", "count_if(side = 2) AS quarantined"]
    if with_fraud:
        count_exprs.append("count_if(side = 1 AND is_fraud = 1) AS clean_fraud")
        count_exprs.append("count_if(side = 2 AND is_fraud = 1) AS quarantined_fraud")
    if n_staged is None:
        return (
            total.union(passed)
            .union(failed)
            .selectExpr("count_if(side = 0) AS total", *count_exprs)
        )
    return passed.union(failed).selectExpr(f"{n_staged}L AS total", *count_exprs)


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Count quarantined rows per failed rule. A row is counted once for each rule it fails."""
    failures = quarantine.select(explode("failure_reasons").alias("reason"))
    return failures.groupBy("reason").agg(count("*").alias("n"))


def reason_breakdown(quarantine: DataFrame) -> DataFrame:
    """Return ``reason_counts`` sorted by descending count, with each rule's rank in ``place``."""
    ranked = reason_counts(quarantine).selectExpr(
        "sort_array(collect_list(struct(-n AS minus_n, reason))) AS rules"
    )
    return ranked.select(posexplode("rules")).selectExpr(
        "col.reason", "-col.minus_n AS n", "pos + 1 AS place"
    )


def reason_combinations(quarantine: DataFrame) -> DataFrame:
    """Count rows and total rule failures for each distinct combination of failed rules."""
    return quarantine.groupBy(
        array_join("failure_reasons", ",").alias("failure_reasons")
    ).agg(
        F.sum(size("failure_reasons")).alias("n_failures"), count("*").alias("n_rows")
    )


def audit_trail(quarantine: DataFrame) -> DataFrame:
    """Explode quarantined rows by failed rule, adding the duplicate rank and whether the id passed the gate.

    Both are derived from the quarantine table alone: an id passed if and only if all its quarantined rows are
    duplicates, in which case the retained copy had rank 1.
    """
    id_survives = bool_and(array_contains("failure_reasons", DUPLICATE_ID))
    return (
        assign_dup_rank(quarantine)
        .group_totals(id_survives=id_survives)
        .rows.selectExpr(
            "transaction_id",
            "dup_rank + int(id_survives) AS dup_rank",
            "explode(failure_reasons) AS reason",
            "customer_id",
            "transaction_dt",
            "transaction_amt",
            "merchant_category",
            "id_survives",
        )
    )


def duplicate_conflicts(staged: DataFrame) -> DataFrame:
    """Report each duplicated id's conflicting columns and whether an invalid first copy displaced a valid one."""
    duplicates = split_duplicates(staged).copies
    value_columns = [
        name for name in schemas.TRANSACTIONS.names if name != "transaction_id"
    ]
    conflict_exprs = [
        f"IF(min({c}) < max({c}) OR count({c}) NOT IN (0, count(*)), '{c}', NULL)"
        for c in value_columns
    ]
    first_valid_dt = F.min(when(defect_count() == 0, col("transaction_dt")))
    return (
        duplicates.groupBy("transaction_id", *value_columns)
        .count()
        .groupBy("transaction_id")
        .agg(
            F.sum("count").alias("n_copies"),
            count("*").alias("n_versions"),
            concat_ws(",", *map(F.expr, conflict_exprs)).alias("differing_columns"),
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
            (first_valid_dt > F.min("transaction_dt"))
            .eqNullSafe(True)
            .alias("good_copy_lost"),
        )
        .where("n_copies > 1")
    )


def reconcile_layers(
    staged: DataFrame, quarantine: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return daily row and cent totals per layer. Raise if staging differs from quarantine plus mart on any day."""

    def to_ledger_entries(
        df: DataFrame, layer: str, flagged_expr: str = "0"
    ) -> DataFrame:
        return df.select(
            to_date("transaction_dt").alias("transaction_date"),
            cents(col("transaction_amt")).alias("cents"),
            lit(layer).alias("layer"),
            F.expr(f"{flagged_expr} = 1 AS is_flagged"),
        )

    ledger = to_ledger_entries(staged, "staged").union(
        to_ledger_entries(quarantine, "quarantined")
    )
    ledger = ledger.union(to_ledger_entries(mart, "mart", flagged_expr="lr_flagged"))
    layer_conditions = {
        layer: col("layer") == layer for layer in ("staged", "quarantined", "mart")
    }
    aggregates = []
    for name, condition in (layer_conditions | {"flagged": col("is_flagged")}).items():
        aggregates.append(count_if(condition).alias(f"{name}_rows"))
        aggregates.append(
            sum_or_zero(when(condition, col("cents"))).alias(f"{name}_cents")
        )
    daily_totals = materialize(ledger.groupBy("transaction_date").agg(*aggregates))

    unbalanced = daily_totals.where(
        "staged_rows != quarantined_rows + mart_rows OR staged_cents != quarantined_cents + mart_cents"
    ).first()
    if unbalanced:
        raise ReconciliationError(f"the layers do not add up: {unbalanced.asDict()}")
    return daily_totals


def table_totals(df: DataFrame, names: Sequence[str]) -> tuple[int | None, ...]:
    """Compute the named ``TABLE_TOTALS``, returning None for any whose required column is missing."""
    totals = (TABLE_TOTALS[name] for name in names)
    available = (None, *df.columns)
    return tuple(
        df.selectExpr(
            *(expr if column in available else "NULL" for column, expr in totals)
        ).first()
    )


def alert_lineage(mart: DataFrame, raw_with_location: DataFrame) -> DataFrame:
    """Trace each alert to its raw source record and count the quarantined duplicates of its id.

    The source is the first row of ``raw_with_location`` that matches the alert on every transaction column. It is
    null if no row matches, which indicates that some layer modified the row.
    """
    record = struct(*schemas.TRANSACTIONS.names)
    alerts = materialize(
        mart.where("lr_flagged = 1").select(
            "transaction_id", SCORE_COL, record.alias("published")
        )
    )
    candidates = join_on_keys(raw_with_location, alerts, ["transaction_id"], "inner")
    is_source = record.eqNullSafe(col("published"))
    origins = candidates.groupBy("transaction_id").agg(
        F.min(when(is_source, struct("raw_file", "raw_row"))).alias("origin"),
        count("*").alias("n_copies"),
    )
    return alerts.join(origins, "transaction_id", "left").selectExpr(
        "transaction_id",
        "published.customer_id",
        SCORE_COL,
        "n_copies - 1 AS quarantined_copies",
        "origin.*",
    )


def delivery_audit(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Report each delivery's late, future-dated, resent and defective row counts and its oldest transaction time."""
    count_exprs = {
        "n_rows": count("*"),
        "n_late": F.expr(
            f"count_if(transaction_dt < delivered_at - INTERVAL {LATE_AFTER_HOURS} HOURS)"
        ),
        "n_future": F.expr("count_if(transaction_dt > delivered_at)"),
        "n_defective": count_if(defect_count() > 0),
    }
    # Pre-aggregate by id and delivery so that each window partition has at most one row per delivery.
    per_id = deliveries.groupBy("transaction_id", "delivered_at").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("transaction_dt").alias("oldest_dt"),
    )
    delivered_ids = deliveries.select("transaction_id").distinct()
    known_ids = (
        history.select("transaction_id")
        .distinct()
        .join(delivered_ids, "transaction_id", "left_semi")
    )
    first_delivered = F.min("delivered_at").over(Window.partitionBy("transaction_id"))
    return (
        per_id.join(
            known_ids.withColumn("is_known", lit(True)), "transaction_id", "left"
        )
        .withColumn(
            "is_resent", col("is_known") | (col("delivered_at") > first_delivered)
        )
        .groupBy("delivered_at")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.expr("sum(IF(is_resent, n_rows, 0)) AS n_resent"),
            F.min("oldest_dt").alias("oldest_dt"),
        )
        .select(
            "delivered_at",
            "n_rows",
            "n_late",
            "n_future",
            "n_resent",
            "n_defective",
            "oldest_dt",
        )
    )
