"""Queries for the data quality gate, audits and profiling."""

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import audits, profiling, quality
from cardsentry.operators.mart import mart_from_clean
from cardsentry.plans import layers
from cardsentry.queries import upstream
from cardsentry.sources import raw_zone
from cardsentry.sources.inputs import CUSTOMERS, DELIVERIES, TRANSACTIONS
from cardsentry.sources.raw_zone import RawZone
from cardsentry.sources.scratch import scratch_path


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean and quarantine tables and return all rows with failure reasons (empty string if clean)."""
    clean_df, quarantine_df = layers.run_quality_gate(
        upstream.create_temp_warehouse(spark), TRANSACTIONS.read(spark, source_dir)
    )
    return quality.union_with_failure_reasons(clean_df, quarantine_df)


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the quality gate's input, clean and quarantined rows."""
    staged_df = TRANSACTIONS.read(spark, source_dir)
    gated_df = quality.gate(staged_df)
    return audits.quality_summary(
        staged_df, quality.get_clean_rows(gated_df), quality.quarantined(gated_df)
    )


def reason_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count quarantined rows per failed rule, ranked by descending frequency."""
    return audits.reason_breakdown(upstream.quarantine(spark, source_dir))


def reason_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count quarantined rows per distinct combination of failed rules."""
    return audits.reason_combinations(upstream.quarantine(spark, source_dir))


def quarantine_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode quarantined rows by failed rule and indicate whether each transaction ID is in the clean table."""
    return audits.audit_trail(upstream.quarantine(spark, source_dir))


def duplicate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each duplicate ID has conflicting records and whether deduplication lost a valid one."""
    return audits.duplicate_conflicts(TRANSACTIONS.read(spark, source_dir))


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile daily row counts and amounts across staging, quarantine and the mart."""
    staged_df = TRANSACTIONS.read(spark, source_dir)
    gated_df, hot_slices = upstream.get_gated_with_hot_slices(staged_df)
    mart_df = mart_from_clean(
        quality.get_clean_rows(gated_df), upstream.BASELINE_SCORECARD, hot_slices
    )
    return audits.reconcile_layers(staged_df, quality.quarantined(gated_df), mart_df)


def alert_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each alert to its source file and row in the raw zone for auditing."""
    raw = RawZone(spark, scratch_path(spark, "site"))
    raw.land_transactions(TRANSACTIONS.read(spark, source_dir))
    clean_df, hot_slices = upstream.get_clean_with_hot_slices(
        raw.read(raw_zone.TRANSACTIONS)
    )
    return audits.alert_lineage(
        mart_from_clean(clean_df, upstream.BASELINE_SCORECARD, hot_slices),
        raw.located(),
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile null, distinct and blank counts and maximum length for every transaction column."""
    return profiling.column_profile(TRANSACTIONS.read(spark, source_dir))


def customer_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the customer attributes on transactions against the customer table."""
    return profiling.customer_consistency(
        TRANSACTIONS.read(spark, source_dir), CUSTOMERS.read(spark, source_dir)
    )


def delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late-arriving, resent and invalid rows per delivery."""
    return audits.delivery_audit(
        TRANSACTIONS.read(spark, source_dir), DELIVERIES.read(spark, source_dir)
    )


def input_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure drift in the model's raw inputs between historical data and new deliveries."""
    return profiling.input_drift(
        TRANSACTIONS.read(spark, source_dir), DELIVERIES.read(spark, source_dir)
    )
