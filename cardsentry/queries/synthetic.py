"""Synthetic data generation and defect injection for testing quality gates, features and models."""

from pyspark.sql import DataFrame, SparkSession

from cardsentry import tables
from cardsentry.operators import defects, synthetic
from cardsentry.plans import drills
from cardsentry.plans.seeding import seed_source_folder
from cardsentry.queries import upstream
from cardsentry.sources.inputs import CUSTOMERS, TRANSACTIONS
from cardsentry.sources.scratch import materialize, scratch_path


def inject_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the clean rows plus exact duplicates of 250 randomly sampled rows."""
    return defects.inject_duplicates(upstream.clean(spark, source_dir))


def inject_bad_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the clean rows with 400 random categories set to null and 60 random amounts negated."""
    return defects.inject_bad_values(upstream.clean(spark, source_dir))


def gate_drill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the defects injected into the clean rows with those detected by the quality gate."""
    return drills.gate_drill(upstream.clean(spark, source_dir))


def shuffle_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all transactions in a reproducible random order."""
    return defects.shuffle_rows(TRANSACTIONS.read(spark, source_dir))


def synth_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate as many synthetic customers as there are source customers."""
    return synthetic.synth_customers(spark, CUSTOMERS.read(spark, source_dir).count())


def synth_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate one month of legitimate synthetic transactions for the source customers."""
    return synthetic.synth_transactions(
        synthetic.Population.of(CUSTOMERS.read(spark, source_dir))
    )


def inject_fraud_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the transaction history with labelled synthetic fraud bursts and return the injected rows."""
    history_df = TRANSACTIONS.read(spark, source_dir)
    bursts_df = materialize(
        synthetic.fraud_bursts(
            synthetic.Population.of(CUSTOMERS.read(spark, source_dir)), history_df
        )
    )
    upstream.create_temp_warehouse(spark).replace(
        tables.STAGED_TRANSACTIONS, synthetic.append_bursts(history_df, bursts_df)
    )
    return bursts_df


def synth_source_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a complete synthetic source folder for the source customers and return its transactions."""
    return seed_source_folder(
        CUSTOMERS.read(spark, source_dir), scratch_path(spark, "source")
    )
