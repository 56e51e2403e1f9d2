"""Generate a complete source folder of synthetic data for testing the other jobs at any scale."""

import logging

from pyspark.sql import DataFrame

from cardsentry.functions.draws import DEFAULT_SEED
from cardsentry.operators import defects, synthetic
from cardsentry.operators.audits import staging_profile
from cardsentry.sources import inputs
from cardsentry.sources.scratch import materialize
from cardsentry.sources.small import log_report

log = logging.getLogger(__name__)


def seed_source_folder(
    customers_df: DataFrame, source_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the customers and their shuffled synthetic transactions, with injected fraud bursts and defects.

    Existing source files are never overwritten. Returns the written transactions.
    """
    population = synthetic.Population.of(customers_df)
    legitimate_df = materialize(synthetic.synth_transactions(population, seed=seed))
    bursts_df = materialize(
        synthetic.fraud_bursts(population, legitimate_df, seed=seed)
    )
    with_duplicates_df = defects.with_numbered_duplicates(
        synthetic.append_bursts(legitimate_df, bursts_df), seed=seed
    )
    corrupted_df = defects.corrupt_copies(with_duplicates_df, seed=seed)

    customers_df.write.parquet(inputs.CUSTOMERS.path(source_dir))
    defects.shuffle_rows(corrupted_df).drop("shuffle_key").write.parquet(
        inputs.TRANSACTIONS.path(source_dir)
    )
    transactions_df = inputs.TRANSACTIONS.read(customers_df.sparkSession, source_dir)
    log_report(log, "generated", staging_profile(transactions_df, customers_df))
    return transactions_df
