"""Tests that synthetic data follows the expected distributions and that injected defect counts are exact."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardsentry import schemas
from cardsentry.operators import defects, quality, synthetic
from cardsentry.operators.audits import reason_counts
from cardsentry.operators.features import class_separation, build_feature_table
from cardsentry.plans.seeding import seed_source_folder
from cardsentry.sources.inputs import TRANSACTIONS
from tests.builders import transactions, txn
from tests.compare import assert_same_rows


def assert_shares(values: pd.Series, weights: dict) -> None:
    """Assert that exactly the keys of ``weights`` occur, each within five standard errors of its expected share."""
    assert set(values) == set(weights)
    for value, weight in weights.items():
        share = weight / sum(weights.values())
        assert abs((values == value).mean() - share) < 5 * np.sqrt(
            share * (1 - share) / len(values)
        ), value


def category_weights(is_fraud: int) -> dict:
    percentages = (
        (5, 5, 5, 35, 15, 15, 2, 3, 10, 5)
        if is_fraud
        else (20, 15, 15, 15, 8, 5, 10, 5, 5, 2)
    )
    return dict(zip(synthetic.CATEGORY_PERCENTAGES, percentages, strict=True))


@pytest.fixture(scope="module")
def customers(spark):
    return synthetic.synth_customers(spark, 4_500)


@pytest.fixture(scope="module")
def population(customers):
    return synthetic.Population.of(customers)


@pytest.fixture
def clean(spark):
    return transactions(
        spark,
        [
            txn(f"T{n}", transaction_amt=[None, 0.0, 5.0, 9.5][n % 4])
            for n in range(1000)
        ],
    )


def test_customers_follow_expected_distributions(customers):
    pdf = customers.toPandas()
    assert list(pdf.customer_id) == [f"CUST{100_000 + n}" for n in range(4_500)]
    assert_shares(
        pdf.home_region, {"Northeast": 22, "Midwest": 21, "South": 35, "West": 22}
    )
    assert_shares(
        pdf.product_line,
        {"Retail Checking": 50, "Credit Card": 35, "Personal Loan": 15},
    )
    assert (pdf.avg_txn_amt.mean(), pdf.avg_txn_amt.std()) == pytest.approx(
        (120, 40 * 3**0.5), rel=0.05
    )


def test_legitimate_transactions_follow_expected_distributions(customers, population):
    generated_df = synthetic.synth_transactions(population)
    assert generated_df.schema.simpleString() == schemas.TRANSACTIONS.simpleString()
    pdf = generated_df.join(customers.drop("product_line"), "customer_id").toPandas()
    assert set(pdf.transaction_id) == {f"TXN{1_000_001 + n}" for n in range(48_300)}
    assert_shares(
        pdf.transaction_dt.dt.hour, dict(enumerate([1] * 8 + [6] * 14 + [1] * 2))
    )
    assert_shares(pdf.transaction_dt.dt.day, dict.fromkeys(range(1, 31), 1))
    assert_shares(pdf.merchant_category, category_weights(0))
    assert_shares(pdf.card_type, dict.fromkeys(synthetic.CARD_TYPES, 1))
    is_out_of_region = pdf.merchant_region != pdf.home_region
    assert_shares(is_out_of_region, {True: 0.1125, False: 0.8875})
    assert pdf.merchant_distance_miles[is_out_of_region].between(200, 2500).all()
    assert not pdf.merchant_distance_miles[~is_out_of_region].any()
    amount_ratio = pdf.transaction_amt / pdf.avg_txn_amt
    assert (
        amount_ratio.mean(),
        amount_ratio.std(),
        pdf.transaction_amt.min(),
    ) == pytest.approx((1, 0.3, 1), abs=0.007)


def test_generation_is_independent_of_customer_partitioning(customers, population):
    repartitioned = synthetic.Population.of(customers.repartition(3, "avg_txn_amt"))
    assert_same_rows(
        synthetic.synth_transactions(repartitioned, 500),
        synthetic.synth_transactions(population, 500),
    )


def test_fraud_bursts_follow_expected_distributions(spark, customers, population):
    existing_df = transactions(
        spark, [txn("TXN1000001"), txn("TXN1000007"), txn("TXN" + "9" * 30)]
    )
    bursts_df = synthetic.fraud_bursts(population, existing_df, n_bursts=6_000)
    pdf = (
        bursts_df.join(customers.drop("product_line"), "customer_id")
        .toPandas()
        .sort_values(["burst_id", "step"])
    )
    assert (
        synthetic.append_bursts(existing_df, bursts_df)
        .select("transaction_id")
        .distinct()
        .count()
        == len(pdf) + 3
    )

    per_burst = pdf.groupby("burst_id")
    assert (
        list(per_burst.groups) == list(range(1, 6_001))
        and (per_burst.customer_id.nunique() == 1).all()
    )
    assert_shares(per_burst.size(), dict.fromkeys(range(2, 6), 1))
    assert_shares(
        per_burst.transaction_dt.first().dt.hour, dict(enumerate([3] * 5 + [1] * 19))
    )
    elapsed_minutes = (
        pdf.transaction_dt - per_burst.transaction_dt.transform("first")
    ).dt.total_seconds() / 60
    assert_shares((elapsed_minutes / pdf.step).dropna(), dict.fromkeys(range(1, 15), 1))
    assert_shares(pdf.merchant_category, category_weights(1))
    assert_shares(pdf.merchant_region, dict.fromkeys(synthetic.REGION_PERCENTAGES, 1))
    amount = pdf.transaction_amt
    amount_ratio = pdf.transaction_amt / pdf.avg_txn_amt
    pattern_masks = [
        amount.between(1, 5),
        amount.isin([100, 200, 500, 1000, 1500]),
        amount_ratio.between(3, 8.001),
    ]
    patterns = pd.Series(
        np.select(pattern_masks, ["micro", "round", "outlier"], "none")
    )
    assert_shares(patterns, {"micro": 30, "outlier": 40, "round": 30})


def test_seeded_source_has_expected_defect_counts_and_class_separation(
    customers, tmp_path
):
    gated_df = quality.gate(seed_source_folder(customers, tmp_path))
    expected_counts = [
        (quality.DUPLICATE_ID, 250),
        (quality.NULL_CATEGORY, 400),
        (quality.NEGATIVE_AMOUNT, 60),
    ]
    assert_same_rows(reason_counts(quality.quarantined(gated_df)), expected_counts)
    legitimate, fraud = class_separation(
        build_feature_table(quality.get_clean_rows(gated_df))
    ).collect()
    assert fraud.n / (legitimate.n + fraud.n) == pytest.approx(0.025, abs=0.002)
    assert legitimate[2:] == pytest.approx((0.021, 0.36, 3590, 0.053, 0.1125), rel=0.15)
    assert fraud[2:] == pytest.approx((1.45, 1.8, 970, 0.43, 0.75), rel=0.2)


def test_generates_no_rows_without_eligible_customers(spark, customers):
    empty_population = synthetic.Population.of(
        customers.withColumn("avg_txn_amt", lit(0.0))
    )
    assert synthetic.synth_transactions(empty_population).isEmpty()
    assert synthetic.fraud_bursts(empty_population, transactions(spark, [])).isEmpty()


def test_injected_duplicates_are_exact_copies(clean):
    duplicated_df = defects.inject_duplicates(clean)
    assert duplicated_df.count() == 1250
    assert_same_rows(duplicated_df.distinct(), clean)
    assert_same_rows(duplicated_df, defects.inject_duplicates(clean.repartition(3)))
    assert defects.inject_duplicates(clean, 5000).count() == 2000


def test_inject_bad_values_leaves_other_values_unchanged(clean):
    dirty_df = defects.inject_bad_values(clean)
    defect_counts_df = dirty_df.selectExpr(
        "count_if(merchant_category IS NULL)", "count_if(transaction_amt < 0)"
    )
    assert_same_rows(defect_counts_df, [(400, 60)])
    fixed_df = dirty_df.fillna({"merchant_category": "Grocery"}).withColumn(
        "transaction_amt", F.abs("transaction_amt")
    )
    assert_same_rows(fixed_df, clean)


def test_shuffle_rows_returns_all_rows_in_deterministic_uncorrelated_order(
    spark, awkward_source
):
    df = TRANSACTIONS.read(spark, awkward_source)
    shuffled_df = defects.shuffle_rows(df)
    assert_same_rows(shuffled_df.drop("shuffle_key"), df)
    assert_same_rows(shuffled_df, defects.shuffle_rows(df.repartition(5)))
    pdf = shuffled_df.toPandas().drop_duplicates()
    assert pdf.shuffle_key.is_monotonic_increasing and pdf.shuffle_key.is_unique
    ranks = pdf[["shuffle_key", "transaction_dt", "transaction_id"]].rank()
    assert (ranks.corr().shuffle_key.abs()[1:] < 5 / len(pdf) ** 0.5).all()
