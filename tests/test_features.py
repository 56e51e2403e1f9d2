"""Tests for feature values at window boundaries and for the physical plan."""

import re
from datetime import timedelta

import pytest

from cardsentry.operators import features
from cardsentry.operators.preparation import impute
from cardsentry.sources.inputs import TRANSACTIONS
from tests.builders import DST_GAP_HOUR, transactions, txn
from tests.compare import assert_same_rows

# Input: transaction ID (its first letter is the customer ID), timestamp, amount.
# Expected: 1-hour count, 24-hour count, gap in minutes, prior mean, z-score, late-night flag.
WORKED_EXAMPLES = [
    ("A1", "06-01 04:59:59", 10.0, 0, 0, None, None, -1.388730, 1),
    ("A2", "06-01 05:00:01", 20.0, 1, 1, 1, 10.0, -0.925820, 0),
    ("A3", "06-01 06:00:01", 30.0, 2, 3, 60, 15.0, -0.462910, 0),
    ("A4", "06-01 06:00:01", 40.0, 2, 3, 0, 20.0, 0.0, 0),
    ("A5", "06-01 07:00:02", 50.0, 0, 4, 60, 25.0, 0.462910, 0),
    ("A6", "06-02 05:00:01", 60.0, 0, 4, 1320, 30.0, 0.925820, 0),
    ("A7", "06-04 00:00:00", 70.0, 0, 0, 2580, 40.0, 1.388730, 1),
    ("B1", "06-01 12:00:00", 25.0, 0, 0, None, None, None, 0),
    ("C1", "06-01 23:59:00", 5.0, 0, 0, None, None, None, 0),
    ("C2", "06-02 00:00:00", 5.0, 1, 1, 1, 5.0, None, 1),
]


@pytest.fixture
def worked(spark):
    rows = [
        txn(txn_id, time, customer_id=txn_id[0], transaction_amt=amount)
        for txn_id, time, amount, *_ in WORKED_EXAMPLES
    ]
    return features.build_feature_table(transactions(spark, reversed(rows)))


def test_features_match_worked_examples(worked):
    result = (
        worked.orderBy("transaction_id")
        .select(*features.HISTORY_FEATURES, "is_late_night")
        .collect()
    )
    assert [tuple(row) for row in result] == [
        pytest.approx(case[3:], abs=1e-6) for case in WORKED_EXAMPLES
    ]


def test_impute_fills_neutral_values_and_is_idempotent(worked):
    imputed_df = impute(worked)
    single_txn_df = imputed_df.where("transaction_id = 'B1'").select(
        features.GAP_COL, features.ROLLING_AVERAGE_COL, features.ZSCORE_COL
    )
    assert_same_rows(single_txn_df, [(2580, 25.0, 0.0)])
    assert_same_rows(impute(imputed_df), imputed_df)


def test_dst_gap_does_not_affect_time_features(spark):
    rows = [
        txn(f"T{hours}", DST_GAP_HOUR + timedelta(hours=hours, minutes=-30))
        for hours in range(3)
    ]
    result_df = features.build_feature_table(transactions(spark, rows)).select(
        "txns_last_1hr", features.GAP_COL
    )
    assert_same_rows(result_df, [(0, None), (1, 60), (1, 60)])


def test_point_in_time_zscore_is_exact_for_large_and_close_amounts(spark):
    amounts = [1e9, 1e9 + 0.02, 1e9 + 0.04, 1e9 + 0.06]
    rows = [
        txn(f"T{day}", f"06-0{day + 1} 10:00", transaction_amt=amount)
        for day, amount in enumerate(amounts)
    ]
    features_df = features.with_history(
        transactions(spark, rows), features.POINT_IN_TIME_FEATURES
    )
    assert_same_rows(
        features_df.select("n_prior", "zscore"),
        [(0, None), (1, None), (2, 3 / 2**0.5), (3, 2.0)],
    )


def test_unsliced_features_share_one_shuffle_and_one_sort(spark, small_source, capsys):
    features.build_feature_table(TRANSACTIONS.read(spark, small_source)).explain()
    operators = re.findall(r"- (\w+)", capsys.readouterr().out)
    assert (
        operators.count("Exchange"),
        operators.count("Sort"),
        operators.count("FileScan"),
    ) == (1, 1, 1)


def test_sliced_features_stay_parallel_and_in_the_jvm(
    spark, small_slices, awkward_source, capsys
):
    features.build_feature_table(TRANSACTIONS.read(spark, awkward_source)).explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|Python|SortMergeJoin", plan
    )
    assert plan.count("BroadcastHashJoin") == 1
