"""Tests that incremental updates to stored layers match a full rebuild."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, expr, lit, sha2

from cardsentry import schemas, tables
from cardsentry.operators.alert_history import build_alert_intervals
from cardsentry.operators.bloom import apply_bloom_filter
from cardsentry.operators.features import ZSCORE_COL, build_feature_table
from cardsentry.operators.logistic import Scorecard
from cardsentry.operators.mart import mart_from_clean, mart_from_features
from cardsentry.operators.quality import (
    clean_rows,
    gate,
    quarantined,
    union_with_failure_reasons,
)
from cardsentry.plans.backfill import backfill_month
from cardsentry.plans.layers import run_quality_gate, store_mart
from cardsentry.queries.upstream import BASELINE_SCORECARD, build_history_warehouse
from cardsentry.sources.inputs import DELIVERIES, TRANSACTIONS
from cardsentry.sources.scratch import materialize, materialize_with_counts
from cardsentry.sources.warehouse import Change, Warehouse
from tests.builders import at, file_mtimes, create_df, transactions, txn
from tests.compare import assert_same_rows
from tests.work import measured

HISTORY = [
    txn("SAME", "01-10 10:00"),
    txn("REPAIRED", "01-31 23:30", merchant_category=None),
    txn("BROKEN", "02-01 00:10", transaction_amt=70.0),
    txn("MOVED", "02-01 00:20", transaction_amt=20.0),
    txn("WITNESS", "02-01 00:25", transaction_amt=35.0),
    txn("BYSTANDER", "03-01 10:00", customer_id="C3"),
]
DELIVERED = [
    txn("SAME", "01-10 10:00"),
    txn("REPAIRED", "01-31 23:30"),
    txn("BROKEN", "01-20 10:00", transaction_amt=-70.0),
    txn("MOVED", "01-25 10:00", customer_id="C2"),
]
LOOKAHEAD_MODEL = Scorecard(0.0, {ZSCORE_COL: 1.0, "txns_last_1hr": 1.0})


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    clean_df, _ = run_quality_gate(warehouse, transactions(spark, HISTORY))
    features_df = warehouse.replace(tables.FEATURES, build_feature_table(clean_df))
    store_mart(
        warehouse, mart_from_features(features_df, LOOKAHEAD_MODEL), LOOKAHEAD_MODEL
    )
    return warehouse


@pytest.fixture
def delivery(spark):
    return transactions(
        spark,
        [row | {"delivered_at": at("04-01 06:00")} for row in DELIVERED],
        schemas.DELIVERIES,
    )


@pytest.mark.parametrize("model", [BASELINE_SCORECARD, LOOKAHEAD_MODEL])
def test_backfill_reads_other_months_without_rewriting_them(
    spark, warehouse, tmp_path, model
):
    def get_other_month_mtimes():
        return {
            path: mtime
            for path, mtime in file_mtimes(tmp_path).items()
            if "2026_02" not in str(path)
        }

    store_mart(
        warehouse, mart_from_features(warehouse.read(tables.FEATURES), model), model
    )
    mtimes_before = get_other_month_mtimes()
    staged_df = transactions(spark, HISTORY + DELIVERED)
    expected = (
        mart_from_clean(clean_rows(staged_df), model)
        .where("transaction_id = 'WITNESS'")
        .collect()
    )
    assert expected[0].txns_last_1hr == 1
    for _ in range(2):
        assert_same_rows(
            backfill_month(warehouse, staged_df, "2026_02", model), expected
        )
    assert get_other_month_mtimes() == mtimes_before


def unrelated_customer_rows(spark, n_rows: int):
    """Return one transaction for each of ``n_rows`` customers unaffected by any delivery."""
    df = transactions(spark, [txn("U", "02-01 00:15")]).withColumn(
        "n", expr(f"explode(sequence(1, {n_rows}))")
    )
    return df.withColumns(
        dict.fromkeys(("transaction_id", "customer_id"), expr("concat('U', n)"))
    ).drop("n")


def test_storing_mart_with_features_needs_no_extra_shuffle(spark, tmp_path):
    unrelated_customer_rows(spark, 5_000).write.parquet(TRANSACTIONS.path(tmp_path))
    with measured(spark) as metrics:
        warehouse = build_history_warehouse(
            spark, tmp_path, tables.CLEAN, tables.FEATURES, tables.MART
        )
    assert metrics["shuffled"] < 2.5 * 5_000
    assert_same_rows(
        warehouse.read(tables.MART),
        mart_from_clean(warehouse.read(tables.CLEAN), BASELINE_SCORECARD),
    )


def test_merge_collects_bloom_filter_of_delivered_ids_once(
    spark, nothing_fits_a_broadcast, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    run_quality_gate(
        warehouse,
        unrelated_customer_rows(spark, 1_000).union(
            unrelated_customer_rows(spark, 500)
        ),
    )
    ids_df = materialize(
        spark.range(2, 1_200_000, 2).selectExpr("concat('U', id) AS transaction_id")
    )
    with measured(spark) as single_filter_metrics:
        apply_bloom_filter(warehouse.read(tables.CLEAN), ids_df, ids_df.columns).count()
    with measured(spark) as metrics:
        match_counts = [
            warehouse.read(table, matching=ids_df).count()
            for table in (tables.CLEAN, tables.QUARANTINE)
        ]
    assert match_counts == [500, 250]
    assert metrics["results"] < 2 * single_filter_metrics["results"]


def test_alert_search_does_not_shuffle_region_column(spark):
    long_region = concat(
        *(sha2(concat("transaction_id", lit(salt)), 512) for salt in "abcd")
    )
    non_alert_df = unrelated_customer_rows(spark, 3_000).withColumn(
        "merchant_region", long_region
    )
    history_df = materialize(
        non_alert_df.union(transactions(spark, [txn("ALERT", transaction_amt=9_000.0)]))
    )
    with measured(spark) as metrics:
        intervals_df = build_alert_intervals(
            history_df, transactions(spark, [], schemas.DELIVERIES), BASELINE_SCORECARD
        )
        assert_same_rows(intervals_df.select("transaction_id", "spell"), [("ALERT", 1)])
    assert metrics["shuffles"] < 200 * 3_000


def test_large_lookup_and_delete_key_sets_are_not_broadcast(spark, tmp_path):
    customer_id = expr("IF(id = 0, NULL, md5(string(id)))")
    template_df = build_feature_table(transactions(spark, [txn("T", "02-01 00:15")]))
    df = materialize(
        spark.range(4_000).crossJoin(template_df).withColumn("customer_id", customer_id)
    )
    keys_df = materialize(
        spark.range(0, 500_000, 2).select(customer_id.alias("customer_id"))
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace(tables.FEATURES, df.union(df))
    with measured(spark) as lookup_metrics:
        matched_df = materialize(warehouse.read(tables.FEATURES, matching=keys_df))
    assert_same_rows(matched_df, df.union(df).where("id % 2 = 0").drop("id"))

    delete_keys_df = keys_df.crossJoin(template_df.select("transaction_dt"))
    warehouse.commit([Change(tables.FEATURES, df.where("id % 4 = 0"), delete_keys_df)])
    with measured(spark) as read_metrics:
        remaining_df = materialize(warehouse.read(tables.FEATURES))
    assert_same_rows(
        remaining_df,
        df.union(df).where("id % 2 = 1").union(df.where("id % 4 = 0")).drop("id"),
    )
    assert (
        lookup_metrics["results"] < 6 * 250_000
        and read_metrics["results"] < 6 * 250_000
    )


def test_materialize_with_counts_returns_total_and_matching_counts(spark):
    df = create_df(spark, "n long", [(None,), (1,), (1,), (0,)])
    assert materialize_with_counts(df, col("n") > 0)[1:] == (4, 2)
    assert materialize_with_counts(df.limit(0), col("n") > 0)[1:] == (0, 0)
