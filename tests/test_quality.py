"""Tests for the data quality gate and its audits, using hand-computed expected results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from cardsentry import tables
from cardsentry.errors import ReconciliationError
from cardsentry.operators import audits, quality
from cardsentry.operators.quality import DUPLICATE_ID, NEGATIVE_AMOUNT, NULL_CATEGORY
from cardsentry.plans.layers import run_quality_gate, write_clean_and_quarantine
from cardsentry.queries.quality_sql import QUALITY_GATE
from cardsentry.sources.inputs import TRANSACTIONS
from cardsentry.sources.raw_zone import RawZone
from cardsentry.sources.scratch import materialize
from cardsentry.sources.warehouse import Warehouse
from tests.builders import transactions, txn
from tests.compare import assert_matches_sql, assert_same_rows
from tests.work import measured

CASES = [
    (txn("T1"), []),
    (txn("T1"), [DUPLICATE_ID]),
    (txn("T2", "06-01 11:00"), [DUPLICATE_ID]),
    (txn("T2", merchant_category=None), [NULL_CATEGORY]),
    (
        txn("T3", merchant_category=None, transaction_amt=-5.0),
        [NULL_CATEGORY, NEGATIVE_AMOUNT],
    ),
    (txn("T4", merchant_category="", transaction_amt=0.0), []),
    (txn("T5", transaction_amt=None), []),
    (
        txn("T6", merchant_category=None, transaction_amt=-7.0),
        [DUPLICATE_ID, NULL_CATEGORY, NEGATIVE_AMOUNT],
    ),
    (txn("T6", transaction_amt=7.0), []),
    (txn("T7", card_type=None), [DUPLICATE_ID]),
    (txn("T7", card_type="\U0001f6d2"), [DUPLICATE_ID]),
    (txn("T7", card_type="Ｋ"), []),
]


@pytest.fixture
def staged(spark):
    return transactions(spark, [row for row, _ in CASES])


def test_gate_assigns_failure_reasons_to_each_row(staged):
    assert_same_rows(
        quality.gate(staged).drop("is_clean"),
        [(*row.values(), reasons) for row, reasons in CASES],
    )


def test_clean_rows_returns_only_rows_that_pass_the_gate(staged):
    assert_same_rows(
        quality.clean_rows(staged),
        [row.values() for row, reasons in CASES if not reasons],
    )


def test_gate_matches_sql_when_duplicate_ids_exceed_broadcast_limit(
    spark, nothing_fits_a_broadcast, awkward_source
):
    staged_df = TRANSACTIONS.read(spark, awkward_source)
    assert quality.split_duplicates(staged_df)[0].isEmpty()
    df = quality.union_with_failure_reasons(
        quality.clean_rows(staged_df), quality.quarantined(quality.gate(staged_df))
    )
    assert_matches_sql(df, QUALITY_GATE, awkward_source)


@pytest.fixture
def pairs(spark):
    base_df = transactions(spark, [txn("T")]).withColumn(
        "n", expr("explode(sequence(0, 39999))")
    )
    return materialize(
        base_df.withColumn("transaction_id", expr("string(n DIV 2)")).drop("n")
    )


def test_gate_shuffles_and_writes_each_row_once(spark, pairs, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with measured(spark) as metrics:
        write_clean_and_quarantine(warehouse, pairs)
    assert metrics["wrote"] == 40_000 and metrics["shuffled"] < 41_000
    assert (
        warehouse.read(tables.CLEAN).count()
        == warehouse.read(tables.QUARANTINE).count()
        == 20_000
    )


def test_id_sample_detects_too_many_duplicates_to_broadcast(spark, pairs, monkeypatch):
    monkeypatch.setattr(quality, "TRIAL_FROM_BYTES", 0)
    monkeypatch.setattr(quality, "MAX_BROADCAST_ROWS", 1_000)
    with measured(spark) as metrics:
        assert quality.split_duplicates(pairs).counts is None
    assert 0 < metrics["shuffled"] < 100


def test_custom_rules_are_reported_and_break_deduplication_ties(spark):
    rules = quality.VALUE_RULES | {
        "too_far": lambda: col("merchant_distance_miles") > 5000
    }
    rows = [
        txn("T1", card_type="A", merchant_distance_miles=9000.0),
        txn("T1", merchant_distance_miles=None),
    ]
    gated_df = quality.gate(transactions(spark, rows), rules)
    assert_same_rows(
        gated_df.select("card_type", "failure_reasons"),
        [("A", [DUPLICATE_ID, "too_far"]), ("Debit", [])],
    )


def test_gate_writes_clean_and_quarantine_tables_and_logs_counts(
    spark, staged, tmp_path, caplog
):
    caplog.set_level("INFO", "cardsentry")
    _, quarantine_df = run_quality_gate(Warehouse(spark, tmp_path), staged)
    output_dirs = sorted(path.name for path in tmp_path.iterdir())
    assert output_dirs == [
        "_commits",
        "dq_clean_transactions",
        "dq_quarantine_transactions",
    ]
    assert "total=12, clean=5, quarantined=7" in caplog.text
    assert_same_rows(
        audits.reason_breakdown(quarantine_df),
        [(DUPLICATE_ID, 5, 1), (NULL_CATEGORY, 3, 2), (NEGATIVE_AMOUNT, 2, 3)],
    )


def test_reconciliation_fails_on_one_cent_mismatch(spark):
    staged_df = transactions(spark, [txn("T1")])
    mart_df = transactions(spark, [txn("T1", transaction_amt=9.99)]).withColumn(
        "lr_flagged", lit(0)
    )
    with pytest.raises(ReconciliationError, match="999"):
        audits.reconcile_layers(staged_df, transactions(spark, []), mart_df)


def test_alert_lineage_links_only_unmodified_rows_to_raw_records(
    spark, staged, tmp_path
):
    raw = RawZone(spark, tmp_path)
    raw.land_transactions(staged)
    mart_rows = {
        row["transaction_id"]: row for row, reasons in CASES if not reasons
    } | {"T3": txn("T3")}
    mart_df = transactions(spark, mart_rows.values()).selectExpr(
        "*", "1D AS lr_fraud_score", "1 AS lr_flagged"
    )
    lineage = {
        entry.transaction_id: entry
        for entry in audits.alert_lineage(mart_df, raw.located()).collect()
    }

    assert lineage.pop("T3").raw_file is None
    assert [
        lineage[txn_id].quarantined_copies for txn_id in ("T1", "T4", "T5", "T6", "T7")
    ] == [1, 0, 0, 1, 2]
    for txn_id, entry in lineage.items():
        assert (
            pq.ParquetFile(tmp_path / entry.raw_file).read().to_pylist()[entry.raw_row]
            == mart_rows[txn_id]
        )


def test_gate_write_shuffles_only_hashes_of_unique_rows_when_duplicates_are_rare(
    spark, tmp_path
):
    base_df = transactions(spark, [txn("T")]).withColumn(
        "n", expr("explode(sequence(0, 19999))")
    )
    wide_columns = {
        "transaction_id": expr("string(n % 19990)"),
        "card_type": expr("sha2(string(n), 512)"),
    }
    warehouse = Warehouse(spark, tmp_path)
    staged_df = materialize(base_df.withColumns(wide_columns).drop("n"))
    with measured(spark) as metrics:
        write_clean_and_quarantine(warehouse, staged_df)
    assert metrics["shuffles"] < 20 * 20_000
    assert (
        warehouse.read(tables.CLEAN).count(),
        warehouse.read(tables.QUARANTINE).count(),
    ) == (19_990, 10)


def test_rare_duplicates_are_split_out_even_when_ids_exceed_broadcast_limit(
    spark, nothing_fits_a_broadcast
):
    base_df = transactions(spark, [txn("T")]).withColumn(
        "n", expr("explode(sequence(0, 19999))")
    )
    staged_df = materialize(
        base_df.withColumn(
            "transaction_id", expr("nullif(string(n % 19800), '0')")
        ).drop("n")
    )
    with measured(spark) as metrics:
        assert quality.clean_rows(staged_df).count() == 19_800
    assert metrics["shuffled"] < 1.2 * 20_000
    duplicate_ids = [(None,), *((str(n),) for n in range(1, 200))]
    assert_same_rows(
        quality.quarantined(quality.gate(staged_df)).select("transaction_id"),
        duplicate_ids,
    )


def test_id_count_on_large_table_uses_more_tasks_and_preaggregates_hot_keys(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.cardsentry.minSliceRows", "2000")
    session.conf.set("spark.cardsentry.maxTaskRows", "1000")
    monkeypatch.setattr(quality, "SPREAD_FROM_BYTES", 0)
    ids_df = session.range(24_000).selectExpr(
        "IF(id < 12000, string(id % 11000), 'HOT') AS transaction_id"
    )
    with measured(session) as metrics:
        counts_df = quality.split_duplicates(ids_df).counts
    assert len(counts_df.inputFiles()) >= 24 and metrics["shuffled"] < 14_000
    assert_same_rows(counts_df.select("count"), [(2,)] * 1_000 + [(12_000,)])
