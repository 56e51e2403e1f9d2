"""Tests for input validation, the raw zone, CSV exports and scratch storage."""

import csv
from pathlib import Path

import pytest

from cardsentry import schemas
from cardsentry.errors import IngestionConflictError, MissingDataError, SchemaError
from cardsentry.sources.csv_export import export_csv, read_export
from cardsentry.sources.inputs import read_validated
from cardsentry.sources.raw_zone import CUSTOMERS, TRANSACTIONS, RawZone
from cardsentry.sources.scratch import materialize, scratch_scope
from tests.builders import (
    EDGE_CASE_TEXTS,
    DST_GAP_HOUR,
    at,
    file_mtimes,
    transactions,
    txn,
    write_rows,
)
from tests.compare import assert_same_rows

ROWS = [
    txn("T1", "01-31 23:59:59.999999"),
    *[txn("T2", "02-01 00:00", merchant_category=None)] * 2,
]


@pytest.fixture
def raw(spark, tmp_path):
    raw = RawZone(spark, tmp_path)
    raw.land_transactions(transactions(spark, ROWS))
    raw.land_customers(transactions(spark, [{"customer_id": "C1"}], schemas.CUSTOMERS))
    return raw


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = transactions(spark, ROWS).selectExpr(
        "* EXCEPT (card_type, is_fraud)", "'no' AS is_fraud"
    )
    invalid_df.write.parquet(f"{tmp_path}/t")
    with pytest.raises(
        SchemaError,
        match="card_type should be string but is missing; is_fraud should be bigint",
    ):
        read_validated(spark, f"{tmp_path}/t", schemas.TRANSACTIONS)


def test_summary_and_manifest_match_files_on_disk(raw, tmp_path):
    file_sizes = [
        (str(path.relative_to(tmp_path)), path.stat().st_size)
        for path in file_mtimes(tmp_path)
    ]
    assert_same_rows(raw.manifest().select("key", "size_bytes"), file_sizes)
    partition_counts = [
        ("transactions", "2026_01", 1),
        ("transactions", "2026_02", 2),
        ("customers", "all", 1),
    ]
    assert_same_rows(
        raw.summary().select("dataset", "period", "n_rows"), partition_counts
    )
    totals_df = raw.summary().selectExpr("sum(n_files)", "sum(size_bytes)")
    assert_same_rows(
        totals_df, [(len(file_sizes), sum(size for _, size in file_sizes))]
    )


def test_ingestion_is_idempotent_and_adds_only_new_partitions(spark, raw, tmp_path):
    mtimes_before = file_mtimes(tmp_path)
    raw.land_transactions(transactions(spark, reversed(ROWS)))
    assert file_mtimes(tmp_path) == mtimes_before
    extended_df = transactions(spark, [*ROWS, txn("T3", DST_GAP_HOUR)])
    raw.land_transactions(extended_df)
    assert mtimes_before.items() < file_mtimes(tmp_path).items()
    assert_same_rows(raw.read(TRANSACTIONS), extended_df)


def test_new_customer_snapshot_supersedes_previous_without_modifying_its_files(
    spark, raw, tmp_path
):
    mtimes_before = file_mtimes(tmp_path)
    raw.land_customers(transactions(spark, [{"customer_id": "C1"}], schemas.CUSTOMERS))
    assert file_mtimes(tmp_path) == mtimes_before
    snapshot_rows = [
        {"customer_id": customer_id, "home_region": "West"}
        for customer_id in ("C1", "C2")
    ]
    snapshot_df = transactions(spark, snapshot_rows, schemas.CUSTOMERS)
    raw.land_customers(snapshot_df)
    assert mtimes_before.items() < file_mtimes(tmp_path).items()
    assert_same_rows(raw.read(CUSTOMERS), snapshot_df)


def test_ingestion_rejects_different_rows_for_existing_partition(spark, raw):
    with pytest.raises(IngestionConflictError, match="2026_02"):
        raw.land_transactions(transactions(spark, ROWS[:2]))


def test_partially_written_partition_is_not_treated_as_ingested(spark, raw, tmp_path):
    march_rows = [txn("T3", "03-01 10:00"), txn("T4", "03-02 10:00")]
    orphan_file = (
        tmp_path
        / "raw/transactions/period=2026_03/version=v00000003-stopped/part-0.parquet"
    )
    write_rows(orphan_file, march_rows[:1], schemas.TRANSACTIONS)
    with pytest.raises(MissingDataError, match="2026_03"):
        raw.read(TRANSACTIONS, "2026_03")
    raw.land_transactions(transactions(spark, march_rows))
    assert_same_rows(raw.read(TRANSACTIONS, "2026_03"), transactions(spark, march_rows))


def test_reading_one_month_prunes_other_partitions(raw):
    assert all(
        "period=2026_02" in path
        for path in raw.read(TRANSACTIONS, "2026_02").inputFiles()
    )


def test_deliveries_are_ingested_once_and_separately_from_history(spark, raw):
    late_df = transactions(
        spark,
        [txn("LATE", "01-05 10:00", delivered_at=at("04-01 06:00"))],
        schemas.DELIVERIES,
    )
    raw.land_deliveries(late_df)
    raw.land_deliveries(late_df)
    raw.land_transactions(transactions(spark, ROWS))
    assert (raw.history().count(), raw.read(TRANSACTIONS).count()) == (3, 4)
    with pytest.raises(IngestionConflictError, match="2026-04-01 06:00"):
        raw.land_deliveries(late_df.replace("LATE", "SECOND FILE"))


def test_csv_export_preserves_edge_case_text_for_spark_and_other_readers(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        "\\",
        "#1",
        "\t",
        " , ",
        "﻿x",
        "x" * 70_000,
    ]
    rows = [
        txn(text or "T", "03-08 02:30:00.000001", merchant_category=text)
        for text in texts
    ]
    export_csv(transactions(spark, rows * 2), tmp_path, "export")
    export_csv(transactions(spark, rows), tmp_path, "export")

    expected = [
        (row | {"merchant_category": row["merchant_category"] or None}).values()
        for row in rows
    ]
    assert_same_rows(
        read_export(spark, tmp_path, "export", schemas.TRANSACTIONS), expected
    )
    records = []
    for path in (tmp_path / "export").rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [
                (record["transaction_dt"], record["merchant_category"])
                for record in csv.DictReader(file)
            ]
    assert_same_rows(
        records, [("2026-03-08 02:30:00.000001", text or "") for text in texts]
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
        assert str(scoped_file).startswith(
            spark.conf.get("spark.checkpoint.dir", "/").removeprefix("file://")
        )
    assert not scoped_file.exists() and unscoped_df.count() == 3
