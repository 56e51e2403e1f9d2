"""Tests for warehouse tables: overwrites, atomic updates, physical deletes and compaction."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    raise_error,
    regexp_extract,
    sequence,
    sha2,
)

from cardsentry import tables
from cardsentry.errors import MissingDataError
from cardsentry.operators import joins
from cardsentry.session import MAX_CONCURRENT_WRITERS
from cardsentry.sources.files import Folder
from cardsentry.sources.listings import TableSnapshot, SnapshotLog
from cardsentry.sources.raw_zone import RawZone
from cardsentry.sources.warehouse import Change, Warehouse
from tests.builders import file_mtimes, create_df, transactions, txn
from tests.compare import assert_same_rows
from tests.work import measured

CLEAN = tables.CLEAN
STAGED = tables.STAGED_TRANSACTIONS
ROWS = [
    txn("JAN", "01-31 23:59:59.999999"),
    txn("FEB1", "02-01 00:00"),
    txn("FEB2", "02-02 00:00", customer_id="C2"),
]


def ids(df) -> list[str]:
    return sorted(row.transaction_id for row in df.collect())


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "card_type", raise_error(lit("made to fail")).cast("string")
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace(CLEAN, transactions(spark, ROWS))
    return warehouse


def upsert_row(warehouse: Warehouse, row: dict) -> None:
    existing_df = warehouse.read(CLEAN).where(
        col("transaction_id") == row["transaction_id"]
    )
    warehouse.commit(
        [Change(CLEAN, transactions(warehouse.spark, [row]), removed=existing_df)]
    )


def test_replace_discards_previous_rows_and_updates(spark, warehouse):
    upsert_row(warehouse, txn("JAN", "03-01 10:00"))
    assert_same_rows(
        warehouse.replace(CLEAN, transactions(spark, ROWS[:1])), [ROWS[0].values()]
    )
    assert warehouse.replace(CLEAN, transactions(spark, [])).isEmpty()


def test_partially_written_table_is_not_readable(spark, warehouse):
    with pytest.raises(PySparkException, match="made to fail"):
        warehouse.replace(STAGED, with_failing_column(transactions(spark, ROWS)))
    assert not warehouse.is_complete(STAGED)
    with pytest.raises(MissingDataError):
        warehouse.read(STAGED)


def test_failed_replace_preserves_existing_table(spark, warehouse):
    with pytest.raises(PySparkException, match="made to fail"):
        warehouse.replace(CLEAN, with_failing_column(transactions(spark, ROWS[:1])))
    assert ids(warehouse.read(CLEAN)) == ["FEB1", "FEB2", "JAN"]


@pytest.mark.parametrize(
    "job, remaining",
    [
        (
            lambda warehouse: warehouse.replace(
                CLEAN, transactions(warehouse.spark, ROWS[:1])
            ),
            ["JAN"],
        ),
        (
            lambda warehouse: warehouse.replace_period(
                CLEAN, "2026_02", transactions(warehouse.spark, [])
            ),
            ["JAN"],
        ),
        (
            lambda warehouse: warehouse.delete_where(CLEAN, col("customer_id") == "C1"),
            ["FEB2"],
        ),
        (lambda warehouse: warehouse.expire(CLEAN, date(2026, 2, 2)), ["FEB2"]),
        (lambda warehouse: warehouse.compact(CLEAN), ["FEB1", "FEB2", "JAN"]),
    ],
    ids=["replace", "backfill", "erase", "expire", "compact"],
)
def test_failed_commit_marker_write_leaves_table_unchanged_and_retry_succeeds(
    warehouse, monkeypatch, job, remaining
):
    def simulate_torn_marker_write(folder, name, text=""):
        is_marker = folder.path.endswith("_commits")
        folder.write_bytes(name, b"" if is_marker else text.encode())
        if is_marker:
            raise OSError("stopped by the test")

    upsert_row(warehouse, ROWS[1])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(Folder, "write_text", simulate_torn_marker_write)
        job(warehouse)
    assert ids(warehouse.read(CLEAN)) == ["FEB1", "FEB2", "JAN"]
    job(warehouse)
    assert ids(warehouse.read(CLEAN)) == remaining


def test_expire_reads_only_boundary_partition_and_applies_to_later_commits(
    spark, warehouse
):
    warehouse.commit(
        [
            Change(
                CLEAN,
                transactions(
                    spark, [txn(f"OLD{n}", "01-05 10:00") for n in range(500)]
                ),
            )
        ]
    )
    with measured(spark) as metrics:
        warehouse.expire(CLEAN, date(2026, 2, 2))
    assert metrics["read"] <= 4 and warehouse.count_file_rows(CLEAN) == 1
    warehouse.commit([Change(CLEAN, transactions(spark, [*ROWS[:2], txn("NEW")]))])
    assert ids(warehouse.read(CLEAN)) == ["FEB2", "NEW"]


def test_snapshot_log_finds_latest_commit_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    snapshot_log = SnapshotLog(Folder(spark, tmp_path))
    monkeypatch.delattr(Folder, "list")
    for version in range(20):
        snapshot_log.commit({"table": TableSnapshot(version, [f"part{version}"])})
        assert snapshot_log.current("table").rows == [f"part{version}"]


def test_multi_table_commit_is_atomic(spark, warehouse, tmp_path):
    warehouse.create(STAGED)
    added_df = transactions(spark, [txn("NEW")])
    valid_change = Change(CLEAN, added_df, removed=warehouse.read(CLEAN))
    with pytest.raises(PySparkException, match="made to fail"):
        warehouse.commit(
            [valid_change, Change(STAGED, with_failing_column(added_df))], "doomed"
        )
    warehouse.commit([Change(STAGED, added_df)], "next")
    assert (warehouse.has_committed("doomed"), warehouse.has_committed("next")) == (
        False,
        True,
    )
    assert ids(warehouse.read(CLEAN)) == ["FEB1", "FEB2", "JAN"]
    warehouse.compact(CLEAN)
    assert ids(spark.read.parquet(str(tmp_path / CLEAN.name))) == [
        "FEB1",
        "FEB2",
        "JAN",
    ]


def test_upserts_only_add_files_and_compaction_produces_plain_parquet(
    spark, warehouse, tmp_path
):
    mtimes_before = file_mtimes(tmp_path)
    latest_row = txn("JAN", "01-15 10:00", transaction_amt=3.0)
    for row in (txn("JAN", "02-10 10:00"), latest_row):
        upsert_row(warehouse, row)
    assert mtimes_before.items() <= file_mtimes(tmp_path).items()
    expected = [row.values() for row in (latest_row, *ROWS[1:])]
    assert_same_rows(warehouse.read(CLEAN), expected)

    warehouse.compact(CLEAN)
    assert len(warehouse.folders(CLEAN)) == 2
    assert_same_rows(warehouse.read(CLEAN), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / CLEAN.name)).drop("period", "version"),
        expected,
    )
    upsert_row(warehouse, ROWS[0])
    assert_same_rows(warehouse.read(CLEAN), [row.values() for row in ROWS])


def test_tombstones_do_not_apply_to_rows_added_in_same_commit(warehouse):
    for amount in range(8):
        upsert_row(warehouse, ROWS[0] | {"transaction_amt": float(amount)})
        assert ids(warehouse.read(CLEAN, periods=["2026_01"])) == ["JAN"]


def test_delete_does_not_restore_previous_row_version(spark, warehouse):
    upsert_row(warehouse, txn("JAN", "01-10 10:00", customer_id="C2"))
    warehouse.delete_matching(CLEAN, create_df(spark, "customer_id string", [("C2",)]))
    assert ids(warehouse.read(CLEAN)) == ["FEB1"]


def test_delete_rewrites_only_affected_partitions(warehouse, tmp_path):
    january_mtimes = file_mtimes(tmp_path / CLEAN.name / "period=2026_01")
    warehouse.delete_where(CLEAN, expr("nullif(transaction_id, 'FEB1') = 'FEB2'"))
    assert ids(warehouse.read(CLEAN)) == ["FEB1", "JAN"]
    assert january_mtimes == file_mtimes(tmp_path / CLEAN.name / "period=2026_01")


def test_delete_keeps_folders_from_earlier_runs_and_reports_them_as_obsolete(
    warehouse, tmp_path, start_another_run
):
    mtimes_before, [february_folder] = file_mtimes(tmp_path), warehouse.folders(
        CLEAN, ["2026_02"]
    )
    start_another_run()
    upsert_row(warehouse, ROWS[1])
    warehouse.delete_where(CLEAN, col("customer_id") == "C2")
    assert ids(warehouse.read(CLEAN)) == ["FEB1", "JAN"]
    assert mtimes_before.items() <= file_mtimes(tmp_path).items()
    assert [folder.path for folder in warehouse.obsolete(CLEAN)] == [
        str(tmp_path / CLEAN.name / february_folder)
    ]


def test_replace_period_can_leave_partition_empty(spark, warehouse):
    upsert_row(warehouse, txn("FEB1", "02-20 10:00"))
    assert ids(
        warehouse.replace_period(CLEAN, "2026_02", transactions(spark, ROWS[:2]))
    ) == ["FEB1"]
    assert warehouse.replace_period(
        CLEAN, "2026_02", transactions(spark, ROWS[:1])
    ).isEmpty()
    assert ids(warehouse.read(CLEAN)) == ["JAN"]


BY_CUSTOMER = replace(CLEAN, name="by_customer", key=("customer_id",), is_unique=False)


@pytest.fixture
def swept(spark, tmp_path):
    """Build a table with three delete commits: one month of C2, all of C1 and the null customer, then all of GONE."""
    warehouse = Warehouse(spark, tmp_path)
    extra_rows = [
        txn("NULL", "03-01 10:00", customer_id=None),
        txn("LAST", "04-01 10:00", customer_id="GONE"),
    ]
    may_row = txn("MAY", "05-01 10:00", customer_id="C2")
    warehouse.replace(
        BY_CUSTOMER, transactions(spark, [*ROWS, ROWS[0], *extra_rows, may_row])
    )
    for added_rows, removed_df in [
        ([], transactions(spark, [may_row])),
        (
            [txn("NEW", "02-03 10:00")],
            create_df(spark, "customer_id string", [("C1",), (None,)]),
        ),
        ([], create_df(spark, "customer_id string", [("GONE",), ("GONE",)])),
    ]:
        warehouse.commit(
            [Change(BY_CUSTOMER, transactions(spark, added_rows), removed_df)]
        )
    return warehouse


@pytest.mark.parametrize("short_list_rows", [0, joins.SHORT_LIST_ROWS])
def test_tombstones_without_timestamp_apply_to_all_partitions(
    swept, tmp_path, monkeypatch, short_list_rows
):
    monkeypatch.setattr(joins, "SHORT_LIST_ROWS", short_list_rows)
    assert (
        ids(swept.read(BY_CUSTOMER))
        == ids(swept.read(BY_CUSTOMER, periods=["2026_02"]))
        == ["FEB2", "NEW"]
    )
    swept.compact(BY_CUSTOMER)
    assert (
        ids(swept.read(BY_CUSTOMER)) == ["FEB2", "NEW"]
        and swept.count_file_rows(BY_CUSTOMER) == 2
    )
    assert not file_mtimes(tmp_path / BY_CUSTOMER.name / "_removed")


def test_deleting_customer_also_purges_id_from_tombstones(spark, swept, tmp_path):
    february_mtimes = file_mtimes(tmp_path / BY_CUSTOMER.name / "period=2026_02")
    swept.delete_matching(
        BY_CUSTOMER, create_df(spark, "customer_id string", [("GONE",)])
    )
    assert ids(swept.read(BY_CUSTOMER)) == ["FEB2", "NEW"]
    assert february_mtimes == file_mtimes(
        tmp_path / BY_CUSTOMER.name / "period=2026_02"
    )
    assert all(
        "GONE" not in pq.ParquetFile(path).read()["customer_id"].to_pylist()
        for path in file_mtimes(tmp_path)
    )


def test_replace_period_preserves_tombstones_for_other_partitions(spark, swept):
    swept.replace_period(BY_CUSTOMER, "2026_01", transactions(spark, ROWS))
    assert ids(swept.read(BY_CUSTOMER)) == ["FEB2", "JAN", "NEW"]


def generate_transactions(spark, n_rows: int):
    """Generate transactions with distinct IDs, spread over twelve months."""
    base_df = transactions(spark, [txn("T")]).withColumn(
        "n", explode(sequence(lit(1), lit(n_rows)))
    )
    event_time = expr("transaction_dt + make_ym_interval(0, n % 12)")
    return base_df.withColumns(
        {"transaction_id": expr("concat('T', n)"), "transaction_dt": event_time}
    ).drop("n")


def test_compaction_shuffles_full_rows_once_and_only_for_old_data(
    spark, nothing_fits_a_broadcast, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    padding = concat(
        *(sha2(concat("transaction_id", lit(salt)), 512) for salt in "abcdefgh")
    )
    df = generate_transactions(spark, 2_000).withColumn("card_type", padding)
    warehouse.commit([Change(CLEAN, df, removed=warehouse.replace(CLEAN, df))])
    with measured(spark) as metrics:
        warehouse.compact(CLEAN)
    assert metrics["shuffles"] < 1.5 * 2_000 * 1_024
    assert_same_rows(warehouse.read(CLEAN), df)


def test_stored_tables_are_smaller_than_default_parquet(spark, tmp_path):
    df = generate_transactions(spark, 50_000)
    Warehouse(spark, tmp_path / "stored").replace(CLEAN, df)
    df.select("*", CLEAN.period()).write.partitionBy("period").parquet(
        str(tmp_path / "plain")
    )
    stored, plain = (
        sum(path.stat().st_size for path in file_mtimes(tmp_path / name))
        for name in ("stored", "plain")
    )
    assert stored < 0.8 * plain


def test_partitioned_write_avoids_sort_in_unconfigured_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    warehouse = Warehouse(session, tmp_path)
    df = generate_transactions(session, 1_200)
    with measured(session) as metrics:
        stored_df = warehouse.replace(CLEAN, df)
    assert metrics["memory"] == 0 and len(warehouse.folders(CLEAN)) == 12
    assert_same_rows(stored_df, df)


def test_one_year_ingestion_avoids_sort_in_unconfigured_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    raw = RawZone(session, tmp_path)
    df = generate_transactions(session, 1_200)
    with measured(session) as metrics:
        raw.land_transactions(df)
    assert metrics["memory"] == 0 and metrics["wrote"] == 1_200
    assert_same_rows(raw.history(), df)


@pytest.mark.parametrize(
    "months_later, is_shuffled", [("id % 40", True), ("id div 30", False)]
)
def test_multi_year_ingestion_keeps_tasks_under_concurrent_writer_limit(
    spark, tmp_path, months_later, is_shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    base_df = session.range(0, 1_200, 1, 4).crossJoin(
        broadcast(transactions(session, [txn("T")]))
    )
    event_time = expr(f"transaction_dt + make_ym_interval(0, int({months_later}))")
    df = base_df.withColumns(
        {"transaction_id": expr("concat('T', id)"), "transaction_dt": event_time}
    ).drop("id")
    raw = RawZone(session, tmp_path)
    with measured(session) as metrics:
        raw.land_transactions(df)
    files_pdf = (
        raw.manifest()
        .withColumn("task", regexp_extract("key", "/part-([0-9]+)", 1))
        .toPandas()
    )
    assert (
        files_pdf.period.nunique() == 40
        and files_pdf.task.value_counts().max() < int(MAX_CONCURRENT_WRITERS)
    )
    assert (metrics["shuffled"] >= 1_200) == is_shuffled
    assert_same_rows(raw.history(), df)
