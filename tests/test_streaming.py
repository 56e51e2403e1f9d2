"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries, arrival order and restarts."""

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from cardsentry import tables
from cardsentry.errors import SchemaError
from cardsentry.operators.quality import union_with_failure_reasons
from cardsentry.queries import streams_sql
from cardsentry.queries.upstream import BASELINE_SCORECARD, build_history_warehouse
from cardsentry.sources.inputs import DELIVERIES, TRANSACTIONS, Input
from cardsentry.sources.raw_zone import RawZone
from cardsentry.sources.warehouse import Warehouse
from cardsentry.streaming import baseline, bursts, decisions, layers, monitor, velocity
from cardsentry.streaming.feed import Feed
from tests.builders import at, file_mtimes, read_rows, transactions, txn, write_rows
from tests.compare import assert_matches_sql


def shuffled_parts(rows: list[dict]) -> list[list[dict]]:
    """Split rows into three randomly ordered batches. The last is small so that it affects few stored rows."""
    rows = random.Random(5).sample(rows, len(rows))
    return [rows[: len(rows) // 2], rows[len(rows) // 2 : -60], rows[-60:]]


def whole_deliveries(rows: list[dict]) -> list[list[dict]]:
    """Split rows into three chronological batches: the first delivery, the next six, and the rest."""
    times = sorted({row["delivered_at"] for row in rows})
    return [
        [row for row in rows if row["delivered_at"] in batch]
        for batch in (times[:1], times[1:7], times[7:])
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def run_with_stops(spark, awkward_source, tmp_path, monkeypatch):
    """Run a job over three input files, crashing it once after the sink commits but before Spark checkpoints."""

    def run(
        source: Input,
        sink: Warehouse,
        start_query: Callable,
        split_batches: Callable = shuffled_parts,
    ) -> None:
        def process_available():
            start_query(
                Feed.of_files(spark, tmp_path / "inbox", source.schema)
            ).awaitTermination()

        def commit_then_fail(changes, label):
            Warehouse.commit(sink, changes, label)
            raise OSError("killed by the test")

        for file_index, rows in enumerate(
            split_batches(read_rows(awkward_source, source.name))
        ):
            write_rows(
                tmp_path / "inbox" / f"{file_index}.parquet", rows, source.schema
            )
            if file_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="killed by the test"
                ):
                    patch.setattr(sink, "commit", commit_then_fail)
                    process_available()
            else:
                process_available()
        mtimes_before = file_mtimes(Path(sink.root.path))
        process_available()
        assert mtimes_before and file_mtimes(Path(sink.root.path)) == mtimes_before

    return run


def test_raw_ingestion(spark, run_with_stops, awkward_source, tmp_path):
    raw = RawZone(spark, tmp_path)
    run_with_stops(
        DELIVERIES, raw.store, lambda feed: layers.land_deliveries(feed, raw)
    )
    assert_matches_sql(
        raw.delivery_summary(), streams_sql.STREAM_LAND_DELIVERIES, awkward_source
    )


def test_quality_gate(run_with_stops, warehouse, awkward_source):
    run_with_stops(
        DELIVERIES, warehouse, lambda feed: layers.update_layers(feed, warehouse)
    )
    stored_df = union_with_failure_reasons(
        warehouse.read(tables.CLEAN), warehouse.read(tables.QUARANTINE)
    )
    assert_matches_sql(stored_df, streams_sql.STREAM_QUALITY_GATE, awkward_source)


def test_mart(spark, run_with_stops, awkward_source):
    warehouse = build_history_warehouse(
        spark, awkward_source, tables.CLEAN, tables.QUARANTINE, tables.MART
    )
    run_with_stops(
        DELIVERIES,
        warehouse,
        lambda feed: layers.update_layers(feed, warehouse, BASELINE_SCORECARD),
    )
    assert_matches_sql(
        warehouse.read(tables.MART), streams_sql.STREAM_REFRESH_MART, awkward_source
    )


def test_first_decisions(spark, run_with_stops, warehouse, awkward_source):
    def start(feed):
        return decisions.decide_on_arrival(
            feed,
            warehouse,
            TRANSACTIONS.read(spark, awkward_source),
            BASELINE_SCORECARD,
        )

    run_with_stops(DELIVERIES, warehouse, start, whole_deliveries)
    assert_matches_sql(
        warehouse.read(decisions.DECISIONS),
        streams_sql.STREAM_FIRST_DECISIONS,
        awkward_source,
    )


def test_decisions_are_unchanged_when_batch_byte_limit_splits_deliveries(
    spark, warehouse, awkward_source, tmp_path
):
    def process_available():
        feed = Feed.of_files(
            spark, tmp_path / "inbox", DELIVERIES.schema, max_batch_bytes=1
        )
        history_df = TRANSACTIONS.read(spark, awkward_source)
        decisions.decide_on_arrival(
            feed, warehouse, history_df, BASELINE_SCORECARD
        ).awaitTermination()

    first, middle, last = whole_deliveries(read_rows(awkward_source, DELIVERIES.name))
    for file_index, rows in enumerate(
        [first + middle[::2] + last[::3], middle[1::2] + last[1::3], last[2::3]]
    ):
        write_rows(
            tmp_path / "inbox" / f"{file_index}.parquet", rows, DELIVERIES.schema
        )
    process_available()
    assert (
        warehouse.has_committed("decisions-2")
        and warehouse.read(decisions.PENDING_ROWS).isEmpty()
    )
    assert_matches_sql(
        warehouse.read(decisions.DECISIONS),
        streams_sql.STREAM_FIRST_DECISIONS,
        awkward_source,
    )

    write_rows(tmp_path / "inbox/straggler.parquet", last[-1:], DELIVERIES.schema)
    with pytest.raises(StreamingQueryException, match="all is decided up to"):
        process_available()


def test_hold_latest_buffers_latest_delivery_until_next_one_starts(
    spark, warehouse, tmp_path
):
    rows = [
        txn(txn_id, delivered_at=at(f"04-01 {time}"))
        for txn_id, time in (("FIRST", "06:00"), ("LATEST", "12:00"))
    ]
    write_rows(tmp_path / "inbox/1.parquet", rows, DELIVERIES.schema)
    feed = Feed.of_files(spark, tmp_path / "inbox", DELIVERIES.schema)
    history_df = transactions(spark, [])
    decisions.decide_on_arrival(
        feed, warehouse, history_df, BASELINE_SCORECARD, hold_latest=True
    ).awaitTermination()
    assert [
        row.transaction_id for row in warehouse.read(decisions.DECISIONS).collect()
    ] == ["FIRST"]


def test_stream_fails_on_file_with_missing_column(spark, warehouse, tmp_path):
    incomplete_schema = StructType(
        [field for field in TRANSACTIONS.schema if field.name != "merchant_category"]
    )
    write_rows(tmp_path / "inbox/1.parquet", [txn("T1")], TRANSACTIONS.schema)
    feed = Feed.of_files(spark, tmp_path / "inbox", TRANSACTIONS.schema)
    write_rows(tmp_path / "inbox/2.parquet", [txn("T2")], incomplete_schema)
    with pytest.raises(
        StreamingQueryException, match="lacks the column merchant_category"
    ):
        velocity.track_velocity(feed, warehouse).awaitTermination()
    with pytest.raises(SchemaError, match="merchant_category"):
        Feed.of_files(spark, tmp_path / "inbox/2.parquet", TRANSACTIONS.schema)


def test_velocity(run_with_stops, warehouse, awkward_source):
    run_with_stops(
        TRANSACTIONS, warehouse, lambda feed: velocity.track_velocity(feed, warehouse)
    )
    assert_matches_sql(
        warehouse.read(velocity.EVENT_VELOCITY),
        streams_sql.STREAM_VELOCITY,
        awkward_source,
    )


def test_velocity_batch_prunes_unneeded_partitions(spark, warehouse, tmp_path):
    def process_batch(file_index: int, rows: list[dict]) -> None:
        write_rows(tmp_path / f"inbox/{file_index}.parquet", rows, TRANSACTIONS.schema)
        feed = Feed.of_files(spark, tmp_path / "inbox", TRANSACTIONS.schema)
        velocity.track_velocity(feed, warehouse).awaitTermination()

    process_batch(1, [txn("JAN", "01-10 10:00"), txn("FEB", "02-28 23:30")])
    # Corrupt the January partition so that any attempt to read its files fails.
    for path in file_mtimes(
        Path(warehouse.root.path) / velocity.EVENT_VELOCITY.name / "period=2026_01"
    ):
        path.write_text("corrupted")
    process_batch(2, [txn("MAR", "03-01 00:10")])
    march_row = warehouse.read(velocity.EVENT_VELOCITY, periods=["2026_03"]).first()
    assert (march_row.txns_last_1hr, march_row.minutes_since_last_txn) == (1, 40)


def test_baselines(run_with_stops, warehouse, awkward_source):
    run_with_stops(
        TRANSACTIONS, warehouse, lambda feed: baseline.track_baselines(feed, warehouse)
    )
    assert_matches_sql(
        baseline.current_baselines(warehouse),
        streams_sql.STREAM_CUSTOMER_BASELINE,
        awkward_source,
    )


def test_bursts(run_with_stops, warehouse, awkward_source):
    run_with_stops(
        DELIVERIES, warehouse, lambda feed: bursts.track_bursts(feed, warehouse)
    )
    assert_matches_sql(
        bursts.current_bursts(warehouse), streams_sql.STREAM_BURSTS, awkward_source
    )


def test_hourly_monitor(run_with_stops, warehouse, awkward_source):
    run_with_stops(
        DELIVERIES, warehouse, lambda feed: monitor.monitor_hourly(feed, warehouse)
    )
    assert_matches_sql(
        warehouse.read(monitor.HOURLY_MONITOR),
        streams_sql.STREAM_HOURLY_MONITOR,
        awkward_source,
    )
