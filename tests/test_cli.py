"""End-to-end CLI tests for the site lifecycle, from data generation to erasure."""

import json
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardsentry import schemas, tables
from cardsentry.cli import main
from cardsentry.operators.mart import mart_from_clean
from cardsentry.operators.quality import clean_rows
from cardsentry.plans.refresh import Site, count_layer_rows
from cardsentry.sources import raw_zone
from cardsentry.sources.model_store import load_logistic
from cardsentry.sources.scratch import own_folder
from tests.builders import at, file_mtimes, read_rows, write_rows
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


def layer_sizes(lakehouse: Site) -> dict[str, int]:
    counts_df = count_layer_rows(
        lakehouse.layers() | {"csv": lakehouse.exported_mart()}, "is_fraud", "n_fraud"
    )
    return dict(counts_df.select("layer", "n_rows").collect())


def customers_in_files(directory: Path) -> set[str]:
    arrow_tables = [pq.ParquetFile(path).read() for path in file_mtimes(directory)]
    return {
        value
        for table in arrow_tables
        if "customer_id" in table.column_names
        for value in table["customer_id"].to_pylist()
    }


def test_generate_refresh_deliver_erase(spark, tmp_path, capsys):
    def assert_measures_match_mart() -> None:
        capsys.readouterr()
        run(
            "measures",
            "--site",
            root,
            "--role",
            "SouthRegionAnalyst",
            "--where",
            "transaction_amt > 3",
        )
        measures = json.loads(capsys.readouterr().out)
        mart = lakehouse.warehouse.read(tables.MART).toPandas()
        filtered = mart[
            (mart.customer_home_region == "South") & (mart.transaction_amt > 3)
        ]
        assert (measures["n"], measures["precision"]) == pytest.approx(
            (len(filtered), filtered.is_fraud[filtered.lr_flagged == 1].mean())
        )

    source = tmp_path / "source"
    root = tmp_path / "site"
    lakehouse = Site(spark, root)
    run("generate", "--source", source, "--customers", 400)
    run("refresh", "--source", source, "--site", root)
    history = read_rows(source, "raw_transactions")
    row_counts = layer_sizes(lakehouse)
    assert (
        len(history)
        == row_counts["stg_transactions"]
        == row_counts["csv"] + row_counts["dq_quarantine_transactions"]
    )
    assert (
        pq.read_table(root / "reports/model_comparison")["pr_auc"].to_numpy().max()
        > 0.6
    )
    assert_measures_match_mart()

    late_rows = [
        row
        | {
            "transaction_id": f"LATE{n}",
            "transaction_dt": row["transaction_dt"] - timedelta(minutes=1),
        }
        for n, row in enumerate(history[:20])
    ]
    delivery = [row | {"delivered_at": at("07-02 06:00")} for row in late_rows]
    write_rows(tmp_path / "inbox/1.parquet", delivery, schemas.DELIVERIES)
    run("deliver", "--site", root, "--deliveries", tmp_path / "inbox")
    run("stream", "baselines", "--site", root, "--deliveries", tmp_path / "inbox")
    rebuilt_df = mart_from_clean(
        clean_rows(lakehouse.raw.read(raw_zone.TRANSACTIONS)),
        load_logistic(spark, lakehouse.model_dir),
    )
    assert rebuilt_df.count() > row_counts["fraud_mart"]
    assert_same_rows(lakehouse.warehouse.read(tables.MART), rebuilt_df)
    assert_measures_match_mart()

    subject_id = late_rows[0]["customer_id"]
    raw_mtimes = file_mtimes(root / "raw")
    customer_ids = customers_in_files(root / "warehouse")
    requests = [
        {"request_id": 1, "customer_id": subject_id, "request_type": kind}
        for kind in ("access", "erasure")
    ]
    write_rows(tmp_path / "requests.parquet", requests, schemas.PRIVACY_REQUESTS)
    run("disclose", "--site", root, "--requests", tmp_path / "requests.parquet")
    assert customers_in_files(root / "exports") == {subject_id}
    run("erase", "--site", root, "--requests", tmp_path / "requests.parquet")
    assert customers_in_files(root / "warehouse") == customer_ids - {subject_id}
    assert not customers_in_files(root / "exports")
    assert_same_rows(
        lakehouse.exported_mart(), rebuilt_df.where(f"customer_id != '{subject_id}'")
    )

    run("compact", "--site", root)
    run("purge", "--site", root, "--today", "2026-08-13")
    remaining_df = rebuilt_df.where(
        f"customer_id != '{subject_id}' AND transaction_date >= '2026-06-15'"
    )
    assert_same_rows(lakehouse.warehouse.read(tables.MART), remaining_df)
    assert file_mtimes(root / "raw") == raw_mtimes


def test_refresh_is_idempotent(
    spark, small_source, tmp_path, start_another_run, capsys
):
    (tmp_path / "card.json").write_text(
        json.dumps({"intercept": -3, "weights": {"txns_last_1hr": 2}})
    )
    command = (
        "refresh",
        "--source",
        small_source,
        "--site",
        tmp_path,
        "--scorecard",
        tmp_path / "card.json",
    )
    run(*command)
    row_counts = layer_sizes(Site(spark, tmp_path))
    raw_mtimes = file_mtimes(tmp_path / "raw")
    first_versions = {
        *tmp_path.glob("warehouse/*/period=*/version=*"),
        *tmp_path.glob("exports/*/v*"),
    }
    start_another_run()
    run(*command)
    capsys.readouterr()
    run("obsolete", "--site", tmp_path)
    assert set(map(Path, capsys.readouterr().out.splitlines())) == first_versions
    for version_dir in first_versions:
        shutil.rmtree(version_dir)
    assert (layer_sizes(Site(spark, tmp_path)), file_mtimes(tmp_path / "raw")) == (
        row_counts,
        raw_mtimes,
    )


def test_orphaned_quality_gate_output_is_listed_as_obsolete(spark, tmp_path, capsys):
    (tmp_path / "warehouse" / "cardsentry-notes").mkdir(parents=True)
    with own_folder(spark, Site(spark, tmp_path).warehouse.root.path) as orphaned_dir:
        run("obsolete", "--site", tmp_path)
        assert (
            capsys.readouterr().out.splitlines() == [orphaned_dir]
            and Path(orphaned_dir).exists()
        )


def test_refresh_stops_at_failed_step_and_logs_failure(
    spark, small_source, tmp_path, caplog
):
    single_class_rows = [
        row | {"is_fraud": 0} for row in read_rows(small_source, "raw_transactions")
    ]
    write_rows(
        tmp_path / "raw_transactions.parquet", single_class_rows, schemas.TRANSACTIONS
    )
    write_rows(tmp_path / "raw_customers.parquet", [], schemas.CUSTOMERS)
    assert (
        main(["refresh", "--source", str(tmp_path), "--site", str(tmp_path / "site")])
        == 1
    )
    assert (
        "step features succeeded" in caplog.text
        and "step evaluate failed" in caplog.text
    )
    completeness = Site(spark, tmp_path / "site").completeness()
    assert [
        layer for layer, is_complete in completeness.items() if not is_complete
    ] == ["fraud_mart"]


@pytest.mark.parametrize(
    "role, complaint", [("all", "never published"), ("Intern", "no role Intern")]
)
def test_measures_require_published_mart_and_known_role(
    tmp_path, caplog, role, complaint
):
    assert (
        main(["measures", "--site", str(tmp_path), "--role", role]) == 1
        and complaint in caplog.text
    )


def test_runs_query_by_name(small_source, tmp_path):
    run(
        "query",
        "raw_manifest",
        "--source",
        small_source,
        "--output",
        tmp_path / "manifest",
    )
    assert set(pq.read_table(tmp_path / "manifest")["dataset"].to_pylist()) == {
        "transactions",
        "customers",
    }
