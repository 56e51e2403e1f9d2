"""Tests that a refresh computes each table's statistics once and reuses them in later steps."""

import pytest

from cardsentry import tables
from cardsentry.errors import ReconciliationError
from cardsentry.operators.preparation import Encoding
from cardsentry.plans.layers import TableCounts, run_quality_gate
from cardsentry.plans.refresh import FullRefresh, Site, count_layer_rows
from cardsentry.queries.loading import refresh_all_layers
from cardsentry.queries.upstream import BASELINE_SCORECARD
from cardsentry.sources.inputs import CUSTOMERS, TRANSACTIONS
from cardsentry.sources.warehouse import Warehouse
from tests.builders import transactions, txn, write_rows
from tests.compare import assert_same_rows
from tests.work import measured

# Synthetic test data: a duplicate ID, null keys, invalid values, and labels that are neither 0 nor 1.
EDGE_CASE_ROWS = [
    *[txn("TWICE", is_fraud=1)] * 2,
    txn(None, customer_id=None, is_fraud=1),
    txn("UNLABELLED", is_fraud=None),
    txn("MISLABELLED", is_fraud=2),
    txn("BROKEN", merchant_category=None),
]


def test_refresh_fits_encoding_once_and_does_not_recount_warehouse_tables(
    spark, small_source, monkeypatch
):
    original_fit, fit_calls = Encoding.fit, []

    def spy_fit(features):
        fit_calls.append(features)
        return original_fit(features)

    monkeypatch.setattr(Encoding, "fit", spy_fit)
    report_df = refresh_all_layers(spark, small_source)
    with measured(spark) as metrics:
        n_rows = {row.layer: row.n_rows for row in report_df.collect()}
    assert len(fit_calls) == 1
    assert (
        metrics["read"]
        == n_rows["raw_transactions"]
        + n_rows["raw_customers"]
        + n_rows["fraud_mart_csv"]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_cached_counts_match_stored_tables(spark, tmp_path, rows):
    write_rows(tmp_path / "raw_transactions.parquet", rows, TRANSACTIONS.schema)
    write_rows(
        tmp_path / "raw_customers.parquet", [{"customer_id": "C1"}], CUSTOMERS.schema
    )
    refresh = FullRefresh(
        Site(spark, str(tmp_path / "site")), str(tmp_path), BASELINE_SCORECARD
    )
    refresh.run("once", export=False)
    assert set(refresh.sizes) == {table.name for table in tables.LAYERS}
    layers = refresh.site.layers()
    assert_same_rows(
        *(
            count_layer_rows(layers, "is_fraud", "n_fraud", counts)
            for counts in (refresh.sizes, None)
        )
    )

    refresh.run("once", export=False)
    assert not refresh.sizes


def test_gate_detects_missing_rows_with_cached_staging_counts(spark, tmp_path):
    cached_counts = {tables.STAGED_TRANSACTIONS.name: TableCounts(2, 0)}
    with pytest.raises(ReconciliationError):
        run_quality_gate(
            Warehouse(spark, tmp_path),
            transactions(spark, [txn("ONLY")]),
            cached_counts,
        )
