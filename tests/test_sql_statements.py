"""Tests that every query with a reference SQL statement returns the same result as that statement."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cardsentry import queries
from cardsentry.cli import get_query_registry
from cardsentry.operators.slices import MIN_SLICE_ROWS_SETTING
from cardsentry.sources import inputs
from tests.builders import write_rows
from tests.compare import assert_matches_sql

QUERIES = get_query_registry()
STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_source):
    """Run the selected comparisons in a thread pool, since each mostly waits on small Spark jobs."""

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](sliced_session, awkward_source),
            STATEMENTS[name],
            awkward_source,
        )

    sliced_session = spark.newSession()
    sliced_session.conf.set(MIN_SLICE_ROWS_SETTING, "0")
    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare_with_sql, name)
        for name in (item.callspec.params["name"] for item in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_skewed_and_edge_case_data_with_small_slices(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    ["quality_gate", "build_features", "point_in_time_zscore", "mart_supplied_model"],
)
def test_matches_sql_on_typical_data_without_slicing(spark, medium_source, name):
    assert_matches_sql(
        QUERIES[name](spark, medium_source), STATEMENTS[name], medium_source
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_staging",
        "quality_summary",
        "standardize_features",
        "threshold_sweep",
        "matched_threshold",
    ],
)
def test_matches_sql_on_empty_inputs(spark, tmp_path, name):
    for source in (inputs.TRANSACTIONS, inputs.CUSTOMERS, inputs.DELIVERIES):
        write_rows(Path(source.path(tmp_path)), [], source.schema)
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path)), STATEMENTS[name], str(tmp_path)
    )
