"""Shared fixtures for the Spark session and source datasets."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardsentry.operators.joins import MAX_BROADCAST_SETTING
from cardsentry.operators.slices import MIN_SLICE_ROWS_SETTING
from cardsentry.plans.training import Examples
from cardsentry.queries import upstream
from cardsentry.session import build_session
from cardsentry.sources import files
from tests.builders import write_edge_case_source


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with daylight saving, which must not affect timezone-naive timestamps."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.retainedStages": "100000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Split groups as small as a few dozen rows, so small tables exercise the large-table code paths."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "0")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def nothing_fits_a_broadcast(spark: SparkSession, small_slices: None) -> Iterator[None]:
    """Treat every list of keys as too large to broadcast."""
    settings = MAX_BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"
    for setting in settings:
        spark.conf.set(setting, "-1")
    yield
    for setting in settings:
        spark.conf.unset(setting)


@pytest.fixture
def start_another_run(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a function that changes the run ID, so existing directories appear to belong to another process."""
    return lambda: monkeypatch.setattr(files, "_RUN", uuid.uuid4().hex)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the root directory of the source datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_source(data_dir: Path) -> str:
    """Return a source directory with 3,000 transactions."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_source(data_dir: Path) -> str:
    """Return a source directory with 30,000 transactions and enough fraud to evaluate a model."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(small_source: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the small source directory, adding heavy skew, ties and edge-case values."""
    return write_edge_case_source(small_source, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def examples(spark: SparkSession, medium_source: str) -> Examples:
    """Return the usable feature rows from the medium dataset."""
    return upstream.examples(spark, medium_source)
