"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 6

# Concurrent writers let a task skip sorting by output partition. Only rows left after the limit is hit are sorted.
MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_WRITERS = "26"

# These settings do not affect results; the library also works with an externally created session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    MAX_CONCURRENT_WRITERS_SETTING: MAX_CONCURRENT_WRITERS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session for a job. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("cardsentry").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let tasks write to multiple partitions without sorting, unless the session already sets a writer limit."""
    if spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(MAX_CONCURRENT_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in the order of ``actions``. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
