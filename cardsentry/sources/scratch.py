"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from cardsentry.errors import CardSentryError
from cardsentry.sources.files import Folder

log = logging.getLogger(__name__)

# Small row groups let readers split the data evenly, even if the write tasks were skewed.
_ROW_GROUP_BYTES = 16 * 1024 * 1024
# By default Parquet first checks the page size after 100 rows, which ties up large native buffers for wide rows.
_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 4,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

# Glob matching the directory names that ``own_folder`` generates.
SCRATCH_FOLDER_GLOB = "cardsentry-" + "[0-9a-f]" * 32

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_process_folders: dict[str, str] = {}
_process_lock = Lock()
_at_exit = ExitStack()
atexit.register(_at_exit.close)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new path, cleaned up when the enclosing ``scratch_scope`` ends, or otherwise at process exit."""
    return f"{_scope.get() or _process_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def process_scoped_path(spark: SparkSession, suffix: str = "") -> str:
    """Return a new, uniquely named path that executors can access for the lifetime of the process."""
    folder = Folder(spark, _process_folder(spark))
    name = f"cardsentry-{uuid.uuid4().hex}{suffix}"
    return folder.file_system.makeQualified(folder.hadoop_path(name)).toString()


def write_process_scoped_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write ``content`` to a new ``process_scoped_path`` and return the path."""
    path = process_scoped_path(spark, suffix)
    folder, _, name = path.rpartition("/")
    Folder(spark, folder).write_bytes(name, content)
    return path


def materialize(
    df: DataFrame,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
    open_files: int = 1,
) -> DataFrame:
    """Write ``df`` to scratch storage for reuse and read it back, using ``schema`` if given.

    Unlike a cache, the Parquet copy survives executor loss, supports column pruning per reader, and gives
    Catalyst accurate size statistics, so it is only broadcast when it really is small. The ``partition_by``
    columns come last in the result, and filters on them benefit from partition pruning. The row group size is
    divided by ``open_files``, the number of files a task has open, to keep total buffer memory constant.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    writer = df.write.options(**_WRITE_OPTIONS).option(
        "parquet.block.size", _ROW_GROUP_BYTES // open_files
    )
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def materialize_with_counts(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Materialize ``df`` and return it with its total row count and the count matching each condition.

    The counts are observed during the write, so no extra scan is needed.
    """
    counts = {
        f"count{index}": count
        for index, count in enumerate([F.count("*"), *map(count_if, conditions)])
    }
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(count.alias(name) for name, count in counts.items()))
    )
    return materialized_df, *(observation.get[name] for name in counts)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames backed by that data must not be used afterwards."""
    with own_folder(spark, _shared_root(spark)) as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise CardSentryError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _process_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    with _process_lock:
        if root not in _process_folders:
            _process_folders[root] = _at_exit.enter_context(own_folder(spark, root))
        return _process_folders[root]


@contextmanager
def own_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``root`` and delete only that directory on exit."""
    folder = Folder(spark, root) / f"cardsentry-{uuid.uuid4().hex}"
    file_system = folder.file_system
    hadoop_path = folder.hadoop_path()
    file_system.mkdirs(hadoop_path)
    try:
        yield folder.path
    finally:
        try:
            file_system.delete(hadoop_path, True)
        except (Py4JError, OSError):
            log.warning("could not free the scratch folder %s", folder.path)
