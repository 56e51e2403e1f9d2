"""Helpers for running this package's Python code over Arrow batches on executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import batched
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from cardsentry.sources.scratch import write_process_scoped_file

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each task holds several off-heap copies of its batch, so Spark's 64 MB default can exhaust a small executor's memory.
BATCH_BYTES = "2m"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so they do not need it installed.

    Also set an Arrow batch size suitable for text, unless the session already configures one.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("cardsentry"), "cardsentry"
            ):
                archive.writestr(name, source)
        spark.sparkContext.addPyFile(
            write_process_scoped_file(spark, ".zip", zip_buffer.getvalue())
        )
        _prepared_contexts.add(spark.sparkContext)


def utf8_text() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


def map_batches(
    function: Callable[[pa.Array], Iterable], return_type: DataType, input_col: Column
) -> Column:
    """Apply ``function`` to each Arrow batch of a column. It must produce one value per row, using tuples for structs."""
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(return_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(function(batch), arrow_type)

    return arrow_udf(apply, return_type)(input_col)


def map_texts(function: Callable[[bytes], object], return_type: DataType) -> Column:
    """Apply ``function`` to the bytes of each row's ``text``."""
    return map_batches(
        lambda texts: [function(text.as_py()) for text in texts],
        return_type,
        utf8_text(),
    )


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: StructType,
    batch_rows: int = 4096,
) -> DataFrame:
    """Stream each partition's rows through ``function``, which may yield any number of output rows."""
    prepare_workers(df.sparkSession)
    arrow_type = to_arrow_type(output_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in batched(function(input_rows), batch_rows):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return df.mapInArrow(apply, output_schema)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
