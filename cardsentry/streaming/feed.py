"""Read incoming files as a stream and apply each micro-batch to a warehouse exactly once.

Transactions can arrive weeks late and must never be dropped, so no watermark could safely evict per-row state.
The jobs therefore keep their state in warehouse tables instead of the state store.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardsentry.plans.erasures import exclude_erased_customers
from cardsentry.sources.inputs import read_validated, read_validated_per_file
from cardsentry.sources.scratch import materialize, scratch_scope
from cardsentry.sources.warehouse import Change, Table, Warehouse, distinct_periods

# A backlog is processed in batches of whole files up to this size, which limits the work lost on a restart.
# The batch size does not affect any job's results.
MAX_BATCH_BYTES = 256 * 1024**3

# Spark error conditions raised when there are no files to infer a schema from.
_EMPTY_SOURCE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class Feed:
    """A streaming source. ``every`` is the trigger interval; if unset, the query reads the available data and stops.

    ``on_offer`` returns a batch DataFrame of all rows currently in the source, whether processed or not.
    """

    rows: DataFrame
    on_offer: Callable[[], DataFrame]
    every: str | None = None

    @classmethod
    def of_files(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        trigger_interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> "Feed":
        """Create a feed from the Parquet files arriving in the directory ``path``, or from a single file.

        A file with a missing column fails the stream, as it would a batch job.
        """
        try:
            read_validated(spark, str(path), schema)
        except AnalysisException as error:
            if error.getCondition() not in _EMPTY_SOURCE_ERRORS:
                raise
        # The file source only accepts a single file if it is matched by a glob.
        parent, separator, name = str(path).rstrip("/").rpartition("/")
        reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        stream_df = read_validated_per_file(
            reader, f"{parent}{separator}{{{name}}}", schema
        )
        return cls(
            stream_df,
            lambda: spark.read.schema(schema).parquet(str(path)),
            trigger_interval,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Feed":
        """Return a copy of this feed with ``func`` applied to its streaming DataFrame."""
        return replace(self, rows=func(self.rows))

    def maintain(
        self,
        warehouse: Warehouse,
        job_name: str,
        plan_changes: Callable[[DataFrame], Iterable[Change]],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that commits the result of ``plan_changes`` per micro-batch, resuming from the job's checkpoint.

        Spark may replay the last batch after a restart. Commits are labeled with the batch ID for idempotency, so a
        replayed batch is either skipped or recomputed from tables that it never modified.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            label = f"{job_name}-{batch_id}"
            if warehouse.has_committed(label):
                # Consume the batch anyway: a streaming aggregation only saves its state when its output is read.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope(warehouse.spark):
                warehouse.commit(plan_changes(batch), label)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            self.rows.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", (warehouse.root / "_streams" / job_name).path)
            .trigger(**trigger)
            .start()
        )


def filter_new_events(
    warehouse: Warehouse, table: Table, batch: DataFrame
) -> DataFrame:
    """Select ``table``'s columns from the batch and deduplicate, excluding already stored rows and erased customers."""
    incoming_df = materialize(
        exclude_erased_customers(
            warehouse, batch.selectExpr(*table.schema.names)
        ).distinct()
    )
    if not warehouse.folders(table):
        return incoming_df
    existing_df = warehouse.read(
        table,
        matching=incoming_df,
        periods=distinct_periods(incoming_df, table.time_column),
    )
    return materialize(incoming_df.join(existing_df, table.schema.names, "left_anti"))
