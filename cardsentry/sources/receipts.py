"""Delivery receipts for idempotent ingestion, used to distinguish a replayed delivery from a modified one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cardsentry import schemas
from cardsentry.errors import IngestionConflictError
from cardsentry.functions.numbers import WIDE_INTEGER, fingerprint
from cardsentry.operators.joins import join_on_keys
from cardsentry.sources.scratch import materialize
from cardsentry.sources.warehouse import Change, Table, Warehouse

# A delivery streamed over several micro-batches has one receipt per batch; counts and checksums are additive.
RECEIPTS = Table(
    "applied_deliveries",
    schemas.build_schema(
        delivered_at=schemas.TIME, n_rows=schemas.LONG, checksum=WIDE_INTEGER
    ),
    time_column=None,
)


def build_receipts(deliveries_df: DataFrame) -> Change:
    """Build a change recording each delivery's row count and checksum, to be committed with its data changes."""
    return Change(
        RECEIPTS,
        deliveries_df.groupBy("delivered_at").agg(
            *fingerprint(schemas.TRANSACTIONS.names)
        ),
    )


def filter_unapplied_deliveries(
    warehouse: Warehouse, deliveries_df: DataFrame
) -> DataFrame:
    """Return the deliveries that have no receipt in ``warehouse``.

    Raise if a delivery differs from its receipt: extra rows can't be distinguished from replays or silently dropped.
    """
    if not warehouse.folders(RECEIPTS):
        return deliveries_df
    totals = struct(
        F.sum("n_rows").alias("n_rows"), F.sum("checksum").alias("checksum")
    )
    receipts_df = (
        warehouse.read(RECEIPTS).groupBy("delivered_at").agg(totals.alias("received"))
    )
    applied_df = materialize(
        build_receipts(deliveries_df).added.join(receipts_df, "delivered_at")
    )
    if conflict := applied_df.where("struct(n_rows, checksum) != received").first():
        raise IngestionConflictError(
            f"the delivery of {conflict.delivered_at} was received with other rows ({conflict.received.n_rows}, "
            f"now {conflict.n_rows}); send further rows as a new delivery"
        )
    return join_on_keys(
        deliveries_df, applied_df.select("delivered_at"), ["delivered_at"], "left_anti"
    )
