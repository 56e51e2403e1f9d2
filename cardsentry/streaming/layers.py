"""Update the raw zone and the warehouse layers as files arrive, instead of on a schedule."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsentry import tables
from cardsentry.operators.logistic import Model
from cardsentry.plans.deliveries import plan_update
from cardsentry.sources import raw_zone
from cardsentry.sources.raw_zone import RawZone
from cardsentry.sources.receipts import build_receipts
from cardsentry.sources.warehouse import Change, Warehouse
from cardsentry.streaming.feed import Feed


def land_deliveries(feed: Feed, raw: RawZone) -> StreamingQuery:
    """Append every delivered row, unchanged, to its month partition in the raw zone as new files."""
    raw.store.create(raw_zone.DELIVERIES)
    return feed.maintain(
        raw.store,
        "landing",
        lambda batch: [Change(raw_zone.DELIVERIES, batch), build_receipts(batch)],
    )


def update_layers(
    feed: Feed, warehouse: Warehouse, model: Model | None = None
) -> StreamingQuery:
    """Validate each batch against the stored data and propagate the changes through the existing layers.

    A later duplicate with higher precedence replaces the stored row. If given, ``model`` must match the mart's model.
    """
    warehouse.create(tables.CLEAN)
    warehouse.create(tables.QUARANTINE)

    def plan_batch_changes(batch: DataFrame) -> list[Change]:
        return [*plan_update(warehouse, batch, model).writes, build_receipts(batch)]

    return feed.maintain(warehouse, "layers", plan_batch_changes)
