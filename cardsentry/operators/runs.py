"""Gap-based sessionization: group each customer's closely spaced events into runs.

Events are first aggregated into time buckets (cells) no wider than the maximum gap, so all events in a cell
belong to the same run. The window that merges cells into runs therefore processes a number of rows bounded
by the time range rather than the event volume, even for a hot customer key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, when

from cardsentry.functions.clock import epoch_micros, time_bucket


def cell(max_gap: int) -> Column:
    """Return the time bucket of ``transaction_dt``, sized for runs with gaps of up to ``max_gap`` microseconds."""
    return time_bucket(epoch_micros("transaction_dt"), max_gap + 1).alias("cell")


def time_bounds() -> list[Column]:
    """Return aggregate expressions for the ``start_dt`` and ``end_dt`` of a cell's events."""
    return [
        F.min("transaction_dt").alias("start_dt"),
        F.max("transaction_dt").alias("end_dt"),
    ]


def with_run_start(
    spans: DataFrame, max_gap: int, drop_if_alone: Column | None = None
) -> DataFrame:
    """Add ``run_start`` to each customer's spans from ``start_dt`` to ``end_dt``. Spans may overlap or nest.

    Most runs consist of a single span. Such spans are filtered out early if they match ``drop_if_alone``.
    """
    window = Window.partitionBy("customer_id").orderBy("start_dt")
    start = col("start_dt")
    gap = expr(f"INTERVAL {max_gap} MICROSECONDS")
    continues_run = (
        start
        <= F.max("end_dt").over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    is_continued = lead(start).over(window) <= col("end_dt") + gap
    flagged_df = spans.withColumns(
        {"_continues": continues_run, "_is_continued": is_continued}
    )
    if drop_if_alone is not None:
        flagged_df = flagged_df.where(
            col("_continues") | col("_is_continued") | ~drop_if_alone
        )
    run_start = F.max(when(col("_continues"), None).otherwise(start)).over(window)
    return flagged_df.select(*spans.columns, run_start.alias("run_start"))


def merge_spans(
    spans: DataFrame,
    max_gap: int,
    *agg_exprs: Column,
    drop_if_alone: Column | None = None,
) -> DataFrame:
    """Merge spans into one row per run, with ``customer_id``, ``start_dt``, ``end_dt`` and the given ``agg_exprs``."""
    return (
        with_run_start(spans, max_gap, drop_if_alone)
        .groupBy("customer_id", "run_start")
        .agg(F.max("end_dt").alias("end_dt"), *agg_exprs)
        .withColumnRenamed("run_start", "start_dt")
    )
