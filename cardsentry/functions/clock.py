"""Date and time arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``unix_micros``, ``timestampdiff``, ``date_trunc`` and ``date_format`` convert through the session time
zone, which shifts timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    element_at,
    expr,
    hour,
    lit,
    lpad,
    make_dt_interval,
    pmod,
    to_date,
    try_subtract,
    year,
)
from pyspark.sql.types import StringType

from cardsentry.functions.literals import array_literal

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    since_epoch = try_subtract(timestamp, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    return call_function("div", since_epoch, expr("INTERVAL '0.000001' SECOND"))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``TIMESTAMP_NTZ``. Inverse of ``epoch_micros``."""
    return (
        timestamp_ntz_literal("1970-01-01")
        + expr("INTERVAL '0.000001' SECOND") * micros
    )


def timestamp_ntz_literal(value: date | str) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, using midnight for dates. ``F.lit`` would assume the local time zone."""
    return expr(f"TIMESTAMP_NTZ '{value}'")


def time_bucket(micros: Column, bucket_micros: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``micros``; negative before the Unix epoch."""
    return call_function(
        "div", micros - pmod(micros, lit(bucket_micros)), lit(bucket_micros)
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy_MM``."""
    day = to_date(timestamp)
    month_suffixes = array_literal(
        [f"_{month:02d}" for month in range(1, 13)], StringType()
    )
    return concat(
        lpad(year(day).cast("string"), 4, "0"), element_at(month_suffixes, F.month(day))
    )
