"""UTC time arithmetic that is independent of the session time zone.

An *epoch minute* is the number of whole minutes since the epoch. Batches and windows are both identified by the
epoch minute at which they end, so batch ``m`` belongs to the one-hour windows ``m`` to ``m + 59``.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000


def time_slot(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length time bucket containing ``instant``."""
    return floor(unix_seconds(instant) / bucket_seconds)


def batch_minute(instant: Column | str) -> Column:
    """Return the epoch minute at which the one-minute batch containing ``instant`` ends."""
    return time_slot(instant, MINUTE) + 1


def minute_to_timestamp(minute: Column | str) -> Column:
    """Convert an epoch minute to a timestamp."""
    minute_col = col(minute) if isinstance(minute, str) else minute
    return timestamp_seconds(minute_col.cast("bigint") * MINUTE)


def hour_start(instant: Column | str) -> Column:
    return timestamp_seconds(time_slot(instant, HOUR) * HOUR)


def hour_of_day(instant: Column | str) -> Column:
    return pmod(time_slot(instant, HOUR), DAY // HOUR)


def batch_hour_start(minute: str) -> Column:
    """Return the start of the hour in which a batch's messages arrived."""
    return hour_start(minute_to_timestamp(col(minute) - 1))


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(time_slot(instant, DAY).cast("int"))


def day_start(day: date | None) -> Column:
    """Return midnight UTC on ``day``. Filters on this value allow predicate pushdown, unlike those on ``utc_day``."""
    return timestamp_seconds(unix_date(lit(day).cast("date")).cast("bigint") * DAY)


def utc_text(instant: Column | str) -> Column:
    """Format ``instant`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)
