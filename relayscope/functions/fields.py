"""Parsing and validation of raw log fields.

Each function takes the name of a string column. None raises on malformed input, with or without ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least, lit, when

from relayscope.functions.clock import MICROS_PER_SECOND, MINUTE, micros_between

# A device that spends more than this fraction of its time sending cannot keep up with its video.
BAD_RATE = 0.5

# A device timestamp is valid if it is within this many minutes of the message's arrival time.
CLOCK_TOLERANCE_MINUTES = 10

# Spark's casts also accept "NaN", "1f" and trailing newlines, so validate with a regex before casting.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_EPOCH_MILLIS_PATTERN = r"^[0-9]{13}\z"
_DATE_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_present(*names: str) -> Column:
    """Return true if none of the fields is missing (null, empty or the string ``null``)."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL AND {name} <> '' AND {name} <> 'null'"
            for name in names
        )
    )


def text(name: str) -> Column:
    """Return the raw field value, or null if it is missing."""
    return expr(f"if({name} = '' OR {name} = 'null', NULL, {name})")


def text_or_empty(name: str) -> Column:
    """Return the raw field value, or an empty string if it is missing."""
    return coalesce(text(name), lit(""))


def parse_field(name: str, data_type: str) -> Column:
    """Parse the field as a string, int, float, double or UTC timestamp. Missing or malformed values become null."""
    if data_type == "string":
        return text(name)
    if data_type == "int":
        return expr(
            f"CASE WHEN {name} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({name} AS int) END"
        )
    if data_type in ("float", "double"):
        number = f"try_cast({name} AS {data_type})"
        is_finite = f"abs({number}) < {data_type}('infinity')"
        return expr(
            f"CASE WHEN {name} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite} THEN {number} END"
        )
    if data_type == "timestamp":
        timestamp = f"try_cast(concat({name}, 'Z') AS timestamp_ltz)"
        return expr(
            f"CASE WHEN {name} RLIKE r'{_DATE_TIME_PATTERN}' THEN {timestamp} END"
        )
    raise ValueError(f"Unknown field type: {data_type}")


def send_rate() -> Column:
    """Return the fraction of time the device spent sending, as a 32-bit float."""
    return parse_field("send_rate", "float")


def clamp_rate(rate: Column) -> Column:
    """Clamp a non-null rate to [0, 1] as a double. Faulty devices report values outside that range."""
    return least(greatest(rate.cast("double"), lit(0.0)), lit(1.0))


def is_bad(rate: Column | None = None, threshold: float = BAD_RATE) -> Column:
    """Return true if ``rate`` (by default the parsed ``send_rate`` field) exceeds the threshold; never null."""
    rate = send_rate() if rate is None else rate
    return coalesce(rate > lit(threshold).cast("float"), lit(False))


def isp_label() -> Column:
    """Build the ``isp-province-city`` label from the raw fields. It has three parts even when some are missing."""
    parts = ", ".join(
        f"coalesce(public_ip_{part}, '')" for part in ("isp", "prov", "city")
    )
    return expr(f"concat_ws('-', {parts})")


def row_key() -> Column:
    """Build the join key shared by a report, its relay message and its stored record."""
    return expr("concat(peer_id, '-', time_ms)")


def event_time() -> Column:
    """Parse the device-reported ``time_ms`` as a timestamp, or return null unless it is exactly 13 digits."""
    millis = f"CASE WHEN time_ms RLIKE r'{_EPOCH_MILLIS_PATTERN}' THEN try_cast(time_ms AS bigint) END"
    return expr(f"timestamp_millis({millis})")


def event_time_error(event_ts: Column) -> Column:
    """Return the reason an event time is invalid ("late", "ahead" or "no_event_time"), or null if it is valid."""
    lag = micros_between(event_ts, "arrived_at")
    is_valid = F.abs(lag) <= CLOCK_TOLERANCE_MINUTES * MINUTE * MICROS_PER_SECOND
    return (
        when(is_valid, None)
        .when(lag > 0, "late")
        .when(lag < 0, "ahead")
        .otherwise("no_event_time")
    )
