"""Broadcast session reports built from the stored records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    struct,
    timestamp_millis,
    unix_millis,
)

from relayscope.functions.aggregates import count_records, sum_columns
from relayscope.functions.clock import HOUR, MINUTE, time_slot
from relayscope.functions.fields import is_present, text, parse_field
from relayscope.operators.sequences import (
    merge_runs,
    with_lag_columns,
    with_running_totals,
)
from relayscope.scratch import materialize
from relayscope.sources.messages import SESSION_KEYS
from relayscope.sources.tables import read_history

EVENT_ORDER = ["event_time", "row_key"]


def filter_session_records(history_df: DataFrame) -> DataFrame:
    """Return the stored records that have all session keys and an event time."""
    return history_df.filter(is_present(*SESSION_KEYS) & col("event_time").isNotNull())


def event_slot() -> Column:
    """Return the ten-minute event-time bucket. Its size is bounded: a device stores at most one record per ms."""
    return time_slot("event_time", 10 * MINUTE)


def session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, send rate, longest run of bad records, peak viewers and server count.

    Records are ordered by the device's event time. Any record that is not bad ends a run for ``longest_bad_run``;
    a time gap does not.
    """
    records_df = filter_session_records(read_history(spark, data_dir))
    totals_df = records_df.groupBy(*SESSION_KEYS).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        *count_records(),
        avg("rate").alias("mean_rate"),
        F.max(parse_field("viewers", "int")).alias("peak_viewers"),
        count_distinct(text("relay_ip")).alias("servers"),
    )
    runs_df = merge_runs(
        records_df.select(
            *SESSION_KEYS, *EVENT_ORDER, col("bad").cast("bigint").alias("bad_run")
        ),
        SESSION_KEYS,
        EVENT_ORDER,
        event_slot(),
        continues=lambda previous: (previous("bad_run") > 0) == (col("bad_run") > 0),
        aggregates=sum_columns("bad_run"),
    )
    return totals_df.join(
        runs_df.groupBy(*SESSION_KEYS).agg(F.max("bad_run").alias("longest_bad_run")),
        SESSION_KEYS,
    )


def server_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per pair of rooms, whether moving a session to another server resolves or causes bad send rates.

    A handover is two consecutive records of a session on different servers. It counts as ``cured`` if only the
    first is bad, and as ``spoiled`` if only the second is.
    """
    records_df = (
        filter_session_records(read_history(spark, data_dir))
        .filter(is_present("relay_ip", "room") & col("rate").isNotNull())
        .select(
            *SESSION_KEYS,
            *EVENT_ORDER,
            struct("relay_ip", "room", "rate", "bad").alias("after"),
        )
    )
    before = col("previous_1")
    after = col("after")
    return (
        with_lag_columns(records_df, SESSION_KEYS, EVENT_ORDER, event_slot(), after)
        .filter(before["relay_ip"] != after["relay_ip"])
        .groupBy(before["room"].alias("from_room"), after["room"].alias("to_room"))
        .agg(
            count("*").alias("handovers"),
            count_if(before["bad"] & ~after["bad"]).alias("cured"),
            count_if(~before["bad"] & after["bad"]).alias("spoiled"),
            avg(before["rate"]).alias("mean_rate_before"),
            avg(after["rate"]).alias("mean_rate_after"),
        )
    )


def server_peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per server, to distinguish overload from failure.

    A session is active on a server from its first to its last record there. ``bad_at_peak`` counts the sessions
    active at the earliest peak that had a bad record on that server at any time.
    """
    intervals_df = (
        filter_session_records(read_history(spark, data_dir))
        .filter(is_present("relay_ip"))
        .groupBy("relay_ip", *SESSION_KEYS)
        .agg(
            unix_millis(F.min("event_time")).alias("first_ms"),
            unix_millis(F.max("event_time")).alias("last_ms"),
            bool_or("bad").cast("int").alias("suffered"),
        )
    )
    # The interval end is inclusive, so decrement the count one millisecond later.
    boundary_events = expr(
        "stack(2, first_ms, 1, 1, suffered, last_ms + 1, 0, -1, -suffered) AS (ms, stays, open, bad)"
    )
    events_df = intervals_df.select("relay_ip", boundary_events)
    deltas_df = materialize(
        events_df.groupBy("relay_ip", "ms").agg(*sum_columns("stays", "open", "bad"))
    )
    concurrency_df = with_running_totals(
        deltas_df,
        ["relay_ip"],
        "ms",
        time_slot(timestamp_millis("ms"), HOUR),
        ["open", "bad"],
    )
    peak = max_by(
        struct("open_so_far", "ms", "bad_so_far"), struct("open_so_far", -col("ms"))
    )
    return (
        concurrency_df.groupBy("relay_ip")
        .agg(*sum_columns("stays"), peak.alias("peak"))
        .select(
            "relay_ip",
            "stays",
            col("peak.open_so_far").alias("peak_sessions"),
            timestamp_millis("peak.ms").alias("peak_at"),
            col("peak.bad_so_far").alias("bad_at_peak"),
        )
    )
