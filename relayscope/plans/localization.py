"""Fault localization over archived logs, using a one-hour window that slides every minute."""

from collections.abc import Sequence
from datetime import datetime
from math import ceil, floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from relayscope.functions.clock import (
    HOUR,
    MINUTE,
    hour_start,
    minute_to_timestamp,
    time_slot,
    utc_day,
)
from relayscope.functions.fields import BAD_RATE, text
from relayscope.functions.window_sets import union_if
from relayscope.operators import hourly_blame
from relayscope.operators.blame import (
    DEVICE_STAGE,
    SERVER_STAGE,
    judge,
    localize,
    exclude_blamed_windows,
)
from relayscope.operators.episodes import (
    ENTITY,
    aggregate_blame_per_window,
    find_episodes,
)
from relayscope.operators.evidence import (
    compute_nested_verdicts,
    build_nested_evidence,
    rollup,
    verdicts_with_evidence,
)
from relayscope.operators.joins import (
    PATH_COLUMNS,
    join_records,
    filter_with_room,
    count_paths_from_logs,
    sender_columns,
)
from relayscope.operators.sliding import (
    WINDOW_MINUTES,
    between,
    explode_window_edges,
    assign_sliding_windows,
)
from relayscope.scratch import materialize, scratch_scope
from relayscope.sinks.tables import resolve_output_folder, replace_table
from relayscope.sources.tables import read_logs, read_servers

_SERVER_COLUMN_NAMES = {
    "member": "relay_ip",
    "group_name": "room",
    "members": "room_servers",
    "bad_members": "room_bad_servers",
}
_DEVICE_COLUMN_NAMES = {
    "member": "peer_id",
    "group_name": "isp_label",
    "members": "isp_devices",
    "bad_members": "isp_bad_devices",
}


def count_paths_with_room(
    spark: SparkSession, data_dir: str, threshold: float = BAD_RATE
) -> DataFrame:
    """Count the records that have a room per minute and path. Materialized so the logs are scanned only once."""
    return materialize(
        filter_with_room(
            count_paths_from_logs(
                read_logs(spark, data_dir), read_servers(spark, data_dir), threshold
            )
        )
    )


def _build_server_stage_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the server stage input. It is not grouped by device, so it scales with fleet size rather than traffic."""
    counts = count_paths_from_logs(
        read_logs(spark, data_dir), read_servers(spark, data_dir), by_device=False
    )
    return assign_sliding_windows(materialize(filter_with_room(counts)))


def _build_device_stage_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device stage input from the counts that the server stage leaves unexplained."""
    windowed_counts = assign_sliding_windows(count_paths_with_room(spark, data_dir))
    return materialize(
        exclude_blamed_windows(
            windowed_counts, materialize(judge(windowed_counts, SERVER_STAGE))
        )
    )


def localize_faults(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = BAD_RATE,
    window_minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """For each minute, identify the rooms, servers, ISPs and devices to blame for bad send rates in the past hour.

    Overwrites the ``blame_history`` table with the result.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/blame_history"
    with scratch_scope(spark):
        verdicts = localize(
            assign_sliding_windows(
                count_paths_with_room(spark, data_dir, threshold), window_minutes
            )
        )
        return replace_table(aggregate_blame_per_window(verdicts), path)


def compute_blame_between(
    minute_counts: DataFrame,
    start: datetime,
    end: datetime,
    window_minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Compute blame for windows ending from ``start`` to ``end`` inclusive, using only the ``minute_counts`` table.

    Reads only the daily partitions that those windows overlap.
    """
    first_minute = ceil(start.timestamp() / MINUTE)
    last_minute = floor(end.timestamp() / MINUTE)
    scan_start, scan_end = (
        minute_to_timestamp(lit(minute))
        for minute in (first_minute - window_minutes + 1, last_minute)
    )
    in_range = col("utc_day").between(utc_day(scan_start), utc_day(scan_end)) & col(
        "batch_end"
    ).between(scan_start, scan_end)
    counts = minute_counts.filter(in_range).withColumn(
        "minute", time_slot("batch_end", MINUTE)
    )
    return aggregate_blame_per_window(
        localize(
            between(
                assign_sliding_windows(counts, window_minutes),
                first_minute,
                last_minute,
            )
        )
    )


def server_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each server's records and its room's active servers per window, for all records and for bad records.

    Returns one row per window, ``subset`` and server. A server seen in several rooms is reported under the one that
    sorts first, but counts toward ``room_servers`` in each.
    """
    return rollup(
        _build_server_stage_input(spark, data_dir), SERVER_STAGE
    ).withColumnsRenamed(_SERVER_COLUMN_NAMES)


def server_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return server stage verdicts with their evidence, one row per window and server with bad records.

    If all of the server's records are bad, ``verdict`` blames its room ("room") or the server ("ip"); otherwise it is null.
    """
    return verdicts_with_evidence(
        _build_server_stage_input(spark, data_dir), SERVER_STAGE
    ).withColumnsRenamed(_SERVER_COLUMN_NAMES)


def device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's unexplained records and its ISP's active devices per window, for all and for bad records.

    Returns one row per window, ``subset`` and device. A roaming device is reported under the ISP label that sorts
    first, but counts toward ``isp_devices`` in each.
    """
    return rollup(
        _build_device_stage_input(spark, data_dir), DEVICE_STAGE
    ).withColumnsRenamed(_DEVICE_COLUMN_NAMES)


def device_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device stage verdicts with their evidence for devices with bad records.

    Counts only records that the server stage leaves unexplained. If all of a device's remaining records are bad,
    ``verdict`` blames its ISP ("isp") or the device ("cid"); otherwise it is null.
    """
    return verdicts_with_evidence(
        _build_device_stage_input(spark, data_dir), DEVICE_STAGE
    ).withColumnsRenamed(_DEVICE_COLUMN_NAMES)


def server_verdicts_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute server stage verdicts over nested sliding windows, which have a 119-minute lookback.

    This reproduces a job that windows an already windowed stream, so results can be compared while
    migrating away from such a job.
    """
    windowed_counts = _build_server_stage_input(spark, data_dir)
    return build_nested_evidence(
        compute_nested_verdicts(windowed_counts, SERVER_STAGE),
        windowed_counts,
        SERVER_STAGE,
    ).withColumnsRenamed(_SERVER_COLUMN_NAMES)


def device_verdicts_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device stage verdicts from the residual counts of ``server_verdicts_nested``, summed over the last 60 windows."""
    windowed_counts = assign_sliding_windows(count_paths_with_room(spark, data_dir))
    residual = materialize(
        exclude_blamed_windows(
            windowed_counts,
            materialize(compute_nested_verdicts(windowed_counts, SERVER_STAGE)),
        )
    )
    return build_nested_evidence(
        compute_nested_verdicts(residual, DEVICE_STAGE), residual, DEVICE_STAGE
    ).withColumnsRenamed(_DEVICE_COLUMN_NAMES)


def nested_window_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows in which single and nested windowing agree and differ for each blamed entity.

    This shows which alerts would be added or removed by migrating away from nested windows.
    """
    windowed_counts = assign_sliding_windows(count_paths_with_room(spark, data_dir))
    server_blame = materialize(compute_nested_verdicts(windowed_counts, SERVER_STAGE))
    nested_blame = server_blame.unionByName(
        compute_nested_verdicts(
            materialize(exclude_blamed_windows(windowed_counts, server_blame)),
            DEVICE_STAGE,
        )
    )
    combined_blame = nested_blame.withColumn("is_nested", lit(True)).unionByName(
        localize(windowed_counts), allowMissingColumns=True
    )
    mask_exprs = {
        "both_windows": "single & nested",
        "single_only": "single & ~nested",
        "nested_only": "nested & ~single",
    }
    return (
        combined_blame.groupBy("block", *ENTITY)
        .agg(
            union_if(col("is_nested").isNull()).alias("single"),
            union_if(col("is_nested")).alias("nested"),
        )
        .groupBy(*ENTITY)
        .agg(
            *(
                F.sum(bit_count(expr(mask_expr))).alias(name)
                for name, mask_expr in mask_exprs.items()
            )
        )
    )


def residual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records not explained by a blamed room or server, using hourly tumbling windows on arrival time.

    These are the input for device and ISP analysis. Good records from a blamed room are also excluded.
    """
    joined = join_records(
        read_logs(spark, data_dir), read_servers(spark, data_dir)
    ).select(
        hour_start("arrived_at").alias("hour_start"),
        "msg_id",
        "relay_msg_id",
        "relay_ip",
        text("server_machine_room").alias("room"),
        *sender_columns(),
    )
    records = materialize(filter_with_room(joined))
    counts = records.withColumns(
        {"records": lit(1), "bad_records": col("bad").cast("int")}
    )
    residual = hourly_blame.exclude_blamed(
        records,
        materialize(hourly_blame.compute_stage_blame(counts, SERVER_STAGE)),
        SERVER_STAGE,
    )
    window_end = timestamp_seconds(unix_seconds("hour_start") + HOUR)
    return residual.select(
        window_end.alias("window_end"), "msg_id", "relay_msg_id", *PATH_COLUMNS, "bad"
    )


def window_length_sweep(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (15, 30, 60, 120)
) -> DataFrame:
    """Compare the detection time, duration and stability of each entity's blame across window lengths.

    Per length and entity, ``windows`` counts the windows that blame it and ``episodes`` counts their consecutive runs.
    """
    counts = count_paths_with_room(spark, data_dir).withColumn(
        "window_minutes", explode(lit(list(lengths)))
    )
    verdicts = localize(
        assign_sliding_windows(counts, col("window_minutes")),
        scope=("window_minutes", "block"),
    )
    keys = ("window_minutes", *ENTITY)
    return (
        find_episodes(explode_window_edges(verdicts), keys)
        .groupBy(*keys)
        .agg(
            F.sum(col("until") - col("first")).alias("windows"),
            count("*").alias("episodes"),
            minute_to_timestamp(F.min("first")).alias("first_window"),
            minute_to_timestamp(F.max("until") - 1).alias("last_window"),
        )
    )
