"""Incident reports aggregated from per-minute blame results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from relayscope.functions.aggregates import sum_if, sum_columns
from relayscope.functions.clock import batch_hour_start, minute_to_timestamp
from relayscope.functions.fields import text, parse_field
from relayscope.functions.window_sets import block_index
from relayscope.operators.blame import (
    ENTITY_COLUMNS,
    explode_entities,
    localize,
    with_blamed_windows,
)
from relayscope.operators.episodes import ENTITY, find_episodes, find_escalations
from relayscope.operators.joins import (
    PATH_COLUMNS,
    filter_with_room,
    count_paths_from_logs,
    sender_columns,
    build_weighted_records,
)
from relayscope.operators.sliding import (
    WINDOW_MINUTES,
    explode_window_edges,
    assign_sliding_windows,
)
from relayscope.plans.localization import count_paths_with_room
from relayscope.scratch import materialize
from relayscope.sources.tables import read_logs, read_servers


def _episode_span():
    return minute_to_timestamp("first").alias("first_window"), minute_to_timestamp(
        col("until") - 1
    ).alias("last_window")


def blame_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group blame results into episodes with a start, an end and the gap since the entity's previous episode.

    An episode is a run of consecutive windows that blame the same entity; it ends at the first window that does not.
    """
    verdicts = localize(assign_sliding_windows(count_paths_with_room(spark, data_dir)))
    previous_end = lag("until").over(Window.partitionBy(*ENTITY).orderBy("episode_no"))
    return find_episodes(explode_window_edges(verdicts)).select(
        *ENTITY,
        *_episode_span(),
        (col("until") - col("first")).alias("windows"),
        "peak_suspects",
        "episode_no",
        (col("first") - previous_end).alias("quiet_minutes"),
    )


def blame_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transitions where blame escalates from a server to its room or a device to its ISP, or de-escalates.

    ``direction`` is "widened" or "narrowed", and ``windows_before`` is the duration of the previous verdict.
    """
    return find_escalations(
        localize(assign_sliding_windows(count_paths_with_room(spark, data_dir)))
    )


def episode_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices, sessions and viewers affected by each episode, to help prioritize fixes.

    An episode covers all of the entity's records in its windows. Devices and sessions are affected if they have a bad
    record, and each affected session contributes the maximum viewer count among its bad records.
    """
    session_columns = text("session_id").alias("session_id"), parse_field(
        "viewers", "int"
    ).alias("viewers")
    records = build_weighted_records(
        read_logs(spark, data_dir),
        read_servers(spark, data_dir),
        *sender_columns(),
        *session_columns,
    )
    traffic = materialize(
        filter_with_room(records)
        .groupBy(
            "minute",
            *PATH_COLUMNS,
            when(col("bad"), col("session_id")).alias("bad_session"),
        )
        .agg(
            *sum_columns("records"),
            sum_if(col("bad"), "records").alias("bad_records"),
            F.max("viewers").alias("viewers"),
        )
    )

    # Include block in the join key so each minute is compared only with the few episodes in the same hour.
    first_batch = col("first") - (WINDOW_MINUTES - 1)
    last_batch = col("until") - 1
    episode_blocks = find_episodes(
        explode_window_edges(localize(assign_sliding_windows(traffic)))
    ).select(
        *ENTITY,
        "first",
        "until",
        explode(sequence(block_index(first_batch), block_index(last_batch))).alias(
            "block"
        ),
    )
    episode_traffic = (
        traffic.select(
            "*", explode_entities(), block_index(col("minute")).alias("block")
        )
        .join(materialize(episode_blocks), [*ENTITY, "block"])
        .filter(col("minute").between(first_batch, last_batch))
    )

    episode_keys = [*ENTITY, "first", "until"]
    has_bad_session = col("bad_session").isNotNull()
    return (
        episode_traffic.groupBy(*episode_keys, "peer_id", "bad_session")
        .agg(
            *sum_columns("records", "bad_records"),
            greatest(F.max("viewers"), lit(0)).alias("viewers"),
        )
        .groupBy(*episode_keys)
        .agg(
            *sum_columns("records", "bad_records"),
            count_distinct(when(col("bad_records") > 0, col("peer_id"))).alias(
                "devices"
            ),
            count_if(has_bad_session).alias("sessions"),
            sum_if(has_bad_session, "viewers").alias("viewers"),
        )
        .select(
            *ENTITY,
            *_episode_span(),
            "records",
            "bad_records",
            "devices",
            "sessions",
            "viewers",
        )
    )


def bad_record_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each hour's bad records by cause: the kind of blamed entity, a missing relay or room, or unexplained.

    Each record is classified using the window that ends with its own batch.
    """
    counts = materialize(
        count_paths_from_logs(read_logs(spark, data_dir), read_servers(spark, data_dir))
    )
    verdicts = materialize(localize(assign_sliding_windows(filter_with_room(counts))))

    bad_counts = assign_sliding_windows(
        counts.filter(col("bad_records") > 0).withColumn(
            "hour_start", batch_hour_start("minute")
        ),
        length=1,
    )
    cause = when(col("relay_ip").isNull(), "no_relay").when(
        col("room").isNull(), "no_room"
    )
    for kind in ENTITY_COLUMNS:
        bad_counts = with_blamed_windows(bad_counts, verdicts, kind)
        cause = cause.when(col("windows").bitwiseAND(col(f"{kind}_blamed")) != 0, kind)
    return (
        bad_counts.groupBy("hour_start", cause.otherwise("unexplained").alias("cause"))
        .agg(*sum_columns("bad_records"), count_distinct("peer_id").alias("devices"))
        .withColumn(
            "hour_share",
            col("bad_records")
            / F.sum("bad_records").over(Window.partitionBy("hour_start")),
        )
    )


def server_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a server had only bad records, with the blame rule's detection delay for each.

    One good record exempts a server from blame for an hour, so a busy server is blamed late, or never if it recovers
    first. ``blamed_at`` is the first window in which the outage made the server a suspect, or null. An outage ends
    at a minute containing a good record, or after an hour with no records.
    """
    counts = count_paths_from_logs(
        read_logs(spark, data_dir), read_servers(spark, data_dir), by_device=False
    )
    server_window = Window.partitionBy("relay_ip").orderBy("minute")
    minute = col("minute")
    previous_minute = lag("minute").over(server_window)
    is_run_start = lag("good_minute").over(server_window).isNotNull() | (
        minute - previous_minute > WINDOW_MINUTES
    )
    outages = (
        filter_with_room(counts)
        .groupBy("relay_ip", "minute")
        .agg(*sum_columns("records", "bad_records"))
        .withColumn("good_minute", when(col("bad_records") < col("records"), minute))
        .withColumns(
            {
                "starts": is_run_start,
                "good_before": expr("lag(good_minute) IGNORE NULLS").over(
                    server_window
                ),
                "good_after": expr("lead(good_minute) IGNORE NULLS").over(
                    server_window
                ),
            }
        )
        .withColumn("outage", count_if("starts").over(server_window))
        .filter(col("good_minute").isNull())
        .groupBy("relay_ip", "outage", "good_before", "good_after")
        .agg(
            F.min(minute).alias("first"),
            F.max(minute).alias("last"),
            *sum_columns("bad_records"),
        )
    )
    earliest_detection = greatest("first", col("good_before") + WINDOW_MINUTES)
    blamed_minute = when(
        earliest_detection < least(col("last") + WINDOW_MINUTES, "good_after"),
        earliest_detection,
    )
    return outages.select(
        "relay_ip",
        minute_to_timestamp("first").alias("first_batch"),
        minute_to_timestamp("last").alias("last_batch"),
        "bad_records",
        minute_to_timestamp(blamed_minute).alias("blamed_at"),
        (blamed_minute - col("first")).alias("delay_minutes"),
    )
