"""Join device reports to their relay messages and then to the server list.

Duplicate keys on any side fan out the join. Only ``join_records`` has to produce every combination. The other variants
pre-aggregate each side per key, so a key that appears a million times in both logs still joins as one row.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, spark_partition_id, struct

from relayscope.functions.aggregates import sum_if
from relayscope.functions.clock import minute_to_timestamp
from relayscope.functions.fields import BAD_RATE, is_bad, isp_label, text
from relayscope.operators.skew import HotKeys, fits_one_task, sample_for_skew
from relayscope.sources.layouts import (
    PUBLISH,
    RECORD_FIELDS,
    RELAY,
    RELAY_FIELDS,
    SERVER_FIELDS,
)
from relayscope.sources.messages import Logs, batched_messages, valid_messages
from relayscope.sources.servers import ServerList

BATCH_JOIN_KEYS = ["row_key", "minute"]

# A record's network path: from a device on an ISP to a server in a room.
PATH_COLUMNS = ["peer_id", "isp_label", "relay_ip", "room"]
PATH_COUNT_SCHEMA = (
    "minute bigint, peer_id string, isp_label string, relay_ip string, room string, "
    "records bigint, bad_records bigint"
)


def pair_messages(
    logs: Logs, servers: ServerList, same_minute: bool = True
) -> DataFrame:
    """Left join valid reports to relays on row key (and minute, by default), then to all matching server listings."""
    parse, join_keys = (
        (batched_messages, BATCH_JOIN_KEYS)
        if same_minute
        else (valid_messages, ["row_key"])
    )
    # Lines read from text files have no message ids, so salt duplicates by their input partition instead.
    has_ids = "msg_id" in logs.relay.columns
    id_columns = [col("msg_id").alias("relay_msg_id")] if has_ids else []
    salt = (F.hash("msg_id") if has_ids else spark_partition_id()).alias("salt")
    reports = parse(logs.publish, PUBLISH).select("*", salt)
    relays = parse(logs.relay, RELAY).select(
        *join_keys, *id_columns, *RELAY_FIELDS, salt
    )
    hot_keys = HotKeys(
        parse(sample_for_skew(logs.publish), PUBLISH),
        parse(sample_for_skew(logs.relay), RELAY),
        join_keys,
    )
    return servers.attach(hot_keys.join(reports, relays, "left"))


def join_records(logs: Logs, servers: ServerList) -> DataFrame:
    """Build the 42-field records by joining each report to its same-minute relays and their servers."""
    edition_columns = [] if servers.serving_edition is None else ["edition_at"]
    return pair_messages(logs, servers).select(
        "msg_id",
        "relay_msg_id",
        "arrived_at",
        minute_to_timestamp("minute").alias("batch_end"),
        "row_key",
        *RECORD_FIELDS,
        *edition_columns,
    )


def join_weighted(
    reports: DataFrame, relays: DataFrame, servers: ServerList
) -> DataFrame:
    """Return the joined records with duplicates collapsed into one row and counted in ``records``.

    ``reports`` must have ``row_key``, ``minute`` and any other columns the caller needs. The result adds ``relay_ip``
    (null if no relay matches) and ``room`` (null if missing).
    """
    report_counts = reports.groupBy(*reports.columns).agg(count("*").alias("reports"))
    relay_counts = relays.groupBy(*BATCH_JOIN_KEYS, "relay_ip").agg(
        count("*").alias("relays")
    )
    rooms = servers.aggregated(
        count("*").alias("listings"), by=[text("server_machine_room").alias("room")]
    )
    record_count = expr("reports * coalesce(relays, 1) * coalesce(listings, 1)")
    joined = rooms.attach(report_counts.join(relay_counts, BATCH_JOIN_KEYS, "left"))
    return joined.select(
        *reports.columns, "relay_ip", "room", record_count.alias("records")
    )


def build_weighted_records(
    logs: Logs, servers: ServerList, *columns: Column | str
) -> DataFrame:
    """Run ``join_weighted`` on raw logs, keeping the given report columns or expressions."""
    reports = batched_messages(logs.publish, PUBLISH).select(*BATCH_JOIN_KEYS, *columns)
    return join_weighted(reports, batched_messages(logs.relay, RELAY), servers)


def sender_columns(threshold: float = BAD_RATE) -> list[Column]:
    """Return the report columns required by the blame rule."""
    return [
        col("peer_id"),
        isp_label().alias("isp_label"),
        is_bad(threshold=threshold).alias("bad"),
    ]


def count_paths(weighted_records: DataFrame) -> DataFrame:
    """Sum total and ``bad`` record weights, grouped by minute and whichever path columns are present."""
    return weighted_records.groupBy(
        "minute", *(name for name in PATH_COLUMNS if name in weighted_records.columns)
    ).agg(
        F.sum("records").alias("records"),
        sum_if(col("bad"), "records").alias("bad_records"),
    )


def count_paths_from_logs(
    logs: Logs, servers: ServerList, threshold: float = BAD_RATE, by_device: bool = True
) -> DataFrame:
    """Count total and bad joined records per minute and path, including those without a room."""
    columns = (
        sender_columns(threshold)
        if by_device
        else [is_bad(threshold=threshold).alias("bad")]
    )
    return count_paths(build_weighted_records(logs, servers, *columns))


def filter_with_room(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null room, the only ones the blame rule evaluates."""
    return df.filter(col("room").isNotNull())


def _last_non_null_values(fields: Sequence[str], order_by: str) -> list[Column]:
    return [
        expr(
            f"max_by({field}, {order_by}) FILTER (WHERE {field} IS NOT NULL) AS {field}"
        )
        for field in fields
    ]


def join_upserts(logs: Logs, servers: ServerList) -> DataFrame:
    """Return one row per key and minute, as if its joined records were upserted in order.

    Records are ordered by report arrival time and id, relay id, then server fields. Nulls never overwrite a value.
    Every report joins to every relay of its key and minute, so each side's last values can be computed independently.
    """
    last_listing = servers.aggregated(
        *_last_non_null_values(SERVER_FIELDS, f"struct({', '.join(SERVER_FIELDS)})")
    )
    sides = batched_messages(logs.publish, PUBLISH), last_listing.attach(
        batched_messages(logs.relay, RELAY)
    )
    row_count = logs.publish.select("msg_id").union(logs.relay.select("msg_id")).count()
    if fits_one_task(row_count):
        return _join_last_values(*sides)
    samples = batched_messages(
        sample_for_skew(logs.publish), PUBLISH
    ), batched_messages(sample_for_skew(logs.relay), RELAY)
    hot_keys = HotKeys(*samples, BATCH_JOIN_KEYS)
    reports, relays = (
        hot_keys.deal(side.withColumn("salt", F.hash("msg_id")), row_count)
        for side in sides
    )
    return reduce(DataFrame.unionByName, map(_join_last_values, reports, relays))


def _join_last_values(reports: DataFrame, relays: DataFrame) -> DataFrame:
    arrival_order = "struct(arrived_at, msg_id)"
    required = PUBLISH.fields[: PUBLISH.min_pieces]
    optional = PUBLISH.fields[PUBLISH.min_pieces :]
    reports = (
        reports.groupBy(*BATCH_JOIN_KEYS)
        .agg(
            max_by(struct(*required), expr(arrival_order)).alias("last"),
            *_last_non_null_values(optional, arrival_order),
        )
        .select(*BATCH_JOIN_KEYS, "last.*", *optional)
    )
    relays = relays.groupBy(*BATCH_JOIN_KEYS).agg(
        *_last_non_null_values(RELAY_FIELDS + SERVER_FIELDS, "msg_id")
    )
    joined = reports.join(relays, BATCH_JOIN_KEYS, "left")
    return joined.select(
        "row_key", minute_to_timestamp("minute").alias("written_at"), *RECORD_FIELDS
    )
