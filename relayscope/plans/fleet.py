"""Server list jobs: validation, version history and reconciliation against traffic."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    regexp_substr,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from relayscope.functions.fields import is_present
from relayscope.sinks.tables import (
    resolve_output_folder,
    replace_partitions,
    replace_table,
)
from relayscope.sources.layouts import RELAY, SERVER_FIELDS
from relayscope.sources.messages import valid_messages
from relayscope.sources.servers import (
    union_editions,
    edition_as_of,
    collect_edition_times,
    deduplicate_servers,
)
from relayscope.sources.tables import read_history, read_table


def read_all_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_editions(
        read_table(spark, data_dir, "server_info"),
        read_table(spark, data_dir, "server_editions"),
    )


def publish_edition(
    server_list: DataFrame, editions_path: str, edition_at: datetime
) -> None:
    """Append a full server list snapshot to the editions table. Streaming jobs pick it up on their next reload."""
    # The list is small and manually maintained. Write a single file so readers never see a partial edition.
    edition = server_list.select(
        lit(edition_at).alias("edition_at"), "payload"
    ).repartition("edition_at")
    edition.write.mode("append").parquet(editions_path)


def _traffic_aggregates() -> list[Column]:
    return [
        count("*").alias("messages"),
        count_distinct("peer_id").alias("devices"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    ]


def load_server_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed server, flagging duplicate entries and conflicting or missing rooms.

    ``status`` is "conflict", "no_room", "repeated" or "ok". All attributes come from a single entry for the server,
    preferring one with a room.
    """
    status = (
        when(col("rooms") > 1, "conflict")
        .when(col("rooms") == 0, "no_room")
        .when(col("listings") > 1, "repeated")
        .otherwise("ok")
    )
    servers = deduplicate_servers(read_table(spark, data_dir, "server_info"))
    return servers.withColumnRenamed("relay_ip", "ip").withColumn("status", status)


def reconcile_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the server list with relay traffic, classifying each server as active, unlisted or idle.

    Records of an unlisted server have no room, so it can fail without ever being blamed.
    """
    relays = valid_messages(read_table(spark, data_dir, "relay_log"), RELAY)
    listed_servers = deduplicate_servers(read_table(spark, data_dir, "server_info"))
    status = (
        when(col("listings").isNull(), "unlisted")
        .when(col("messages").isNull(), "idle")
        .otherwise("active")
    )
    return (
        relays.groupBy("relay_ip")
        .agg(*_traffic_aggregates())
        .join(listed_servers, "relay_ip", "full")
        .select(
            col("relay_ip").alias("ip"),
            status.alias("status"),
            col("server_machine_room").alias("room"),
            "messages",
            "devices",
            "first_seen",
            "last_seen",
        )
        .fillna(0, ["messages", "devices"])
    )


def suggest_server_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a room for each server that has traffic but no listed room, and so can never be blamed.

    ``basis`` is "history" if the room comes from the server's latest stored record that has one. The fallback is
    "subnet", the most common room among listed servers in the same /24. If neither is available, it is null.
    """
    subnet = regexp_substr("relay_ip", lit(r"^([0-9]+\.){3}")).alias("subnet")
    listed_rooms = (
        deduplicate_servers(read_table(spark, data_dir, "server_info"))
        .select("relay_ip", col("server_machine_room").alias("room"))
        .dropna()
    )
    subnet_rooms = (
        listed_rooms.groupBy(subnet, "room")
        .count()
        .groupBy("subnet")
        .agg(min_by("room", struct(-col("count"), "room")).alias("by_subnet"))
    )
    last_known_rooms = (
        read_history(spark, data_dir)
        .filter(is_present("relay_ip", "room"))
        .join(listed_rooms, "relay_ip", "left_anti")
        .groupBy("relay_ip")
        .agg(max_by("room", struct("written_at", "row_key")).alias("by_history"))
    )
    basis_candidates = (
        when(col(f"by_{basis}").isNotNull(), basis) for basis in ("history", "subnet")
    )
    return (
        valid_messages(read_table(spark, data_dir, "relay_log"), RELAY)
        .groupBy("relay_ip")
        .agg(count("*").alias("messages"))
        .join(listed_rooms, "relay_ip", "left_anti")
        .join(last_known_rooms, "relay_ip", "left")
        .select("*", subnet)
        .join(subnet_rooms, "subnet", "left")
        .withColumns(
            {
                "room": coalesce("by_history", "by_subnet"),
                "basis": coalesce(*basis_candidates),
            }
        )
        .select("relay_ip", "messages", "room", "basis")
    )


def stale_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic that gets a wrong or missing room if the server list is never refreshed.

    Compares each relay message's room in the initial list with its room as of its arrival time. Returns one
    row per server and mismatched pair of rooms.
    """
    editions = read_all_editions(spark, data_dir)
    servers = deduplicate_servers(editions, "edition_at")
    stale_rooms = servers.filter(col("edition_at").isNull()).selectExpr(
        "relay_ip", "server_machine_room AS stale_room"
    )
    current_rooms = servers.selectExpr(
        "edition_at", "relay_ip AS listed_ip", "server_machine_room AS current_room"
    )
    return (
        valid_messages(read_table(spark, data_dir, "relay_log"), RELAY)
        .withColumn(
            "in_force",
            edition_as_of(col("arrived_at"), collect_edition_times(editions)),
        )
        .join(stale_rooms, "relay_ip", "left")
        .join(
            current_rooms,
            expr("relay_ip = listed_ip AND in_force <=> edition_at"),
            "left",
        )
        .filter(~col("stale_room").eqNullSafe(col("current_room")))
        .groupBy("relay_ip", "stale_room", "current_room")
        .agg(*_traffic_aggregates())
    )


def build_server_versions(editions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per server and run of consecutive editions with unchanged attributes."""
    edition_times = lit(collect_edition_times(editions)).cast("array<bigint>")
    edition_index = coalesce(
        array_position(edition_times, unix_micros("edition_at")), lit(0)
    ).cast("int")
    attributes = struct(*SERVER_FIELDS)
    server_window = Window.partitionBy("relay_ip").orderBy("list_no")
    in_previous_edition = lag("list_no").over(server_window) == col("list_no") - 1
    is_unchanged = in_previous_edition & lag(attributes).over(server_window).eqNullSafe(
        attributes
    )
    versions = (
        deduplicate_servers(editions, "edition_at")
        .withColumn("list_no", edition_index)
        .withColumn("is_new", ~is_unchanged)
        .withColumn("version_no", count_if("is_new").over(server_window).cast("int"))
        .groupBy("relay_ip", "version_no", *SERVER_FIELDS)
        .agg(
            timestamp_micros(get(edition_times, F.min("list_no") - 1)).alias(
                "valid_from"
            ),
            timestamp_micros(get(edition_times, F.max("list_no"))).alias("valid_to"),
        )
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("relay_ip").orderBy("version_no")
    )
    ended_by = when(next_valid_from == col("valid_to"), "changed").when(
        col("valid_to").isNotNull(), "removed"
    )
    return versions.withColumn("ended_by", ended_by).withColumnRenamed("relay_ip", "ip")


def merge_editions(editions: DataFrame, output_dir: str) -> DataFrame:
    """Merge editions into the ``server_history`` table and return it. The merge is idempotent and order-independent.

    All merged editions are stored in ``server_lists``, so a late-arriving edition is still placed at the
    correct point in the history.
    """
    keyed_editions = editions.withColumn("edition_us", unix_micros("edition_at"))
    all_editions = replace_partitions(
        keyed_editions, f"{output_dir}/server_lists", "edition_us"
    )
    return replace_table(
        build_server_versions(all_editions), f"{output_dir}/server_history"
    )


def server_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the server list editions into an SCD Type 2 history of each server's location.

    A version is valid from ``valid_from`` to ``valid_to``; a null bound is open-ended. ``ended_by`` indicates whether
    the next edition "changed" or "removed" the server.
    """
    return merge_editions(
        read_all_editions(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
