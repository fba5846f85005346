"""Record table maintenance: backfills, retention and export.

Jobs that take ``data_dir`` operate on the ``records`` table in their output folder. It is initialized as a copy of
``record_store``, which is never modified.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from relayscope.functions.clock import day_start, utc_day
from relayscope.functions.fields import is_bad, is_present, text, text_or_empty
from relayscope.operators.joins import join_upserts
from relayscope.operators.skew import broadcast_if_small
from relayscope.plans.fleet import read_all_editions
from relayscope.scratch import materialize_measuring
from relayscope.sinks.cells import write_cells
from relayscope.sinks.records import RecordTable
from relayscope.sinks.tables import (
    resolve_output_folder,
    read_if_exists,
    replace_partitions,
)
from relayscope.sources.layouts import RELAY, RELAY_FIELDS, SERVER_FIELDS
from relayscope.sources.messages import valid_messages
from relayscope.sources.servers import deduplicate_servers
from relayscope.sources.tables import read_logs, read_servers, read_table

SUMMARY_SCHEMA = (
    "utc_day date, relay_ip string, records bigint, bad_records bigint, devices bigint"
)


def get_or_create_record_table(
    spark: SparkSession, data_dir: str, output_root: str
) -> RecordTable:
    """Return the record table under ``output_root``, initializing it from ``record_store`` on first use."""
    table = RecordTable(spark, f"{output_root}/records")
    if table.is_new():
        table.replace(read_table(spark, data_dir, "record_store"))
    return table


def export_store_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored records to ``cells`` as sorted key, family, qualifier and value rows for a bulk load."""
    return write_cells(
        read_table(spark, data_dir, "record_store"),
        f"{resolve_output_folder(spark, output_dir)}/cells",
    )


def fill_missing_server_fields(table: RecordTable, editions: DataFrame) -> DataFrame:
    """Backfill server fields on rows with a server but no room, using the latest edition that lists its room.

    Returns all candidate rows after the update, with a ``repaired`` flag.
    """
    latest_servers = (
        deduplicate_servers(editions, "edition_at")
        .filter(col("server_machine_room").isNotNull())
        .groupBy("relay_ip")
        .agg(F.max(struct("edition_at", *SERVER_FIELDS)).alias("details"))
    )
    candidates, metrics = materialize_measuring(
        table.read()
        .filter(is_present("relay_ip") & ~is_present("server_machine_room"))
        .join(latest_servers, "relay_ip", "left")
        .select("row_key", "details.*", col("details").isNotNull().alias("repaired")),
        rows=count("*"),
        repairs=count_if("repaired"),
    )
    if metrics["repairs"]:
        table.set_cells(candidates.filter("repaired"), SERVER_FIELDS)
    current_records = table.read().select("row_key", "relay_ip", *SERVER_FIELDS)
    return current_records.join(
        broadcast_if_small(candidates.select("row_key", "repaired"), metrics["rows"]),
        "row_key",
    )


def repair_server_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the room and other server fields of records that were stored while their server was unlisted.

    Returns the records that had a server but no room; ``repaired`` is true if a server list edition supplied one.
    """
    table = get_or_create_record_table(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    return fill_missing_server_fields(table, read_all_editions(spark, data_dir))


def merge_late_relays(
    table: RecordTable, relay_log: DataFrame, server_list: DataFrame
) -> DataFrame:
    """Backfill rows that have no relay from the earliest relay message with the same key, however late it arrived.

    Returns the repaired rows after the update, with the ID of the message used.
    """
    update_columns = RELAY_FIELDS + SERVER_FIELDS
    unmatched_keys = table.read().filter(col("relay_ip").isNull()).select("row_key")
    first_relay = F.min(
        struct("arrived_at", col("msg_id").alias("relay_msg_id"), *RELAY_FIELDS)
    )
    repairs, metrics = materialize_measuring(
        valid_messages(relay_log, RELAY)
        .join(unmatched_keys, "row_key", "left_semi")
        .groupBy("row_key")
        .agg(first_relay.alias("relay"))
        .select("row_key", "relay.*")
        .join(deduplicate_servers(server_list), "relay_ip", "left")
        .select("row_key", "relay_msg_id", *update_columns),
        repairs=count("*"),
    )
    if metrics["repairs"]:
        table.set_cells(repairs, update_columns)
    matched_relay_ids = broadcast_if_small(
        repairs.select("row_key", "relay_msg_id"), metrics["repairs"]
    )
    return matched_relay_ids.join(
        table.read().select("row_key", *update_columns), "row_key"
    )


def repair_late_relays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge relays that arrived outside their report's minute into the record table, so those records get a room.

    Set ``output_dir`` to the output of the streaming ingest. If the table is new, the logs are ingested first.
    """
    logs = read_logs(spark, data_dir)
    table = RecordTable(spark, f"{resolve_output_folder(spark, output_dir)}/records")
    if table.is_new():
        table.replace(read_table(spark, data_dir, "record_store"))
        table.upsert(join_upserts(logs, read_servers(spark, data_dir)))
    return merge_late_relays(
        table, logs.relay, read_table(spark, data_dir, "server_info")
    )


def compute_daily_server_totals(records: DataFrame) -> DataFrame:
    """Count records, bad records and distinct devices per day and server, using an empty string for a missing server."""
    return records.groupBy(
        utc_day("written_at").alias("utc_day"),
        text_or_empty("relay_ip").alias("relay_ip"),
    ).agg(
        count("*").alias("records"),
        count_if(is_bad()).alias("bad_records"),
        count_distinct(text("peer_id")).alias("devices"),
    )


def expire_records(table: RecordTable, summary_path: str, keep_days: int) -> None:
    """Roll up rows written before the table's last ``keep_days`` days into a daily summary table, then delete them.

    The summary partitions are overwritten first and the rows are then deleted atomically, so retrying an interrupted
    run neither loses nor double-counts data. Retained days without pending changes are not rewritten. Folders
    written by another run remain on disk and are listed by ``table.superseded_folders()``.
    """
    records = table.read()
    first_day, last_day = records.agg(
        utc_day(F.min("written_at")), utc_day(F.max("written_at"))
    ).first()
    if first_day is None or last_day - first_day < timedelta(days=keep_days):
        return
    cutoff_day = last_day - timedelta(days=keep_days - 1)
    expired = records.filter(col("written_at") < day_start(cutoff_day))
    replace_partitions(compute_daily_server_totals(expired), summary_path, "utc_day")
    table.compact(from_day=cutoff_day)
    table.vacuum()


def expire_old_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_days: int = 3,
) -> DataFrame:
    """Retain the record table's last ``keep_days`` days and roll up older rows into ``record_summary`` as daily totals.

    Returns the totals per day and server from both tiers, "detail" and "summary".
    """
    output_root = resolve_output_folder(spark, output_dir)
    table = get_or_create_record_table(spark, data_dir, output_root)
    summary_path = f"{output_root}/record_summary"
    expire_records(table, summary_path, keep_days)
    detail = compute_daily_server_totals(table.read()).withColumn("tier", lit("detail"))
    summary = read_if_exists(spark, summary_path, SUMMARY_SCHEMA).withColumn(
        "tier", lit("summary")
    )
    return detail.unionByName(summary).select(
        "utc_day", "relay_ip", "tier", "records", "bad_records", "devices"
    )
