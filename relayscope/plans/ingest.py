"""Ingestion jobs that parse, validate and join raw messages into records."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayscope.functions.clock import MINUTE, batch_minute, minute_to_timestamp
from relayscope.functions.fields import BAD_RATE, is_bad, isp_label, send_rate, text
from relayscope.operators.joins import (
    PATH_COLUMNS,
    join_records,
    filter_with_room,
    count_paths_from_logs,
)
from relayscope.sinks.tables import (
    resolve_output_folder,
    read_if_exists,
    replace_period,
    replace_table,
)
from relayscope.sources.layouts import PUBLISH, RELAY, RELAY_FIELDS, SERVER_FIELDS
from relayscope.sources.messages import with_log_name, parse_messages, valid_messages
from relayscope.sources.tables import read_logs, read_servers, read_table


def parse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse device reports into named, typed columns, with their key, event time and ISP label.

    Returns one row per valid message, including duplicates. Fields that are missing or cannot be cast are null.
    """
    return parse_messages(read_table(spark, data_dir, "publish_log"), PUBLISH)


def parse_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse relay messages into named columns, with their key and event time.

    Returns one row per valid message, including duplicates. All fields are strings, and null if missing.
    """
    return parse_messages(read_table(spark, data_dir, "relay_log"), RELAY)


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages with no valid key and record why, so malformed data is visible without failing a job.

    Writes and returns the ``quarantine`` table. Also writes ``message_counts`` with the number of messages per
    log and reason, where valid messages have the reason "valid".
    """
    output_root = resolve_output_folder(spark, output_dir)
    logs = read_logs(spark, data_dir)
    invalid_messages = replace_table(logs.invalid(), f"{output_root}/quarantine")

    # Compute the valid count as total minus invalid to avoid reading the payloads twice.
    all_messages = with_log_name(logs.publish, PUBLISH).unionByName(
        with_log_name(logs.relay, RELAY)
    )
    count_deltas = all_messages.selectExpr(
        "log_name", "'valid' AS reason", "1 AS messages"
    ).unionByName(
        invalid_messages.selectExpr(
            "log_name", "stack(2, reason, 1, 'valid', -1) AS (reason, messages)"
        )
    )
    counts = count_deltas.groupBy("log_name", "reason").agg(
        F.sum("messages").alias("messages")
    )
    replace_table(counts, f"{output_root}/message_counts")
    return invalid_messages


def enrich_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each relay message with its server's room, province, city and ISP, one row per matching list entry.

    Messages from unlisted servers are kept, with ``listed`` set to false.
    """
    relays = valid_messages(read_table(spark, data_dir, "relay_log"), RELAY)
    enriched = read_servers(spark, data_dir).attach(relays)
    return enriched.select(
        "msg_id", "arrived_at", "row_key", *RELAY_FIELDS, *SERVER_FIELDS, "listed"
    )


def join_publish_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 42-field records by left joining reports to relay messages from the same minute and their servers.

    Fields are raw strings. Duplicates on any side fan out, an unmatched report is kept once, and unmatched relays
    are dropped; ``orphan_relays`` lists those.
    """
    return join_records(read_logs(spark, data_dir), read_servers(spark, data_dir))


def bad_records(
    spark: SparkSession, data_dir: str, threshold: float = BAD_RATE
) -> DataFrame:
    """Return the joined records that have a bad send rate, with their device, ISP, server and room.

    Includes records without a relay or a room, although the blame rule excludes them.
    """
    return (
        join_publish_relay(spark, data_dir)
        .filter(is_bad(threshold=threshold))
        .select(
            "msg_id",
            "relay_msg_id",
            "batch_end",
            "peer_id",
            isp_label().alias("isp_label"),
            "relay_ip",
            text("server_machine_room").alias("room"),
            send_rate().alias("send_rate"),
        )
    )


def minute_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pre-aggregate record counts per minute and path, so blame for any window can be computed without the logs.

    Writes to the ``minute_counts`` table, partitioned by ``utc_day``. Overwrites only the time range that the
    logs span and returns the whole table.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/minute_counts"
    logs = read_logs(spark, data_dir)
    counts = filter_with_room(
        count_paths_from_logs(logs, read_servers(spark, data_dir))
    ).select(
        minute_to_timestamp("minute").alias("batch_end"),
        *PATH_COLUMNS,
        "records",
        "bad_records",
    )
    minute_bounds = logs.publish.agg(
        batch_minute(F.min("arrived_at")), batch_minute(F.max("arrived_at"))
    ).first()
    if minute_bounds[0] is not None:
        first_batch_end, last_batch_end = (
            datetime.fromtimestamp(minute * MINUTE, timezone.utc)
            for minute in minute_bounds
        )
        replace_period(counts, path, "batch_end", first_batch_end, last_batch_end)
    return read_if_exists(spark, path, counts.schema.toDDL()).select(*counts.columns)
