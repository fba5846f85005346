"""Backfill records from text log files, and export records back to that format."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    replace,
    substring_index,
)

from relayscope.functions.aggregates import sum_columns
from relayscope.functions.clock import utc_text
from relayscope.functions.fields import event_time, is_bad, is_present
from relayscope.operators.joins import pair_messages
from relayscope.sinks.tables import (
    resolve_output_folder,
    replace_partitions,
    replace_table,
    write_lines,
)
from relayscope.sources.layouts import PUBLISH, RECORD_FIELDS, RELAY
from relayscope.sources.messages import Logs, serialize_payload, with_log_name
from relayscope.sources.servers import ServerList
from relayscope.sources.tables import read_lines, read_table


def backfill(
    spark: SparkSession,
    publish_dir: str,
    relay_dir: str,
    servers_dir: str,
    output_dir: str,
) -> DataFrame:
    """Join both logs and the server list from text files and store the records by event hour.

    Files have no arrival time, so lines are joined by key across the whole input. The ``records`` table is partitioned
    by ``event_hour`` (``yyyy-MM-dd-HH`` in UTC, or ``unknown``); a run overwrites the partitions it covers and returns
    the whole table. Invalid lines go to ``quarantine``, where a run overwrites only those from the same two directories.
    """
    logs = Logs(read_lines(spark, publish_dir), read_lines(spark, relay_dir))
    source_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{publish_dir}\n{relay_dir}")
    replace_table(logs.invalid(), f"{output_dir}/quarantine/source={source_id}")

    records = pair_messages(
        logs, ServerList.fixed(read_lines(spark, servers_dir)), same_minute=False
    )
    hour = replace(substring_index(utc_text(event_time()), ":", 1), lit(" "), lit("-"))
    records_with_hour = records.select(
        "row_key", *RECORD_FIELDS, coalesce(hour, lit("unknown")).alias("event_hour")
    )
    return replace_partitions(records_with_hour, f"{output_dir}/records", "event_hour")


def summarize_backfill(records: DataFrame) -> DataFrame:
    """Summarize record counts and completeness per event hour for the table written by ``backfill``."""
    counts_per_key = records.groupBy("event_hour", "row_key").agg(
        count("*").alias("records"),
        count("relay_ip").alias("with_relay"),
        count_if(is_present("server_machine_room")).alias("with_room"),
        count_if(is_bad()).alias("bad_records"),
    )
    return counts_per_key.groupBy("event_hour").agg(
        *sum_columns("records"),
        count("*").alias("row_keys"),
        *sum_columns("with_relay", "with_room", "bad_records"),
    )


def rebuild_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serialize stored records back to log lines, to replay real history in a test system once the logs are gone.

    Each log overwrites a directory named after its topic. A record produces a relay line only if it has a ``relay_ip``.
    Returns the written lines, with ``log_name`` and ``payload`` columns.
    """
    output = resolve_output_folder(spark, output_dir)
    records = read_table(spark, data_dir, "record_store")
    for layout, df in (
        (PUBLISH, records),
        (RELAY, records.filter(is_present("relay_ip"))),
    ):
        write_lines(
            df.select(serialize_payload(df, layout)), f"{output}/{layout.topic}"
        )
    reports, relays = (
        with_log_name(read_lines(spark, f"{output}/{layout.topic}"), layout)
        for layout in (PUBLISH, RELAY)
    )
    return reports.unionByName(relays)
