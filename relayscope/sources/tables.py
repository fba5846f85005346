"""Readers for the input tables, stored as Parquet files or folders at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from relayscope.functions.clock import hour_start, utc_day
from relayscope.functions.fields import event_time, is_bad, isp_label, send_rate
from relayscope.sources.layouts import RECORD_FIELDS
from relayscope.sources.messages import MESSAGE_SCHEMA, Logs
from relayscope.sources.servers import ServerList

RECORD_SCHEMA = "row_key string, written_at timestamp, " + ", ".join(
    f"{name} string" for name in RECORD_FIELDS
)
EDITION_SCHEMA = "edition_at timestamp, payload string"

TABLE_SCHEMAS = {
    "publish_log": MESSAGE_SCHEMA,
    "relay_log": MESSAGE_SCHEMA,
    "server_info": "payload string",
    "server_editions": EDITION_SCHEMA,
    "record_store": RECORD_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_logs(spark: SparkSession, data_dir: str) -> Logs:
    return Logs(
        read_table(spark, data_dir, "publish_log"),
        read_table(spark, data_dir, "relay_log"),
    )


def read_servers(spark: SparkSession, data_dir: str) -> ServerList:
    return ServerList.fixed(read_table(spark, data_dir, "server_info"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into a ``payload`` column with one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "payload")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored records with derived reporting columns. Spark prunes any that a report does not use.

    Renames ``server_machine_room`` to ``room`` and adds ``rate`` (the parsed send rate), ``bad``,
    ``isp_label``, ``event_time``, and the ``utc_day`` and ``hour_start`` of the row's last write.
    """
    records_df = read_table(spark, data_dir, "record_store").withColumnRenamed(
        "server_machine_room", "room"
    )
    return records_df.withColumns(
        {
            "rate": send_rate(),
            "bad": is_bad(),
            "isp_label": isp_label(),
            "event_time": event_time(),
            "utc_day": utc_day("written_at"),
            "hour_start": hour_start("written_at"),
        }
    )
