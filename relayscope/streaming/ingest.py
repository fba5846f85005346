"""Streaming ingestion: join both logs with the server list and store the records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from relayscope.functions.aggregates import count_records
from relayscope.functions.fields import is_bad
from relayscope.operators.joins import join_records, join_upserts
from relayscope.sinks.records import RecordTable
from relayscope.sinks.tables import BatchLog, resolve_output_folder
from relayscope.sources.layouts import RECORD_FIELDS
from relayscope.sources.messages import INVALID_MESSAGE_SCHEMA
from relayscope.sources.tables import read_table, table_path
from relayscope.streaming.minutes import (
    AffectedMinutes,
    MinuteRecomputeJob,
    ServerSource,
)
from relayscope.streaming.replay import replay

_QUARANTINE_SCHEMA = f"{INVALID_MESSAGE_SCHEMA}, topic string"
JOINED_SCHEMA = (
    "msg_id bigint, relay_msg_id bigint, arrived_at timestamp, batch_end timestamp, row_key string, "
    + "".join(f"{field} string, " for field in RECORD_FIELDS)
    + "edition_at timestamp"
)


class RecordIngest(MinuteRecomputeJob):
    """Upserts joined records into the ``records`` table and writes invalid messages to ``quarantine``."""

    def __init__(self, spark: SparkSession, output_dir: str, servers: ServerSource):
        super().__init__(spark, output_dir, servers)
        self.records = RecordTable(spark, f"{output_dir}/records")
        self.quarantine = BatchLog(
            spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA
        )

    def update(self, affected: AffectedMinutes) -> None:
        self.concurrently(
            lambda: self.store_records(affected), lambda: self.set_aside(affected)
        )

    def store_records(self, affected: AffectedMinutes) -> None:
        self.records.upsert(join_upserts(affected.logs, affected.servers))

    def set_aside(self, affected: AffectedMinutes) -> None:
        invalid_messages = affected.new_messages.filter(col("reason").isNotNull())
        self.quarantine.write(
            invalid_messages.to(StructType.fromDDL(_QUARANTINE_SCHEMA)),
            affected.batch_id,
        )

    def invalid_counts(self) -> DataFrame:
        """Count quarantined messages by log and reason."""
        return (
            self.quarantine.read()
            .groupBy("log_name", "reason")
            .agg(count("*").alias("messages"))
        )

    def result(self) -> DataFrame:
        return self.records.read()


class JoinedRecordLog(MinuteRecomputeJob):
    """Appends every joined record to the ``joined`` table, with the server list edition used to enrich it."""

    def __init__(self, spark: SparkSession, output_dir: str, servers: ServerSource):
        super().__init__(spark, output_dir, servers)
        self.joined = BatchLog(spark, f"{output_dir}/joined", JOINED_SCHEMA)

    def update(self, affected: AffectedMinutes) -> None:
        self.joined.write(
            join_records(affected.logs, affected.servers), affected.batch_id
        )

    def result(self) -> DataFrame:
        return self.joined.read_latest("batch_end")


def ingest_records_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the logs, apply them as cell-level upserts to a copy of the record table, and return that copy."""
    servers = ServerSource(read_table(spark, data_dir, "server_info"))
    job = RecordIngest(spark, resolve_output_folder(spark, output_dir), servers)
    if job.records.is_new():
        job.records.replace(read_table(spark, data_dir, "record_store"))
    return replay(job, data_dir)


def count_records_per_edition(joined_records: DataFrame) -> DataFrame:
    """Count the records in the ``joined`` table by server list edition, server and room."""
    return (
        joined_records.filter(col("relay_ip").isNotNull())
        .withColumn("bad", is_bad())
        .groupBy("edition_at", "relay_ip", col("server_machine_room").alias("room"))
        .agg(*count_records())
    )


def refresh_servers_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the logs with a daily reload of the server list, and count the records enriched by each edition.

    ``edition_at`` is null for the initial list. An edition that is superseded before a reload is never used.
    """
    servers = ServerSource(
        read_table(spark, data_dir, "server_info"),
        table_path(data_dir, "server_editions"),
    )
    return count_records_per_edition(
        replay(
            JoinedRecordLog(spark, resolve_output_folder(spark, output_dir), servers),
            data_dir,
        )
    )
