"""Detect servers that stop relaying. They produce no records, so the blame rule can never flag them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lead, lit, unix_micros

from relayscope.functions.clock import MICROS_PER_SECOND, MINUTE, time_slot
from relayscope.scratch import materialize_measuring
from relayscope.sinks.tables import resolve_output_folder
from relayscope.sinks.upserts import UpsertTable
from relayscope.sources.layouts import RELAY
from relayscope.sources.messages import Logs, valid_messages
from relayscope.streaming.job import MicroBatchJob
from relayscope.streaming.replay import replay
from relayscope.streaming.state import MicroBatch

SILENCE_SCHEMA = (
    "relay_ip string, last_seen timestamp, back_at timestamp, silent_seconds bigint"
)


class SilentServers(MicroBatchJob):
    """Maintains ``silences``, adding a row once a server is inactive for over ``quiet_minutes`` of stream time.

    Each batch updates the duration, and ``back_at`` is set when the server resumes. State holds one row per server.
    """

    logs = (RELAY,)

    def __init__(self, spark: SparkSession, output_dir: str, quiet_minutes: int = 60):
        super().__init__(spark, output_dir)
        self.quiet_seconds = quiet_minutes * MINUTE
        self.silences = UpsertTable(
            spark,
            f"{output_dir}/silences",
            SILENCE_SCHEMA,
            key=["relay_ip", "last_seen"],
        )

    def process(self, batch: MicroBatch) -> None:
        relays = valid_messages(Logs.split(batch.messages).relay, RELAY)
        # A gap over the threshold cannot fit in a slot of that length, so only a slot's first and last message matter.
        gaps, metrics = materialize_measuring(
            batch.carried("servers", "relay_ip string, last_seen timestamp")
            .unionByName(relays.selectExpr("relay_ip", "arrived_at AS last_seen"))
            .groupBy(
                "relay_ip", time_slot("last_seen", self.quiet_seconds).alias("slot")
            )
            .agg(
                F.min("last_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .withColumn(
                "back_at",
                lead("first_seen").over(Window.partitionBy("relay_ip").orderBy("slot")),
            ),
            newest=unix_micros(F.max("last_seen")),
        )
        gap_us = coalesce(unix_micros("back_at"), lit(metrics["newest"])) - unix_micros(
            "last_seen"
        )
        silences = gaps.filter(gap_us > self.quiet_seconds * MICROS_PER_SECOND).select(
            "relay_ip",
            "last_seen",
            "back_at",
            floor(gap_us / MICROS_PER_SECOND).alias("silent_seconds"),
        )
        latest_per_server = gaps.filter(col("back_at").isNull()).select(
            "relay_ip", "last_seen"
        )
        self.concurrently(
            lambda: self.silences.upsert(silences),
            lambda: batch.carry("servers", latest_per_server),
        )

    def result(self) -> DataFrame:
        return self.silences.read()


def silent_servers_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the relay messages and return every period of server inactivity longer than an hour.

    ``back_at`` is null if the server is still inactive when the log ends.
    """
    return replay(
        SilentServers(spark, resolve_output_folder(spark, output_dir)), data_dir
    )
