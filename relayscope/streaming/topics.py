"""The streaming monitor with per-topic message counts, so that no message is silently dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from relayscope.functions.aggregates import sum_if, sum_columns
from relayscope.functions.clock import batch_hour_start
from relayscope.operators.joins import BATCH_JOIN_KEYS
from relayscope.sinks.tables import BatchLog
from relayscope.sources.layouts import PUBLISH, RELAY
from relayscope.sources.messages import Logs, with_log_name, valid_messages
from relayscope.streaming.minutes import AffectedMinutes, ServerSource
from relayscope.streaming.monitor import SendRateMonitor

_TOPIC_KEYS = ["topic", "log_name"]
_MINUTE_SCHEMA = "minute bigint, topic string, log_name string, messages bigint, set_aside bigint, paired bigint"


def count_topic_messages(messages: DataFrame) -> DataFrame:
    """Count archived messages per minute and topic: total, rejected (``set_aside``) and matched (``paired``)."""
    reports, relays = (
        with_log_name(valid_messages(log_df, layout), layout).select(
            *BATCH_JOIN_KEYS, *_TOPIC_KEYS
        )
        for log_df, layout in zip(Logs.split(messages), (PUBLISH, RELAY))
    )
    # Duplicates are aggregated first, so each join key has at most one row per topic.
    key_window = Window.partitionBy(*BATCH_JOIN_KEYS)
    in_both_logs = F.min("log_name").over(key_window) != F.max("log_name").over(
        key_window
    )
    valid = (
        reports.unionByName(relays)
        .groupBy(*BATCH_JOIN_KEYS, *_TOPIC_KEYS)
        .count()
        .withColumn("paired", in_both_logs)
    )
    rejected = messages.filter(col("reason").isNotNull()).select(
        "minute", *_TOPIC_KEYS, lit(1).alias("count")
    )
    return (
        valid.unionByName(rejected, allowMissingColumns=True)
        .groupBy("minute", *_TOPIC_KEYS)
        .agg(
            F.sum("count").alias("messages"),
            sum_if(col("row_key").isNull(), "count").alias("set_aside"),
            sum_if(col("paired"), "count").alias("paired"),
        )
    )


class TopicMonitor(SendRateMonitor):
    """A ``SendRateMonitor`` that also maintains the ``topic_minutes`` table."""

    def __init__(
        self, spark: SparkSession, output_dir: str, servers: ServerSource, **kwargs
    ):
        super().__init__(spark, output_dir, servers, **kwargs)
        self.topic_minutes = BatchLog(
            spark, f"{output_dir}/topic_minutes", _MINUTE_SCHEMA
        )

    def update(self, minutes: AffectedMinutes) -> None:
        counts = count_topic_messages(minutes.messages)
        self.concurrently(
            partial(super().update, minutes),
            partial(self.topic_minutes.write, counts, minutes.batch_id),
        )

    def deliveries(self) -> DataFrame:
        """Return message counts per hour, topic and log: total, rejected and matched in the other log."""
        minute_counts = self.topic_minutes.read_latest("minute")
        hour = batch_hour_start("minute").alias("hour_start")
        return minute_counts.groupBy(hour, *_TOPIC_KEYS).agg(
            *sum_columns("messages", "set_aside", "paired")
        )
