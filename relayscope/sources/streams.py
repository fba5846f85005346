"""Streaming sources of tagged messages (``TAGGED_MESSAGE_SCHEMA``), read from Kafka or from Parquet folders."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, shiftleft, when

from relayscope.sources.layouts import PUBLISH, RELAY, LogLayout
from relayscope.sources.messages import MESSAGE_SCHEMA, UNLISTED, with_log_name

_OFFSET_BITS = 48


@dataclass(frozen=True)
class TopicLists:
    """Comma-separated topic names for each log. Names are matched exactly and duplicates are ignored."""

    publish: str = PUBLISH.topic
    relay: str = RELAY.topic

    def __post_init__(self):
        if (
            not self.of(PUBLISH)
            or not self.of(RELAY)
            or set(self.of(PUBLISH)) & set(self.of(RELAY))
        ):
            raise ValueError(
                "Each log needs a topic, and no topic may be listed for both."
            )

    def of(self, layout: LogLayout) -> list[str]:
        return list(dict.fromkeys(filter(None, getattr(self, layout.name).split(","))))

    def tag(self, messages: DataFrame) -> DataFrame:
        """Prepend a ``log_name`` column based on ``topic``. Messages from unknown topics are tagged ``UNLISTED``."""
        log_name_exprs = [
            when(col("topic").isin(self.of(layout)), layout.name)
            for layout in (PUBLISH, RELAY)
        ]
        return messages.select(
            coalesce(*log_name_exprs, lit(UNLISTED)).alias("log_name"), "*"
        )


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    layouts: Sequence[LogLayout] = (PUBLISH, RELAY),
    topics: TopicLists = TopicLists(),
    **options: str,
) -> DataFrame:
    """Subscribe to the topics configured for ``layouts``, starting from the latest offsets by default.

    Requires Spark's Kafka connector on the classpath. The topics should use ``LogAppendTime``,
    because the record timestamp becomes ``arrived_at``.
    """
    if {"subscribe", "subscribepattern", "assign"} & set(map(str.lower, options)):
        raise ValueError(
            "Name the topics in the list of their log, not in an option of the source."
        )
    kafka_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(
            topic for layout in layouts for topic in topics.of(layout)
        ),
        "startingOffsets": "latest",
        **options,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load(), topics
    )


def from_kafka_records(
    records_df: DataFrame, topics: TopicLists = TopicLists()
) -> DataFrame:
    """Convert rows from Spark's Kafka source to tagged messages, keeping the ``topic`` column."""
    msg_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
    payload = make_valid_utf8(col("value").cast("string"))
    columns = (
        msg_id.alias("msg_id"),
        col("timestamp").alias("arrived_at"),
        payload.alias("payload"),
        "topic",
    )
    return topics.tag(records_df.select(*columns))


def read_topic_folder_stream(
    spark: SparkSession, folder: str, topics: TopicLists, **options: str
) -> DataFrame:
    """Stream messages from a Parquet folder in which ``topic`` is a column or a ``topic=NAME`` partition."""
    return topics.tag(
        spark.readStream.schema(f"{MESSAGE_SCHEMA}, topic string")
        .options(**options)
        .parquet(folder)
    )


def read_folder_stream(
    spark: SparkSession,
    publish: str | None = None,
    relay: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream messages from Parquet files in the ``publish`` folder, the ``relay`` folder or both."""
    streams = [
        with_log_name(
            spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(folder),
            layout,
        )
        for layout, folder in ((PUBLISH, publish), (RELAY, relay))
        if folder
    ]
    if not streams:
        raise ValueError("Name the folder of at least one log.")
    return reduce(DataFrame.unionByName, streams)
