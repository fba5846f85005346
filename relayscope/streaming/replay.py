"""Replay archived logs through a streaming job, to backfill its tables or test it on historical data."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice, pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from relayscope import files
from relayscope.session import get_shuffle_partitions
from relayscope.sources.layouts import PUBLISH, RELAY, LogLayout
from relayscope.sources.messages import with_log_name
from relayscope.sources.streams import (
    TopicLists,
    read_folder_stream,
    read_topic_folder_stream,
)
from relayscope.sources.tables import read_table
from relayscope.streaming.job import MicroBatchJob, LiveJob

# A replay is split into micro-batches of roughly this many messages to bound the job's state size.
MESSAGES_PER_DELIVERY = 500_000_000
MIN_DELIVERIES = 2

_BYTES_PER_STATE_PARTITION = 8 << 20


def read_archived_messages(
    spark: SparkSession, data_dir: str, logs: Sequence[LogLayout] = (PUBLISH, RELAY)
) -> DataFrame:
    """Read the given logs and union them into one DataFrame of messages tagged with ``log_name``."""
    return reduce(
        DataFrame.unionByName,
        (
            with_log_name(read_table(spark, data_dir, f"{log.name}_log"), log)
            for log in logs
        ),
    )


def compute_split_points(messages: DataFrame, parts: int | None = None) -> list[int]:
    """Return the epoch microseconds that split the arrival time range into ``parts`` equal spans.

    By default, the number of spans is derived from the message count.
    """
    time_bounds = unix_micros(F.min("arrived_at")), unix_micros(F.max("arrived_at"))
    min_us, max_us, message_count = messages.agg(*time_bounds, count("*")).first()
    if not message_count:
        return []
    parts = parts or max(MIN_DELIVERIES, ceil(message_count / MESSAGES_PER_DELIVERY))
    return [
        max_us - (max_us - min_us) * remaining // parts
        for remaining in range(parts - 1, 0, -1)
    ]


def cut(messages: DataFrame, split_points: Sequence[int]) -> Iterator[DataFrame]:
    """Split messages by arrival time at ``split_points``, yielding one DataFrame per half-open span in order."""
    arrived_at = col("arrived_at")
    for start, end in pairwise([None, *split_points, None]):
        span_df = (
            messages
            if start is None
            else messages.filter(arrived_at >= timestamp_micros(lit(start)))
        )
        yield (
            span_df
            if end is None
            else span_df.filter(arrived_at < timestamp_micros(lit(end)))
        )


def deliver_messages(
    job: LiveJob,
    delivery_id: int,
    messages: DataFrame,
    topics: TopicLists | None = None,
) -> None:
    """Write messages to the job's inbox, then run the job from its checkpoint until all input is processed.

    Messages need either a ``log_name`` or a ``topic`` that ``topics`` maps to a log. The write is idempotent: it is
    skipped if a complete delivery with this ID already exists.
    """
    inbox_dir = f"{job.output_dir}/inbox"
    marker_path = f"{inbox_dir}/{delivery_id}/_complete.json"
    if not files.read_json(job.spark, marker_path):
        messages.write.parquet(
            f"{inbox_dir}/{delivery_id}",
            "overwrite",
            partitionBy=None if topics else "log_name",
        )
        files.write_json(job.spark, marker_path, True)
    if topics:
        stream = read_topic_folder_stream(job.spark, f"{inbox_dir}/[0-9]*", topics)
    else:
        stream = read_folder_stream(
            job.spark,
            **{log.name: f"{inbox_dir}/[0-9]*/log_name={log.name}" for log in job.logs},
        )
    num_partitions = (
        None
        if isinstance(job, MicroBatchJob)
        else _choose_state_partition_count(job.spark, f"{inbox_dir}/{delivery_id}")
    )
    job.start(stream, catch_up=True, state_partitions=num_partitions).awaitTermination()


def _choose_state_partition_count(spark: SparkSession, delivery_path: str) -> int:
    """Choose the number of state store partitions based on the delivery size.

    Spark never coalesces state store partitions and commits even empty ones, so a small replay uses only a few.
    """
    required_partitions = ceil(
        files.path_size_bytes(spark, delivery_path) / _BYTES_PER_STATE_PARTITION
    )
    return min(
        max(required_partitions, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def iter_pending_deliveries(
    job: LiveJob, data_dir: str, parts: int | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(delivery_id, messages)`` for equal time spans of the job's logs, resuming any earlier replay."""
    return _iter_pending_spans(
        job, read_archived_messages(job.spark, data_dir, job.logs), data_dir, parts
    )


def _iter_pending_spans(
    job: LiveJob, messages: DataFrame, origin: str, parts: int | None
) -> Iterator[tuple[int, DataFrame]]:
    inbox_dir = f"{job.output_dir}/inbox"
    plan = {"origin": origin, "cuts": compute_split_points(messages, parts)}
    if files.read_json(job.spark, f"{inbox_dir}/_plan.json") not in (None, plan):
        raise FileExistsError(f"{job.output_dir} holds the replay of other logs.")
    files.write_json(job.spark, f"{inbox_dir}/_plan.json", plan)
    last_started_id = max(
        (
            int(name)
            for name in files.list_directory(job.spark, inbox_dir)
            if name.isdigit()
        ),
        default=0,
    )
    return islice(enumerate(cut(messages, plan["cuts"])), last_started_id, None)


def replay(job: LiveJob, data_dir: str, parts: int | None = None) -> DataFrame:
    """Replay the logs in ``data_dir`` in arrival order and return the job's final result.

    The job is stopped after each span and restarted from its checkpoint for the next. To resume an interrupted
    replay, call again with the same arguments.
    """
    for delivery_id, messages in iter_pending_deliveries(job, data_dir, parts):
        deliver_messages(job, delivery_id, messages)
    job.finish()
    return job.result()


def replay_topics(
    job: LiveJob, messages: DataFrame, topics: TopicLists, parts: int | None = None
) -> DataFrame:
    """Like ``replay``, but for archived messages with a ``topic`` column."""
    for delivery_id, span_df in _iter_pending_spans(job, messages, repr(topics), parts):
        deliver_messages(job, delivery_id, span_df, topics)
    job.finish()
    return job.result()
