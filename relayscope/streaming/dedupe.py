"""Streaming deduplication of resent device reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
    unix_micros,
)

from relayscope.functions.clock import MICROS_PER_SECOND, MINUTE, time_slot
from relayscope.operators.skew import broadcast_if_small
from relayscope.scratch import materialize_measuring
from relayscope.sinks.tables import BatchLog, resolve_output_folder
from relayscope.sources.layouts import PUBLISH
from relayscope.sources.messages import Logs, valid_messages
from relayscope.streaming.job import MicroBatchJob
from relayscope.streaming.replay import replay
from relayscope.streaming.state import MicroBatch

DEDUPED_SCHEMA = "msg_id bigint, arrived_at timestamp, row_key string, payload string"
KEY_SCHEMA = "row_key string, seen_us bigint"
_DEDUPED_COLUMNS = ("msg_id", "arrived_at", "row_key", "payload")


class DedupeReports(MicroBatchJob):
    """Appends to ``reports`` every report whose key has not been seen in the preceding ``ttl_minutes``.

    Each duplicate resets its key's TTL, and ties on arrival time are broken by the lowest message ID;
    ``dropDuplicatesWithinWatermark`` does neither. The "repeats" counter in ``notes`` tracks dropped duplicates.
    Reports with the latest timestamp are buffered for a batch, since a duplicate with a lower ID may still arrive.
    """

    logs = (PUBLISH,)

    def __init__(self, spark: SparkSession, output_dir: str, ttl_minutes: int = 60):
        super().__init__(spark, output_dir)
        self.quiet_seconds = ttl_minutes * MINUTE
        self.kept = BatchLog(spark, f"{output_dir}/reports", DEDUPED_SCHEMA)

    def process(self, batch: MicroBatch) -> None:
        ttl_us = self.quiet_seconds * MICROS_PER_SECOND
        incoming_df = valid_messages(
            Logs.split(batch.messages).publish, PUBLISH
        ).select(*_DEDUPED_COLUMNS, lit(False).alias("held"))
        reports_df = incoming_df.unionByName(
            batch.carried("held", DEDUPED_SCHEMA).withColumn("held", lit(True))
        )

        # Each time slot is one TTL long, so all but the first report per key in a slot are duplicates.
        slots_df = reports_df.groupBy(
            "row_key", time_slot("arrived_at", self.quiet_seconds).alias("slot")
        ).agg(
            F.min(struct("arrived_at", "msg_id", "payload")).alias("first"),
            unix_micros(F.max("arrived_at")).alias("seen_us"),
            count("*").alias("copies"),
            bool_or("held").alias("held"),
        )
        has_incoming = ~col("held") | (col("copies") > 1)
        metric_exprs = {
            "news": count_if(has_incoming),
            "copies": F.sum("copies"),
            "newest": F.max("seen_us"),
        }
        slots_df, input_metrics = materialize_measuring(slots_df, **metric_exprs)
        incoming_keys_df = broadcast_if_small(
            slots_df.filter(has_incoming).select("row_key"), input_metrics["news"]
        )
        state_df = batch.remembered("keys", KEY_SCHEMA).join(
            incoming_keys_df, "row_key", "left_semi"
        )
        state_df = state_df.groupBy("row_key").agg(F.max("seen_us").alias("known_us"))
        last_seen_us = coalesce(
            lag("seen_us").over(Window.partitionBy("row_key").orderBy("slot")),
            "known_us",
        )
        is_new = (
            col("held")
            | last_seen_us.isNull()
            | (unix_micros("first.arrived_at") - last_seen_us > ttl_us)
        )
        flagged_df = slots_df.join(state_df, "row_key", "left").select(
            "row_key", "first.*", is_new.alias("is_new")
        )
        deduped_df, output_metrics = materialize_measuring(
            flagged_df.filter("is_new").select(*_DEDUPED_COLUMNS), rows=count("*")
        )

        batch.add("repeats", (input_metrics["copies"] or 0) - output_metrics["rows"])
        should_buffer = unix_micros("arrived_at") == lit(input_metrics["newest"])
        writes = [
            partial(self.kept.write, deduped_df.filter(~should_buffer), batch.id),
            partial(batch.carry, "held", deduped_df.filter(should_buffer)),
        ]
        if input_metrics["news"]:
            recent_keys_df = (
                slots_df.filter(has_incoming)
                .select("row_key", "seen_us")
                .filter(f"seen_us >= {input_metrics['newest'] - ttl_us}")
            )
            writes.append(
                partial(
                    batch.remember,
                    "keys",
                    recent_keys_df,
                    input_metrics["newest"],
                    ttl_us,
                )
            )
        self.concurrently(*writes)

    def flush(self, batch: MicroBatch) -> None:
        self.kept.write(batch.carried("held", DEDUPED_SCHEMA), batch.id)

    def result(self) -> DataFrame:
        return self.kept.read()


def dedupe_publish_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the device reports and drop those resent within an hour, so that retries do not inflate counts."""
    return replay(
        DedupeReports(spark, resolve_output_folder(spark, output_dir)), data_dir
    )
