"""Join reports and relays across minute boundaries.

Spark's built-in stream-stream join would silently drop late messages and keep all duplicates of a resent key in one
state partition. Instead, messages that can still match are buffered in tables, and hot keys are salted as in batch jobs.
"""

from functools import partial
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    sequence,
    unix_micros,
    when,
)

from relayscope.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    batch_minute,
    micros_between,
    time_slot,
)
from relayscope.operators.skew import HotKeys, broadcast_if_small, sample_for_skew
from relayscope.scratch import materialize_measuring
from relayscope.sinks.tables import BatchLog, resolve_output_folder
from relayscope.sources.layouts import PUBLISH, RELAY
from relayscope.sources.messages import Logs, with_log_name, valid_messages
from relayscope.streaming.job import MicroBatchJob
from relayscope.streaming.replay import replay
from relayscope.streaming.state import MicroBatch

PAIR_SCHEMA = "msg_id bigint, relay_msg_id bigint, row_key string, relay_ip string, gap_us bigint, same_batch boolean"
KEYED_SCHEMA = "log_name string, msg_id bigint, arrived_at timestamp, row_key string, relay_ip string"


class PairAcrossBatches(MicroBatchJob):
    """Joins each report to all relays with the same key that arrive within ``max_gap_minutes``, appending to ``pairs``.

    The watermark trails the slower log's latest message by ``grace_minutes``. A report is written to ``unpaired``
    once no relay can match it. Messages older than the watermark are written to ``set_aside`` and counted as "late"
    in ``notes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_gap_minutes: int = 10,
        grace_minutes: int = 5,
    ):
        super().__init__(spark, output_dir)
        self.gap_seconds = max_gap_minutes * MINUTE
        self.grace_us = grace_minutes * MINUTE * MICROS_PER_SECOND
        self.pairs = BatchLog(spark, f"{output_dir}/pairs", PAIR_SCHEMA)
        self.unpaired = BatchLog(spark, f"{output_dir}/unpaired", PAIR_SCHEMA)
        self.set_aside = BatchLog(spark, f"{output_dir}/set_aside", KEYED_SCHEMA)

    def process(self, batch: MicroBatch) -> None:
        arrival_us = unix_micros("arrived_at")
        max_gap_us = self.gap_seconds * MICROS_PER_SECOND
        is_late = arrival_us < self._settled_us(batch)
        max_arrival_exprs = {
            log.name: F.max(when(col("log_name") == log.name, arrival_us))
            for log in self.logs
        }
        count_exprs = {"rows": count("*"), "late": count_if(is_late)}
        messages, metrics = materialize_measuring(
            _extract_keyed_messages(batch.messages), **count_exprs, **max_arrival_exprs
        )
        new_messages = messages.filter(~is_late)
        join_keys = broadcast_if_small(new_messages.select("row_key"), metrics["rows"])
        buffered_messages = batch.remembered("messages", KEYED_SCHEMA).join(
            join_keys, "row_key", "left_semi"
        )
        pairs = self.pairs.write(self._pair(new_messages, buffered_messages), batch.id)

        batch.add("late", metrics["late"])
        for log_name in max_arrival_exprs:
            batch.advance(log_name, metrics[log_name])
        reports = batch.carried("waiting", KEYED_SCHEMA).unionByName(
            new_messages.filter(col("log_name") == PUBLISH.name)
        )
        unmatched = reports.join(
            pairs.select("msg_id").distinct(), "msg_id", "left_anti"
        )
        cutoff_us = self._settled_us(batch) - max_gap_us
        writes = [
            partial(self.set_aside.write, messages.filter(is_late), batch.id),
            partial(
                self.unpaired.write,
                unmatched.filter(arrival_us < cutoff_us).select("msg_id", "row_key"),
                batch.id,
            ),
            partial(batch.carry, "waiting", unmatched.filter(arrival_us >= cutoff_us)),
        ]
        if metrics["rows"]:
            latest_us = max(
                metrics[log_name]
                for log_name in max_arrival_exprs
                if metrics[log_name] is not None
            )
            unexpired = new_messages.filter(arrival_us >= cutoff_us)
            writes.append(
                partial(
                    batch.remember,
                    "messages",
                    unexpired,
                    latest_us,
                    latest_us - cutoff_us,
                )
            )
        self.concurrently(*writes)

    def flush(self, batch: MicroBatch) -> None:
        self.unpaired.write(
            batch.carried("waiting", KEYED_SCHEMA).select("msg_id", "row_key"), batch.id
        )

    def result(self) -> DataFrame:
        return self.pairs.read().unionByName(self.unpaired.read())

    def _settled_us(self, batch: MicroBatch) -> float:
        latest_arrivals = [batch.notes.get(log.name) for log in self.logs]
        return -inf if None in latest_arrivals else min(latest_arrivals) - self.grace_us

    def _pair(self, new_messages: DataFrame, buffered_messages: DataFrame) -> DataFrame:
        """Return the report-relay pairs in which at least one message is new."""
        (reports, relays), (buffered_reports, buffered_relays) = self._sides(
            new_messages
        ), self._sides(buffered_messages)
        all_relays = relays.unionByName(buffered_relays)
        hot_keys = HotKeys(
            *self._sides(sample_for_skew(new_messages.unionByName(buffered_messages))),
            ["row_key", "slot"],
        )
        candidates = hot_keys.join(reports, all_relays, "inner").unionByName(
            hot_keys.join(buffered_reports, relays, "inner")
        )
        gap_us = micros_between("arrived_at", "relayed_at")
        same_batch = batch_minute("arrived_at") == batch_minute("relayed_at")
        return candidates.filter(
            F.abs(gap_us) <= self.gap_seconds * MICROS_PER_SECOND
        ).select(
            "msg_id",
            "relay_msg_id",
            "row_key",
            "relay_ip",
            gap_us.alias("gap_us"),
            same_batch.alias("same_batch"),
        )

    def _sides(self, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return reports and relays with a time slot join key, so a frequently resent key only matches nearby rows."""
        reports, relays = Logs.split(messages.withColumn("salt", F.hash("msg_id")))
        arrival = col("arrived_at")
        max_gap = make_dt_interval(secs=lit(self.gap_seconds))
        slot_seconds = max(2 * self.gap_seconds, MINUTE)
        slot_range = sequence(
            time_slot(arrival - max_gap, slot_seconds),
            time_slot(arrival + max_gap, slot_seconds),
        )
        relays = relays.withColumn("slot", explode(slot_range))
        return (
            reports.drop("relay_ip").withColumn(
                "slot", time_slot(arrival, slot_seconds)
            ),
            relays.withColumnsRenamed(
                {"msg_id": "relay_msg_id", "arrived_at": "relayed_at"}
            ),
        )


def _extract_keyed_messages(messages: DataFrame) -> DataFrame:
    logs = Logs.split(messages)
    common_cols = ["msg_id", "arrived_at", "row_key"]
    reports = with_log_name(
        valid_messages(logs.publish, PUBLISH).select(*common_cols), PUBLISH
    )
    relays = with_log_name(
        valid_messages(logs.relay, RELAY).select(*common_cols, "relay_ip"), RELAY
    )
    return reports.unionByName(relays, allowMissingColumns=True)


def join_across_batches_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the logs and join reports with relays up to ten minutes apart, so slightly delayed messages still match.

    ``same_batch`` flags the pairs that the same-minute join also finds. An unmatched report appears once.
    """
    return replay(
        PairAcrossBatches(spark, resolve_output_folder(spark, output_dir)), data_dir
    )
