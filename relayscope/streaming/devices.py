"""Streaming device tables: latest state, activity periods and top senders of bad reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from relayscope.functions.aggregates import sum_if, sum_columns
from relayscope.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_slot,
)
from relayscope.functions.fields import (
    CLOCK_TOLERANCE_MINUTES,
    event_time_error,
    is_bad,
)
from relayscope.scratch import materialize, materialize_measuring
from relayscope.sinks.tables import (
    BatchLog,
    resolve_output_folder,
    read_if_exists,
    replace_table,
)
from relayscope.sinks.upserts import UpsertTable
from relayscope.sources.layouts import PUBLISH
from relayscope.sources.messages import Logs, select_report_summary
from relayscope.streaming.job import MicroBatchJob, LiveJob
from relayscope.streaming.replay import replay
from relayscope.streaming.state import MicroBatch

DEVICE_SCHEMA = (
    "peer_id string, last_msg_id bigint, event_time timestamp, ip string, isp_label string, session_id string, "
    "send_rate float, reports bigint, bad_reports bigint, first_seen timestamp, last_seen timestamp"
)
_ACTIVITY_PERIOD_COLUMNS = "peer_id string, started_at timestamp, ended_at timestamp, reports bigint, bad_reports bigint"
ACTIVITY_PERIOD_SCHEMA = f"{_ACTIVITY_PERIOD_COLUMNS}, sessions bigint"
_PARTIAL_PERIOD_SCHEMA = f"{_ACTIVITY_PERIOD_COLUMNS}, session_id string"
TOP_SENDER_SCHEMA = "place int, peer_id string, bad_reports bigint, total_bad bigint"


class DeviceState(LiveJob):
    """Upserts each device's latest report and running totals into ``devices``, regardless of delivery order."""

    logs = (PUBLISH,)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.devices = UpsertTable(
            spark, f"{output_dir}/devices", DEVICE_SCHEMA, key=["peer_id"]
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        ordering_cols = ("event_time", "arrived_at", col("msg_id").alias("last_msg_id"))
        device_updates = (
            select_report_summary(Logs.split(messages).publish)
            .groupBy("peer_id")
            .agg(
                F.max(
                    struct(*ordering_cols, "ip", "isp_label", "session_id", "send_rate")
                ).alias("latest"),
                count("*").alias("reports"),
                count_if(is_bad(col("send_rate"))).alias("bad_reports"),
                F.min("arrived_at").alias("first_seen"),
                F.max("arrived_at").alias("last_seen"),
            )
            .select("*", "latest.*")
            .select(*self.devices.columns)
        )
        return device_updates.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self.devices.upsert(df)
        )

    def result(self) -> DataFrame:
        return self.devices.read()


class DeviceSpells(MicroBatchJob):
    """Appends to ``spells`` each period in which a device reported with no gap longer than ``max_gap_minutes``.

    A period is written once no report with a valid event time can extend it. Until then it is kept in state as one
    row per session. Spark's ``session_window`` would shuffle all of a device's reports to one task and collect its
    sessions into a single value. The "left_out" counter in ``notes`` counts reports dropped for an invalid event time.
    """

    logs = (PUBLISH,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_gap_minutes: int = 5,
        grace_seconds: int = 5,
    ):
        super().__init__(spark, output_dir)
        self.max_gap_seconds = max_gap_minutes * MINUTE
        self.grace_seconds = grace_seconds
        self.spells = BatchLog(spark, f"{output_dir}/spells", ACTIVITY_PERIOD_SCHEMA)

    def process(self, batch: MicroBatch) -> None:
        has_valid_event_time = event_time_error(col("event_time")).isNull()
        slot = when(has_valid_event_time, time_slot("event_time", self.max_gap_seconds))
        new_periods, metrics = materialize_measuring(
            select_report_summary(Logs.split(batch.messages).publish)
            .groupBy("peer_id", "session_id", slot.alias("slot"))
            .agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                count("*").alias("reports"),
                count_if(is_bad(col("send_rate"))).alias("bad_reports"),
                F.max("arrived_at").alias("arrived_at"),
            ),
            left_out=sum_if(col("slot").isNull(), "reports"),
            newest=unix_seconds(F.max("arrived_at")),
        )
        batch.add("left_out", metrics["left_out"])
        timeout_seconds = (
            CLOCK_TOLERANCE_MINUTES * MINUTE + self.max_gap_seconds + self.grace_seconds
        )
        is_closed = unix_seconds("ended_at") + timeout_seconds < lit(
            batch.advance("clock", metrics["newest"])
        )

        state = batch.carried("spells", _PARTIAL_PERIOD_SCHEMA)
        periods = state.unionByName(
            new_periods.filter(col("slot").isNotNull()).select(*state.columns)
        )
        periods = materialize(self._join_up(periods))
        closed_periods = periods.filter(is_closed)
        open_periods = periods.filter(~is_closed)
        self.concurrently(
            lambda: self._write(closed_periods, batch),
            lambda: batch.carry("spells", open_periods),
        )

    def flush(self, batch: MicroBatch) -> None:
        self._write(batch.carried("spells", _PARTIAL_PERIOD_SCHEMA), batch)

    def result(self) -> DataFrame:
        return self.spells.read()

    def _join_up(self, periods: DataFrame) -> DataFrame:
        """Merge partial periods into one row per activity period and session, with the full period's bounds.

        Partial periods that start in the same time slot are always within the maximum gap, so gap detection
        only needs one row per slot.
        """
        periods = periods.withColumn(
            "slot", time_slot("started_at", self.max_gap_seconds)
        )
        device_window = Window.partitionBy("peer_id").orderBy("slot")
        prev_end = F.max("ended_at").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        period_window = Window.partitionBy("peer_id", "spell")
        bounds = (
            periods.groupBy("peer_id", "slot")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
            )
            .withColumn(
                "after_gap",
                micros_between(prev_end, "started_at")
                > self.max_gap_seconds * MICROS_PER_SECOND,
            )
            .withColumn("spell", count_if("after_gap").over(device_window))
            .select(
                "peer_id",
                "slot",
                F.min("started_at").over(period_window).alias("started_at"),
                F.max("ended_at").over(period_window).alias("ended_at"),
            )
        )
        return (
            periods.drop("started_at", "ended_at")
            .join(bounds, ["peer_id", "slot"])
            .groupBy("peer_id", "started_at", "ended_at", "session_id")
            .agg(*sum_columns("reports", "bad_reports"))
        )

    def _write(self, periods: DataFrame, batch: MicroBatch) -> None:
        totals = *sum_columns("reports", "bad_reports"), count("session_id").alias(
            "sessions"
        )
        self.spells.write(
            periods.groupBy("peer_id", "started_at", "ended_at").agg(*totals), batch.id
        )


class TopBadSenders(MicroBatchJob):
    """Maintains the ``top_bad_senders`` table with a fixed number of counters, regardless of the number of devices.

    The counters are a mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012): add the
    batch's exact counts, keep the largest, and subtract the largest evicted count from each. Counts are never
    overestimated, and are underestimated by at most ``total_bad / (counters + 1)``.
    """

    logs = (PUBLISH,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        places: int = 20,
        counters: int = 4000,
    ):
        super().__init__(spark, output_dir)
        self.places, self.counters = places, counters
        self.path = f"{output_dir}/top_bad_senders"

    def process(self, batch: MicroBatch) -> None:
        bad_reports = select_report_summary(Logs.split(batch.messages).publish).filter(
            is_bad(col("send_rate"))
        )
        merged, metrics = materialize_measuring(
            batch.carried("counters", "peer_id string, bad_reports bigint")
            .unionByName(
                bad_reports.selectExpr("peer_id", "1L AS bad_reports", "1L AS new"),
                allowMissingColumns=True,
            )
            .groupBy("peer_id")
            .agg(*sum_columns("bad_reports", "new")),
            new=F.sum("new"),
        )
        total_bad = batch.add("total_bad", metrics["new"])

        sort_order = (desc("bad_reports"), "peer_id")
        first_evicted = merged.orderBy(*sort_order).offset(self.counters).first()
        decremented = col("bad_reports") - (
            first_evicted["bad_reports"] if first_evicted else 0
        )
        summary = (
            merged.orderBy(*sort_order)
            .limit(self.counters)
            .select("peer_id", decremented.alias("bad_reports"))
        )

        # Any device in the summary has sent at least one bad report.
        estimates = batch.carry("counters", summary).withColumn(
            "bad_reports", greatest("bad_reports", lit(1))
        )
        ranking = sort_array(
            collect_list(struct(-col("bad_reports"), "peer_id", "bad_reports"))
        )
        top_senders = (
            estimates.orderBy(*sort_order)
            .limit(self.places)
            .agg(ranking.alias("ranking"))
            .select(posexplode("ranking"))
            .selectExpr(
                "pos + 1 AS place",
                "col.peer_id",
                "col.bad_reports",
                f"{total_bad}L AS total_bad",
            )
        )
        replace_table(top_senders, self.path)

    def result(self) -> DataFrame:
        return read_if_exists(self.spark, self.path, TOP_SENDER_SCHEMA)


def device_state_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the device reports and return each device's latest state. Late reports never overwrite newer ones."""
    return replay(
        DeviceState(spark, resolve_output_folder(spark, output_dir)), data_dir
    )


def device_spells_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the device reports and sessionize them into periods of continuous activity to show time online.

    A gap of over five minutes in event time ends a period, so many short periods indicate reconnects.
    """
    return replay(
        DeviceSpells(spark, resolve_output_folder(spark, output_dir)), data_dir
    )


def approx_top_bad_senders_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the device reports and estimate the top 20 devices by bad report count in bounded memory."""
    return replay(
        TopBadSenders(spark, resolve_output_folder(spark, output_dir)), data_dir
    )
