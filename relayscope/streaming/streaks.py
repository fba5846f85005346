"""Detect sessions with several consecutive bad reports, well before a full one-hour window turns bad."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    get,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    unix_micros,
    when,
)

from relayscope.functions.clock import MICROS_PER_SECOND, MINUTE, micros_between
from relayscope.functions.fields import is_bad
from relayscope.operators.sequences import PreviousValueGetter, merge_runs
from relayscope.operators.skew import arrival_slot
from relayscope.scratch import materialize, materialize_measuring
from relayscope.sinks.tables import resolve_output_folder
from relayscope.sinks.upserts import UpsertTable
from relayscope.sources.layouts import PUBLISH
from relayscope.sources.messages import SESSION_KEYS, Logs, select_report_summary
from relayscope.streaming.job import MicroBatchJob
from relayscope.streaming.replay import replay
from relayscope.streaming.state import MicroBatch

STREAK_SCHEMA = (
    "first_msg_id bigint, peer_id string, session_id string, started_at timestamp, alert_at timestamp, "
    "ended_at timestamp, reports bigint, worst_rate float"
)
_RUN_SCHEMA = (
    "peer_id string, session_id string, started_at timestamp, first_msg_id bigint, ended_at timestamp, "
    "first_arrivals array<timestamp>, reports bigint, worst_rate float"
)
_RUN_ORDER = ["started_at", "first_msg_id"]


class BadStreaks(MicroBatchJob):
    """Maintains ``streaks``: a streak is inserted once it reaches ``min_reports`` reports and updated as it grows.

    State holds only each session's last run, and only while it is bad and can still be extended. Reports at the
    latest timestamp are buffered unmerged and re-evaluated, since a report with a lower ID may still arrive and sort
    between them. If that splits a newly emitted streak, the streak is retracted.
    """

    logs = (PUBLISH,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        min_reports: int = 3,
        max_gap_minutes: int = 10,
    ):
        super().__init__(spark, output_dir)
        self.min_reports = min_reports
        self.max_gap_us = max_gap_minutes * MINUTE * MICROS_PER_SECOND
        self.streaks = UpsertTable(
            spark, f"{output_dir}/streaks", STREAK_SCHEMA, key=["first_msg_id"]
        )

    def process(self, batch: MicroBatch) -> None:
        single_report_runs = (
            select_report_summary(Logs.split(batch.messages).publish)
            .filter(col("session_id").isNotNull())
            .selectExpr(
                *SESSION_KEYS,
                "arrived_at AS started_at",
                "msg_id AS first_msg_id",
                "arrived_at AS ended_at",
                "array(arrived_at) AS first_arrivals",
                "1L AS reports",
                "send_rate AS worst_rate",
            )
        )
        buffered = batch.carried("held", _RUN_SCHEMA)
        reports, metrics = materialize_measuring(
            buffered.unionByName(single_report_runs), at=unix_micros(F.max("ended_at"))
        )
        watermark = lit(batch.advance("clock", metrics["at"]))
        is_latest = unix_micros("started_at") == watermark
        slot = arrival_slot(batch.messages, *_RUN_ORDER)

        earlier_runs = batch.carried("runs", _RUN_SCHEMA).unionByName(
            reports.filter(~is_latest)
        )
        confirmed_runs = materialize(self._merge(earlier_runs, slot))
        active_runs = (
            confirmed_runs.filter(
                unix_micros("ended_at") >= watermark - self.max_gap_us
            )
            .groupBy(*SESSION_KEYS)
            .agg(
                max_by(struct(*confirmed_runs.columns), struct(*_RUN_ORDER)).alias(
                    "last"
                )
            )
            .select("last.*")
            .filter(is_bad(col("worst_rate")))
        )
        pending_runs = batch.carry("runs", active_runs).unionByName(
            batch.carry("held", reports.filter(is_latest))
        )
        provisional = batch.carry(
            "provisional", self._streaks(self._merge(pending_runs, slot))
        )

        # A key-only row is a tombstone: it retracts a provisional streak unless a later version confirms it.
        versions = (
            batch.carried("provisional", "first_msg_id bigint"),
            self._streaks(confirmed_runs),
            provisional,
        )
        versioned_dfs = (
            df.withColumn("version", lit(version))
            for version, df in enumerate(versions)
        )
        changes = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), versioned_dfs
        ).groupBy("first_msg_id")
        latest = changes.agg(
            max_by(struct(*self.streaks.columns), "version").alias("latest")
        )
        self.streaks.upsert(latest.select("latest.*"))

    def result(self) -> DataFrame:
        return self.streaks.read().filter(col("reports").isNotNull())

    def _streaks(self, runs: DataFrame) -> DataFrame:
        bad_streaks = runs.filter(
            is_bad(col("worst_rate")) & (col("reports") >= self.min_reports)
        )
        return bad_streaks.withColumn(
            "alert_at", get("first_arrivals", self.min_reports - 1)
        )

    def _merge(self, runs: DataFrame, slot: Column) -> DataFrame:
        def continues_run(previous: PreviousValueGetter) -> Column:
            same_status = is_bad(previous("worst_rate")) == is_bad(col("worst_rate"))
            return same_status & (
                micros_between(previous("ended_at"), "started_at") <= self.max_gap_us
            )

        leading_arrivals = collect_list(
            when(col("place_in_run") <= self.min_reports, col("first_arrivals"))
        )
        aggregates = [
            F.min("started_at").alias("started_at"),
            min_by("first_msg_id", "place_in_run").alias("first_msg_id"),
            F.max("ended_at").alias("ended_at"),
            F.slice(sort_array(flatten(leading_arrivals)), 1, self.min_reports).alias(
                "first_arrivals"
            ),
            F.sum("reports").alias("reports"),
            F.max("worst_rate").alias("worst_rate"),
        ]
        return merge_runs(
            runs, SESSION_KEYS, _RUN_ORDER, slot, continues_run, aggregates
        )


def bad_streaks_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the device reports and return every streak of three or more bad reports in a session.

    ``alert_at`` is the arrival time of the third report. A streak ends at a report that is not bad or after a gap
    of more than ten minutes.
    """
    return replay(BadStreaks(spark, resolve_output_folder(spark, output_dir)), data_dir)
