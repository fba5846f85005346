"""Append-only streaming blame jobs: alerts and event-time blame.

These jobs finalize a minute only after both logs have advanced past it. They expect each log in arrival order,
within a tolerance of ``grace_seconds``. A late message whose minute is already finalized is not dropped but
written to the dead-letter table ``set_aside`` with reason "overtaken".
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    unix_seconds,
    when,
)

from relayscope.functions.clock import MINUTE, batch_minute, minute_to_timestamp
from relayscope.functions.fields import (
    CLOCK_TOLERANCE_MINUTES,
    event_time_error,
    event_time,
)
from relayscope.operators.blame import localize
from relayscope.operators.episodes import (
    ENTITY,
    aggregate_blame_per_window,
    find_episodes,
)
from relayscope.operators.joins import (
    PATH_COUNT_SCHEMA,
    BATCH_JOIN_KEYS,
    count_paths,
    join_weighted,
    filter_with_room,
    sender_columns,
)
from relayscope.operators.sliding import (
    WINDOW_MINUTES,
    between,
    explode_window_edges,
    assign_sliding_windows,
)
from relayscope.scratch import materialize
from relayscope.sinks.tables import BatchLog, resolve_output_folder
from relayscope.sources.layouts import PUBLISH, RELAY, LogLayout
from relayscope.sources.messages import (
    TAGGED_MESSAGE_SCHEMA,
    Logs,
    with_log_name,
    valid_messages,
)
from relayscope.sources.tables import read_table
from relayscope.streaming.job import MicroBatchJob
from relayscope.streaming.minutes import ServerSource
from relayscope.streaming.replay import replay
from relayscope.streaming.state import MicroBatch

_MIN_MINUTE_SENTINEL = -(1 << 40)
_PENDING_SCHEMA = "log_name string, row_key string, minute bigint, peer_id string, isp_label string, bad boolean, relay_ip string"


class FinalizedWindowBlame(MicroBatchJob):
    """Evaluates each window once. State holds the messages of unfinalized minutes and the past hour's counts."""

    wait_minutes = 0
    """Allowed lateness: how long after a minute ends its messages may still arrive."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        servers: ServerSource,
        grace_seconds: int = 5,
    ):
        super().__init__(spark, output_dir)
        self.servers = servers
        self.grace_seconds = grace_seconds
        self.set_aside = BatchLog(
            spark, f"{output_dir}/set_aside", f"{TAGGED_MESSAGE_SCHEMA}, reason string"
        )

    @abstractmethod
    def place(self) -> tuple[Column, Column]:
        """Return expressions for a valid message's assigned minute and its rejection reason (null if accepted)."""

    @abstractmethod
    def last_window(self, latest_minute: int) -> int:
        """Return the last window to evaluate when the stream ends at batch minute ``latest_minute``."""

    @abstractmethod
    def publish(
        self,
        batch: MicroBatch,
        verdicts: DataFrame,
        first_window: int,
        last_window: int,
    ) -> None:
        """Write the output for the final verdicts from ``first_window`` to ``last_window``. The range may be empty."""

    def process(self, batch: MicroBatch) -> None:
        previous_watermark = batch.advance("settled", _MIN_MINUTE_SENTINEL)
        observations = {log.name: Observation() for log in self.logs}
        max_arrival = F.max(unix_seconds("arrived_at"))
        logs = zip(Logs.split(batch.messages), observations.values())
        publish_df, relay_df = (
            messages.observe(observation, max_arrival.alias("newest"))
            for messages, observation in logs
        )
        reports = self._placed(
            publish_df, PUBLISH, previous_watermark, *sender_columns()
        )
        relays = self._placed(relay_df, RELAY, previous_watermark, col("relay_ip"))
        assigned = materialize(reports.unionByName(relays, allowMissingColumns=True))

        latest_arrivals = [
            batch.advance(name, observation.get["newest"])
            for name, observation in observations.items()
        ]
        candidate_watermark = (
            None
            if None in latest_arrivals
            else (min(latest_arrivals) - self.grace_seconds) // MINUTE
            - self.wait_minutes
        )
        watermark = batch.advance("settled", candidate_watermark)

        rejected = assigned.filter(col("reason").isNotNull()).select(
            "log_name", "message.*", "reason"
        )
        pending = batch.carried("waiting", _PENDING_SCHEMA)
        pending = pending.unionByName(
            assigned.filter(col("reason").isNull()).select(*pending.columns)
        )
        self.concurrently(
            lambda: self.set_aside.write(rejected, batch.id),
            lambda: batch.carry("waiting", pending.filter(col("minute") > watermark)),
            lambda: self._judge(batch, pending, previous_watermark + 1, watermark),
        )

    def flush(self, batch: MicroBatch) -> None:
        latest_arrivals = [
            batch.notes[log.name]
            for log in (PUBLISH, RELAY)
            if batch.notes[log.name] is not None
        ]
        if latest_arrivals:
            last_window = self.last_window(max(latest_arrivals) // MINUTE + 1)
            self._judge(
                batch,
                batch.carried("waiting", _PENDING_SCHEMA),
                batch.notes["settled"] + 1,
                last_window,
            )

    def _placed(
        self, messages: DataFrame, layout: LogLayout, watermark: int, *columns: Column
    ) -> DataFrame:
        minute, reason = self.place()
        late_reason = when(col("minute") <= watermark, "overtaken")
        assigned = valid_messages(messages, layout).withColumn("minute", minute)
        assigned = assigned.withColumn("reason", coalesce(reason, late_reason))
        rejected_message = when(col("reason").isNotNull(), struct(*messages.columns))
        return with_log_name(
            assigned.select(
                *BATCH_JOIN_KEYS, *columns, "reason", rejected_message.alias("message")
            ),
            layout,
        )

    def _judge(
        self, batch: MicroBatch, pending: DataFrame, first_window: int, last_window: int
    ) -> None:
        counts = batch.remembered("counts", PATH_COUNT_SCHEMA).filter(
            col("minute") > first_window - WINDOW_MINUTES
        )
        if first_window <= last_window:
            reports, relays = Logs.split(pending.filter(col("minute") <= last_window))
            servers = self.servers.load(
                [last_window, *relays.agg(collect_set("minute")).first()[0]]
            )
            new_counts = filter_with_room(
                count_paths(join_weighted(reports.drop("relay_ip"), relays, servers))
            )
            counts = counts.unionByName(
                batch.remember(
                    "counts", new_counts, now=last_window, lifetime=WINDOW_MINUTES
                )
            )
        self.publish(
            batch,
            localize(
                between(assign_sliding_windows(counts), first_window, last_window)
            ),
            first_window,
            last_window,
        )


class BlameAlerts(FinalizedWindowBlame):
    """Appends a row to ``alerts`` whenever an entity enters or leaves a blame list."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        servers: ServerSource,
        grace_seconds: int = 5,
    ):
        super().__init__(spark, output_dir, servers, grace_seconds)
        schema = "alert_at timestamp, kind string, entity string, alert string, open_minutes bigint"
        self.alerts = BatchLog(spark, f"{output_dir}/alerts", schema)

    def place(self) -> tuple[Column, Column]:
        return batch_minute("arrived_at"), lit(None)

    def last_window(self, latest_minute: int) -> int:
        return latest_minute

    def publish(
        self,
        batch: MicroBatch,
        verdicts: DataFrame,
        first_window: int,
        last_window: int,
    ) -> None:
        # Treat an open alert as a blame interval from its start to the first new window, so new blame can extend it.
        open_alert_edges = batch.carried(
            "open_alerts", "kind string, entity string, first bigint"
        ).selectExpr(
            *ENTITY, f"stack(2, first, 1, {first_window}L, -1) AS (minute, step)"
        )
        episodes = materialize(
            find_episodes(
                explode_window_edges(verdicts)
                .select(*open_alert_edges.columns)
                .union(open_alert_edges)
            )
        )
        unpivot_expr = "stack(2, first, 'raised', NULL, until, 'cleared', until - first) AS (minute, alert, open_minutes)"
        alerts = (
            episodes.selectExpr(*ENTITY, unpivot_expr)
            .filter(col("minute").between(first_window, last_window))
            .select(
                minute_to_timestamp("minute").alias("alert_at"),
                *ENTITY,
                "alert",
                "open_minutes",
            )
        )
        self.concurrently(
            lambda: self.alerts.write(alerts, batch.id),
            lambda: batch.carry(
                "open_alerts",
                episodes.filter(col("until") > last_window).select(*ENTITY, "first"),
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class EventTimeBlame(FinalizedWindowBlame):
    """Appends blame per event-time window to ``blame_history``. Late or clock-skewed messages go to ``set_aside``."""

    wait_minutes = CLOCK_TOLERANCE_MINUTES

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        servers: ServerSource,
        grace_seconds: int = 5,
    ):
        super().__init__(spark, output_dir, servers, grace_seconds)
        schema = "window_end timestamp, kind string, entity string, suspects bigint"
        self.history = BatchLog(spark, f"{output_dir}/blame_history", schema)

    def place(self) -> tuple[Column, Column]:
        return batch_minute(event_time()), event_time_error(event_time())

    def last_window(self, latest_minute: int) -> int:
        return latest_minute + CLOCK_TOLERANCE_MINUTES + WINDOW_MINUTES

    def publish(
        self,
        batch: MicroBatch,
        verdicts: DataFrame,
        first_window: int,
        last_window: int,
    ) -> None:
        self.history.write(aggregate_blame_per_window(verdicts), batch.id)

    def result(self) -> DataFrame:
        return self.history.read()


def blame_alerts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the logs and return one alert for each time an entity enters or leaves a blame list.

    ``alert`` is "raised" or "cleared". Alerts stay open for entities still blamed in the last minute of the logs.
    """
    servers = ServerSource(read_table(spark, data_dir, "server_info"))
    return replay(
        BlameAlerts(spark, resolve_output_folder(spark, output_dir), servers), data_dir
    )


def localize_event_time_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the logs and compute blame by event time, rejecting late and clock-skewed messages.

    Reports and relays are joined regardless of arrival minute, provided both arrived within ten minutes of their
    event time.
    """
    servers = ServerSource(read_table(spark, data_dir, "server_info"))
    return replay(
        EventTimeBlame(spark, resolve_output_folder(spark, output_dir), servers),
        data_dir,
    )
