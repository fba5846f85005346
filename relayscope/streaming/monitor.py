"""End-to-end streaming monitor: store the joined records and maintain the four blame lists."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, coalesce, col, concat, lit, when

from relayscope.functions.aggregates import sum_if
from relayscope.functions.clock import minute_to_timestamp, utc_text
from relayscope.functions.fields import BAD_RATE
from relayscope.operators.blame import DEVICE_STAGE, SERVER_STAGE, localize
from relayscope.operators.joins import (
    PATH_COUNT_SCHEMA,
    filter_with_room,
    count_paths_from_logs,
)
from relayscope.operators.sliding import (
    WINDOW_MINUTES,
    filter_by_window_ends,
    between,
    explode_windows,
    assign_sliding_windows,
)
from relayscope.scratch import materialize
from relayscope.sinks.tables import (
    BatchLog,
    resolve_output_folder,
    read_if_exists,
    replace_table,
)
from relayscope.sinks.upserts import UpsertTable
from relayscope.sources.layouts import PUBLISH, RELAY
from relayscope.sources.tables import read_table
from relayscope.streaming.ingest import RecordIngest
from relayscope.streaming.minutes import AffectedMinutes, ServerSource, expand_minutes
from relayscope.streaming.replay import (
    deliver_messages,
    iter_pending_deliveries,
    replay,
)

# Maps each blame kind to its list name and that list's entity column.
BLAME_LISTS = {
    "room": ("rooms", "room"),
    "ip": ("servers", "ip_server"),
    "isp": ("isps", "isp"),
    "cid": ("devices", "cid"),
}
PROGRESS_COUNTS = (
    f"{PUBLISH.name}_messages",
    f"{RELAY.name}_messages",
    "invalid_messages",
    "joined_rows",
    *(list_name for list_name, _ in BLAME_LISTS.values()),
)
PRINTED_ROWS = 10


class SendRateMonitor(RecordIngest):
    """Extends streaming ingestion with blame lists for the one-hour window ending at the latest minute.

    Each update overwrites the ``blamed_rooms``, ``blamed_servers``, ``blamed_isps`` and ``blamed_devices`` tables
    and upserts into ``progress``, which has one row per minute. The past hour is read from the pre-aggregated
    ``minute_counts`` table, so messages are parsed and joined only when they are new. A late message triggers
    recomputation of only the windows that contain its minute.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        servers: ServerSource,
        threshold: float = BAD_RATE,
        window_minutes: int = WINDOW_MINUTES,
        print_lists: bool = False,
    ):
        super().__init__(spark, output_dir, servers)
        self.threshold = threshold
        self.window_minutes = window_minutes
        self.print_lists = print_lists
        self.counts = BatchLog(spark, f"{output_dir}/minute_counts", PATH_COUNT_SCHEMA)
        schema = "batch_end timestamp, " + ", ".join(
            f"{name} bigint" for name in PROGRESS_COUNTS
        )
        self.progress = UpsertTable(
            spark, f"{output_dir}/progress", schema, key=["batch_end"]
        )

    def update(self, affected: AffectedMinutes) -> None:
        self.concurrently(
            partial(self.store_records, affected), partial(self._update_blame, affected)
        )
        if self.print_lists:
            for kind in BLAME_LISTS:
                self.blame_list(kind).show(PRINTED_ROWS, truncate=False)

    def blame_list(self, kind: str) -> DataFrame:
        """Return the current blame list for ``kind``. ``parent`` is a server's room or a device's ISP label."""
        list_name, entity_col = BLAME_LISTS[kind]
        schema = f"{entity_col} string, row_key string, run_time string, parent string"
        return read_if_exists(
            self.spark, f"{self.output_dir}/blamed_{list_name}", schema
        )

    def result(self) -> DataFrame:
        """Return the union of all four blame lists, with ``kind`` and ``entity`` columns."""
        blame_lists = (
            self.blame_list(kind)
            .withColumnRenamed(entity_col, "entity")
            .select(lit(kind).alias("kind"), "*")
            for kind, (_, entity_col) in BLAME_LISTS.items()
        )
        return reduce(DataFrame.unionByName, blame_lists)

    def _update_blame(self, affected: AffectedMinutes) -> None:
        counts = count_paths_from_logs(affected.logs, affected.servers, self.threshold)
        self.concurrently(
            partial(self.counts.write, counts, affected.batch_id),
            partial(self.set_aside, affected),
        )

        max_offset = self.window_minutes - 1
        window_ends = {
            end
            for end in expand_minutes(affected.touched, after=max_offset)
            if end <= affected.newest
        }
        recent_counts = affected.index.latest_rows(
            self.counts, expand_minutes(window_ends, before=max_offset)
        )
        blame_results = materialize(
            localize(
                filter_by_window_ends(
                    assign_sliding_windows(
                        filter_with_room(recent_counts), self.window_minutes
                    ),
                    window_ends,
                )
            )
        )
        stale_lists = BLAME_LISTS if affected.newest in window_ends else ()
        self.concurrently(
            partial(
                self._record_progress,
                affected.index.all_rows(self.archive, window_ends),
                recent_counts,
                blame_results,
            ),
            *(
                partial(self._replace_list, kind, blame_results, affected.newest)
                for kind in stale_lists
            ),
        )

    def _replace_list(self, kind: str, blame_results: DataFrame, minute: int) -> None:
        list_name, entity_col = BLAME_LISTS[kind]
        run_time = utc_text(minute_to_timestamp(lit(minute)))
        has_parent = kind in (SERVER_STAGE.member_kind, DEVICE_STAGE.member_kind)
        blamed = between(
            blame_results.filter(col("kind") == kind), minute, minute
        ).select(
            col("entity").alias(entity_col),
            concat(run_time, "entity").alias("row_key"),
            run_time.alias("run_time"),
            when(lit(has_parent), col("group_name")).alias("parent"),
        )
        replace_table(
            blamed if has_parent else blamed.distinct(),
            f"{self.output_dir}/blamed_{list_name}",
        )

    def _record_progress(
        self, messages: DataFrame, counts: DataFrame, blame_results: DataFrame
    ) -> None:
        """Upsert a row of progress metrics for each minute present in ``messages``."""
        blamed = explode_windows(
            blame_results.groupBy("block", "kind", "entity").agg(
                bit_or("windows").alias("windows")
            )
        )
        list_name = coalesce(
            *(
                when(col("kind") == kind, name)
                for kind, (name, _) in BLAME_LISTS.items()
            )
        )
        metric_dfs = (
            messages.select("minute", concat("log_name", lit("_messages")), lit(1)),
            messages.filter(col("reason").isNotNull()).select(
                "minute", lit("invalid_messages"), lit(1)
            ),
            counts.select("minute", lit("joined_rows"), "records"),
            blamed.select("minute", list_name, lit(1)),
        )
        self.progress.upsert(
            reduce(DataFrame.union, metric_dfs)
            .toDF("minute", "counted", "amount")
            .groupBy(minute_to_timestamp("minute").alias("batch_end"))
            .agg(
                *(
                    sum_if(col("counted") == name, "amount").alias(name)
                    for name in PROGRESS_COUNTS
                )
            )
            .filter(
                col("publish_messages")
                + col("relay_messages")
                + col("invalid_messages")
                > 0
            )
        )


def _create_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> SendRateMonitor:
    servers = ServerSource(read_table(spark, data_dir, "server_info"))
    return SendRateMonitor(spark, resolve_output_folder(spark, output_dir), servers)


def monitor_send_rate_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the logs through the streaming monitor and return the final state of its four blame lists.

    The lists cover the hour ending at ``run_time``, the end of the last minute that contains a message.
    """
    return replay(_create_monitor(spark, data_dir, output_dir), data_dir)


def monitor_restart_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop the monitor halfway through the logs, resume it from its checkpoint and return its progress table.

    Each half is processed by a new monitor instance, so the second relies only on what the first persisted.
    """
    monitor = _create_monitor(spark, data_dir, output_dir)
    for delivery_number, delivery in iter_pending_deliveries(
        monitor, data_dir, parts=2
    ):
        deliver_messages(
            _create_monitor(spark, data_dir, monitor.output_dir),
            delivery_number,
            delivery,
        )
    return monitor.progress.read()
