"""Run SQL on the streaming monitor's output without rejoining the logs. Queries can use these views:

``stored_records``
    the record table, with the columns added by ``sql_access.with_derived_columns``
``live_window``
    the records in the current window that have a room, grouped by ``batch_end``, ``peer_id``, ``isp_label``,
    ``relay_ip`` and ``room``, with ``records`` and ``bad_records`` counts
``live_clock``
    a single row containing ``window_end``
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from relayscope.functions.clock import minute_to_timestamp
from relayscope.operators.joins import PATH_COUNT_SCHEMA, filter_with_room
from relayscope.operators.sliding import WINDOW_MINUTES
from relayscope.plans.sql_access import run_sql_with_views, with_derived_columns
from relayscope.sinks.records import RecordTable
from relayscope.sinks.tables import (
    BatchLog,
    resolve_output_folder,
    read_if_exists,
    replace_table,
)
from relayscope.sources.tables import read_table
from relayscope.streaming.minutes import (
    MinuteIndex,
    AffectedMinutes,
    ServerSource,
    expand_minutes,
)
from relayscope.streaming.monitor import SendRateMonitor
from relayscope.streaming.replay import replay
from relayscope.streaming.state import read_last_batch_metadata

LIVE_GROUP_SIZES_SQL = """
WITH sightings AS (
    SELECT room, relay_ip, isp_label, peer_id, true AS live, bad_records > 0 AS bad FROM live_window
    UNION ALL
    SELECT room, relay_ip, isp_label, peer_id, false, false FROM stored_records
    WHERE room IS NOT NULL AND relay_ip NOT IN ('', 'null') AND peer_id NOT IN ('', 'null')
),
members AS (
    SELECT kind, group_name, member, bool_or(live) AS live, bool_or(bad) AS bad, bool_or(NOT live) AS stored
    FROM sightings LATERAL VIEW stack(2, 'room', room, relay_ip, 'isp', isp_label, peer_id) AS kind, group_name, member
    GROUP BY ALL
)
SELECT (SELECT window_end FROM live_clock) AS window_end, kind, group_name,
       count_if(live) AS members, count_if(bad) AS bad_members, count_if(stored) AS stored_members
FROM members
GROUP BY kind, group_name
"""


def _run_window_query(
    query: str, index: MinuteIndex, latest_minute: int | None, window_minutes: int
) -> DataFrame:
    spark, output_dir = index.spark, index.output_dir
    minutes = (
        ()
        if latest_minute is None
        else expand_minutes([latest_minute], before=window_minutes - 1)
    )
    counts = index.latest_rows(
        BatchLog(spark, f"{output_dir}/minute_counts", PATH_COUNT_SCHEMA), minutes
    )
    views = {
        "stored_records": with_derived_columns(
            RecordTable(spark, f"{output_dir}/records").read()
        ),
        "live_window": filter_with_room(counts)
        .select(minute_to_timestamp("minute").alias("batch_end"), "*")
        .drop("minute"),
        "live_clock": spark.range(1).select(
            minute_to_timestamp(lit(latest_minute)).alias("window_end")
        ),
    }
    return run_sql_with_views(spark, query, views)


def query_monitor(
    spark: SparkSession,
    output_dir: str,
    query: str,
    window_minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Run an ad hoc query on a running or stopped monitor's tables, using the window of its last committed batch."""
    metadata = read_last_batch_metadata(spark, f"{output_dir}/state")
    index = MinuteIndex(spark, output_dir, metadata.get("batch", -1))
    return _run_window_query(
        query, index, metadata.get("newest_minute"), window_minutes
    )


class StandingQuery(SendRateMonitor):
    """A streaming monitor that also overwrites the ``answer`` table with the result of ``query`` on every update."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        servers: ServerSource,
        query: str = LIVE_GROUP_SIZES_SQL,
        **kwargs,
    ):
        super().__init__(spark, output_dir, servers, **kwargs)
        self.query = query
        # Analyze the query now so that invalid SQL fails before the stream starts.
        self._answer_schema = query_monitor(
            spark, output_dir, query, self.window_minutes
        ).schema.toDDL()

    def update(self, affected: AffectedMinutes) -> None:
        super().update(affected)
        query_result = _run_window_query(
            self.query, affected.index, affected.newest, self.window_minutes
        )
        replace_table(query_result, f"{self.output_dir}/answer")

    def result(self) -> DataFrame:
        return read_if_exists(
            self.spark, f"{self.output_dir}/answer", self._answer_schema
        )


def live_sql_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = LIVE_GROUP_SIZES_SQL,
) -> DataFrame:
    """Replay the logs into a copy of the record table with a continuous SQL query, and return its final result.

    The default query counts servers per room and devices per ISP label: those in the current window, those with a
    bad record in that window, and those in the whole record table.
    """
    servers = ServerSource(read_table(spark, data_dir, "server_info"))
    job = StandingQuery(spark, resolve_output_folder(spark, output_dir), servers, query)
    if job.records.is_new():
        job.records.replace(read_table(spark, data_dir, "record_store"))
    return replay(job, data_dir)
