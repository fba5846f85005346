"""SQL views over the joined records.

``joined_records``
    every joined record with its 42 fields, plus the columns added by ``with_derived_columns``
``folded_records``
    the same records with duplicates collapsed into one row: ``batch_end``, ``row_key``, ``peer_id``, ``isp_label``,
    ``relay_ip``, ``room``, ``rate``, ``bad`` and a ``records`` count. When a key is duplicated in both logs, the cost
    is linear in the number of duplicates here, and quadratic in ``joined_records``.
"""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from relayscope.functions.clock import minute_to_timestamp
from relayscope.functions.fields import event_time, is_bad, isp_label, send_rate, text
from relayscope.operators.joins import sender_columns, build_weighted_records
from relayscope.plans.ingest import join_publish_relay
from relayscope.sources.tables import read_logs, read_servers

_temp_view_lock = Lock()

# A member is counted from each minute in which it appears until its next appearance, for at most an hour. These
# intervals never overlap, so a running sum over their starts and ends gives each window's exact distinct count.
GROUP_SIZES_PER_WINDOW_SQL = """
WITH sightings AS (
    SELECT kind, group_name, member, unix_seconds(batch_end) DIV 60 AS minute, bool_or(bad) AS bad
    FROM folded_records
    LATERAL VIEW stack(2, 'room', room, relay_ip, 'isp', isp_label, peer_id) AS kind, group_name, member
    WHERE room IS NOT NULL
    GROUP BY ALL
),
stretches AS (
    SELECT kind, group_name, minute, int(bad) AS bad,
           least(minute + 60, lead(minute) OVER in_time) AS seen_until,
           least(minute + 60, lead(if(bad, minute, NULL)) IGNORE NULLS OVER in_time) AS bad_until
    FROM sightings
    WINDOW in_time AS (PARTITION BY kind, group_name, member ORDER BY minute)
),
steps AS (
    SELECT kind, group_name, since, sum(step) AS step, sum(bad_step) AS bad_step
    FROM stretches
    LATERAL VIEW stack(3, minute, 1, bad, seen_until, -1, 0, bad_until, 0, -bad) AS since, step, bad_step
    GROUP BY ALL
),
sizes AS (
    SELECT kind, group_name, since, lead(since) OVER in_time AS until,
           sum(step) OVER in_time AS members, sum(bad_step) OVER in_time AS bad_members
    FROM steps
    WINDOW in_time AS (PARTITION BY kind, group_name ORDER BY since)
)
SELECT timestamp_seconds(minute * 60) AS window_end, kind, group_name, members, bad_members
FROM (SELECT * FROM sizes WHERE members > 0)
LATERAL VIEW explode(sequence(since, until - 1)) AS minute
"""


def with_derived_columns(records_df: DataFrame) -> DataFrame:
    """Add ``room``, ``isp_label``, ``rate``, ``bad`` and ``event_time`` to joined or stored records."""
    derived_cols = {
        "room": text("server_machine_room"),
        "isp_label": isp_label(),
        "rate": send_rate(),
        "bad": is_bad(),
        "event_time": event_time(),
    }
    return records_df.withColumns(derived_cols)


def _build_joined_records_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_derived_columns(join_publish_relay(spark, data_dir))


def _build_folded_records_view(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_logs(spark, data_dir)
    servers_df = read_servers(spark, data_dir)
    records_df = build_weighted_records(
        logs, servers_df, *sender_columns(), send_rate().alias("rate")
    )
    return records_df.select(
        minute_to_timestamp("minute").alias("batch_end"), "*"
    ).drop("minute")


VIEWS = {
    "joined_records": _build_joined_records_view,
    "folded_records": _build_folded_records_view,
}


def run_sql_with_views(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Run SQL over temporary views, holding a lock so no other thread redefines them before the query is resolved."""
    with _temp_view_lock:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a user-supplied SQL query, building only the views whose names appear in it."""
    referenced_views = {
        name: build_view(spark, data_dir)
        for name, build_view in VIEWS.items()
        if name in query.lower()
    }
    return run_sql_with_views(spark, query, referenced_views)


def group_sizes_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct servers per room and devices per ISP label in each one-hour sliding window, using SQL.

    ``members`` counts those with any record in the window and ``bad_members`` those with a bad record. Records of
    blamed entities are not excluded.
    """
    return run_sql(spark, data_dir, GROUP_SIZES_PER_WINDOW_SQL)
