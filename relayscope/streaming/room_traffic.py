"""Streaming aggregation of per-room traffic over a one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, try_divide

from relayscope.functions.aggregates import sum_if, sum_columns
from relayscope.functions.clock import minute_to_timestamp
from relayscope.functions.fields import is_bad, send_rate
from relayscope.operators.joins import filter_with_room, build_weighted_records
from relayscope.operators.sliding import (
    WINDOW_MINUTES,
    filter_by_window_ends,
    explode_windows,
    assign_sliding_windows,
)
from relayscope.sinks.tables import BatchLog, resolve_output_folder
from relayscope.sinks.upserts import UpsertTable
from relayscope.sources.tables import read_table
from relayscope.streaming.minutes import (
    AffectedMinutes,
    MinuteRecomputeJob,
    ServerSource,
    expand_minutes,
)
from relayscope.streaming.replay import replay

_TOTAL_COLUMNS = ("records", "bad_records", "rates", "rate_sum")
_MINUTE_SCHEMA = "minute bigint, room string, relay_ip string, records bigint, bad_records bigint, rates bigint, rate_sum double"
TRAFFIC_SCHEMA = (
    "window_end timestamp, room string, records bigint, bad_records bigint, bad_share double, "
    "servers bigint, mean_rate double"
)


class RoomTraffic(MinuteRecomputeJob):
    """Maintains ``room_traffic``: one row per room and one-hour sliding window, including open windows."""

    def __init__(self, spark: SparkSession, output_dir: str, servers: ServerSource):
        super().__init__(spark, output_dir, servers)
        self.totals = BatchLog(spark, f"{output_dir}/server_minutes", _MINUTE_SCHEMA)
        self.traffic = UpsertTable(
            spark,
            f"{output_dir}/room_traffic",
            TRAFFIC_SCHEMA,
            key=["window_end", "room"],
        )

    def update(self, minutes: AffectedMinutes) -> None:
        rate = col("rate")
        records = filter_with_room(
            build_weighted_records(
                minutes.logs, minutes.servers, send_rate().alias("rate")
            )
        )
        totals = records.groupBy("minute", "room", "relay_ip").agg(
            *sum_columns("records"),
            sum_if(is_bad(rate), "records").alias("bad_records"),
            sum_if(rate.isNotNull(), "records").alias("rates"),
            F.sum(rate.cast("double") * col("records")).alias("rate_sum"),
        )
        self.totals.write(totals, minutes.batch_id)

        padding_minutes = WINDOW_MINUTES - 1
        latest_totals = minutes.index.latest_rows(
            self.totals,
            expand_minutes(
                minutes.touched, before=padding_minutes, after=padding_minutes
            ),
        )
        self.traffic.upsert(
            _aggregate_room_windows(
                filter_by_window_ends(
                    assign_sliding_windows(latest_totals),
                    expand_minutes(minutes.touched, after=padding_minutes),
                )
            )
        )

    def result(self) -> DataFrame:
        return self.traffic.read()


def _aggregate_room_windows(df: DataFrame) -> DataFrame:
    traffic = df.groupBy("block", "room", "windows").agg(*sum_columns(*_TOTAL_COLUMNS))
    servers = df.groupBy("block", "room", "relay_ip").agg(
        bit_or("windows").alias("windows")
    )
    return (
        explode_windows(traffic.unionByName(servers, allowMissingColumns=True))
        .groupBy(minute_to_timestamp("minute").alias("window_end"), "room")
        .agg(
            *sum_columns("records", "bad_records"),
            (F.sum("bad_records") / F.sum("records")).alias("bad_share"),
            count("relay_ip").alias("servers"),
            try_divide(F.sum("rate_sum"), F.sum("rates")).alias("mean_rate"),
        )
    )


def room_traffic_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the logs and return the dashboard table of per-room traffic and bad-record share by sliding hour."""
    servers = ServerSource(read_table(spark, data_dir, "server_info"))
    return replay(
        RoomTraffic(spark, resolve_output_folder(spark, output_dir), servers), data_dir
    )
