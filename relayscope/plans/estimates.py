"""Approximate aggregates and samples for metrics that are too expensive to maintain exactly."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from relayscope.functions.clock import DAY, MINUTE, minute_to_timestamp
from relayscope.functions.fields import is_bad, is_present, isp_label
from relayscope.operators.sliding import WINDOW_MINUTES
from relayscope.sinks.tables import resolve_output_folder, replace_partitions
from relayscope.sources.layouts import PUBLISH
from relayscope.sources.messages import batched_messages
from relayscope.sources.tables import read_history, read_table

# HyperLogLog sketches with 2^13 buckets take at most 8 KB and have a standard error of about 1.1%.
_SKETCH_BITS = 13

# The rank error of a quantile is at most the group's size divided by this.
_QUANTILE_ACCURACY = 1000

_MINUTES_PER_DAY = DAY // MINUTE


def _build_sketch(device_id: Column | str) -> Column:
    return hll_sketch_agg(device_id, _SKETCH_BITS)


def _estimate_distinct_count(sketch_col: str, window_spec: WindowSpec) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col).over(window_spec))


def approx_isp_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active devices and devices with bad reports per ISP label and sliding one-hour window.

    Per-minute sketches are merged only when a minute enters or leaves the window; the windows in between
    are forward-filled. Each day's windows are computed independently.
    """
    minute_sketches = (
        batched_messages(read_table(spark, data_dir, "publish_log"), PUBLISH)
        .groupBy(isp_label().alias("isp_label"), "minute")
        .agg(
            count("*").alias("reports"),
            _build_sketch("peer_id").alias("devices"),
            _build_sketch(when(is_bad(), col("peer_id"))).alias("bad_devices"),
        )
    )
    start_minute = col("minute")
    end_minute = col("minute") + WINDOW_MINUTES
    day_starts = sequence(
        start_minute - pmod(start_minute, _MINUTES_PER_DAY),
        end_minute - 1,
        lit(_MINUTES_PER_DAY),
    )
    change_points = minute_sketches.withColumn(
        "midnight", explode(day_starts)
    ).selectExpr(
        "isp_label",
        "midnight",
        f"""stack(3, minute, reports, devices, bad_devices,
                     greatest(minute, midnight), 0L, NULL, NULL,
                     least(minute + {WINDOW_MINUTES}, midnight + {_MINUTES_PER_DAY}), 0L, NULL, NULL)
            AS (since, reports, devices, bad_devices)""",
    )
    isp_day_window = Window.partitionBy("isp_label", "midnight").orderBy("since")
    trailing_hour = isp_day_window.rangeBetween(1 - WINDOW_MINUTES, 0)
    rolling_counts = change_points.withColumns(
        {
            "until": lead("since").over(isp_day_window),
            "reports": F.sum("reports").over(trailing_hour),
            "devices": _estimate_distinct_count("devices", trailing_hour),
            "bad_devices": _estimate_distinct_count("bad_devices", trailing_hour),
        }
    )
    return (
        rolling_counts.filter("reports > 0 AND since >= midnight AND until > since")
        .withColumn("minute", explode(sequence("since", col("until") - 1)))
        .select(
            minute_to_timestamp("minute").alias("window_end"),
            "isp_label",
            "reports",
            "devices",
            "bad_devices",
        )
    )


def write_room_sketches(history: DataFrame, path: str) -> DataFrame:
    """Write one bounded-size device sketch per room and day, overwriting those partitions, and return the table."""
    daily_sketches = (
        history.filter(is_present("peer_id", "room"))
        .groupBy("room", "utc_day")
        .agg(count("*").alias("records"), _build_sketch("peer_id").alias("sketch"))
    )
    return replace_partitions(daily_sketches, path, "utc_day")


def estimate_devices_per_room(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct devices per room over an inclusive date range from stored sketches."""
    sketches_in_range = sketches.filter(col("utc_day").between(first_day, last_day))
    return sketches_in_range.groupBy("room").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("devices")
    )


def approx_room_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches to ``room_sketches`` and estimate daily and rolling 7-day distinct devices per room."""
    sketches = write_room_sketches(
        read_history(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/room_sketches",
    )
    trailing_week = (
        Window.partitionBy("room").orderBy(unix_date("utc_day")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "room",
        "utc_day",
        "records",
        hll_sketch_estimate("sketch").alias("devices"),
        _estimate_distinct_count("sketch", trailing_week).alias("devices_7d"),
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail send rates per room and day, to show how close each room is to the threshold.

    Each quantile is an observed rate, with a rank error of at most 0.1%.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("rate", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        read_history(spark, data_dir)
        .filter(is_present("room") & col("rate").isNotNull())
        .groupBy("room", "utc_day")
        .agg(
            count("*").alias("rates"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("rate").alias("max_rate"),
        )
    )


def sample_evidence(
    spark: SparkSession, data_dir: str, draws: int = 20, seed: int = 0
) -> DataFrame:
    """Return a small weighted sample for manual inspection, stratified by day, room and the ``bad`` flag.

    The rows with the smallest hashes are selected, so the sample is deterministic. Each task keeps only its local
    top-k candidates before the shuffle.
    """
    stratum_keys = ["utc_day", "room", "bad"]
    records = (
        read_history(spark, data_dir)
        .filter(is_present("room"))
        .select(*stratum_keys, "row_key")
    )
    stratum_sizes = records.groupBy(*stratum_keys).agg(count("*").alias("stratum_rows"))
    stratum_window = Window.partitionBy(*stratum_keys)
    hash_rank = row_number().over(stratum_window.orderBy("ticket", "row_key"))
    return (
        records.withColumn("ticket", xxhash64(lit(seed), "row_key"))
        .withColumn("lot", hash_rank)
        .filter(col("lot") <= draws)
        .select(
            *stratum_keys,
            row_number().over(stratum_window.orderBy("row_key")).alias("draw_no"),
            "row_key",
        )
        .join(stratum_sizes, stratum_keys, "left")
        .withColumn("weight", col("stratum_rows") / least("stratum_rows", lit(draws)))
    )
