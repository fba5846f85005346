"""Per-room models: load forecasts, send rate baselines and room recommendations for each ISP.

Each job trains on all but the last day of history, which is held out for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    median,
    mode,
    pmod,
    row_number,
    sequence,
    timestamp_seconds,
    when,
)

from relayscope.functions.aggregates import sum_if, sum_columns
from relayscope.functions.clock import DAY, HOUR, hour_of_day, time_slot
from relayscope.functions.fields import clamp_rate, is_present, text
from relayscope.scratch import materialize_measuring
from relayscope.sinks.tables import resolve_output_folder, replace_table
from relayscope.sources.tables import read_history

_HOURS_PER_DAY = DAY // HOUR
_ROOM_SALT_BUCKETS = 32

# Effects on a route's send rate as (grouping columns, prior record count), from coarse to fine. Each is fitted to
# the residuals of the previous ones and shrunk, reaching half its observed size at the prior record count.
_ROUTE_EFFECTS = (
    (("room",), 100),
    (("isp", "room_network"), 100),
    (("isp_label",), 200),
    (("isp", "room"), 200),
    (("isp_label", "room"), 400),
)


def forecast_room_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each room's hourly record count for the last day, alongside the actual and previous-day counts.

    The expected load is the room's daily average, distributed by the service-wide hourly traffic profile. Traffic
    is bursty, so a typical hour falls below that mean. The forecast is the median of a Poisson count with the
    overdispersion seen in the history: the mean minus one sixth of the dispersion.
    """
    hourly, metrics = materialize_measuring(
        read_history(spark, data_dir)
        .filter(is_present("room"))
        .groupBy(
            "room",
            time_slot("written_at", DAY).alias("day"),
            hour_of_day("written_at").alias("hour"),
        )
        .agg(count("*").alias("records")),
        first_day=F.min("day"),
        last_day=F.max("day"),
    )
    last_day = lit(metrics["last_day"]).cast("bigint")
    num_days = last_day - lit(metrics["first_day"])
    is_train = col("day") < last_day
    all_hours = explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1)))
    grid = (
        hourly.filter(is_train).select("room").distinct().withColumn("hour", all_hours)
    )
    train_total = hourly.filter(is_train).agg(F.sum("records")).scalar()
    room_total, hour_total = (
        F.sum("past").over(Window.partitionBy(name)) for name in ("room", "hour")
    )
    mean = col("mean")
    room_hours, fit_metrics = materialize_measuring(
        grid.join(hourly, ["room", "hour"], "left")
        .groupBy("room", "hour")
        .agg(
            sum_if(is_train, "records").alias("past"),
            sum_if(is_train, F.pow("records", 2)).alias("past_squares"),
            sum_if(col("day") == last_day, "records").alias("actual"),
            sum_if(col("day") == last_day - 1, "records").alias("day_before"),
        )
        .withColumn("mean", room_total / num_days * hour_total / train_total),
        dispersion=F.sum(
            col("past_squares") - 2 * mean * col("past") + num_days * mean * mean
        )
        / F.sum("past"),
    )
    return room_hours.select(
        "room",
        timestamp_seconds(last_day * DAY + col("hour") * HOUR).alias("hour_start"),
        "actual",
        "day_before",
        greatest(mean - (fit_metrics["dispersion"] or 0) / 6, lit(0.0)).alias(
            "forecast"
        ),
    )


def fit_baselines(
    hourly: DataFrame, min_hours: int = 12, mad_multiplier: float = 4.5
) -> DataFrame:
    """Compute each room's median hourly ``mean_rate`` and an upper limit based on the median absolute deviation."""
    has_enough_hours = col("train_hours") >= min_hours
    return (
        hourly.withColumn(
            "median", median("mean_rate").over(Window.partitionBy("room"))
        )
        .groupBy("room", "median")
        .agg(
            count("*").alias("train_hours"),
            median(F.abs(col("mean_rate") - col("median"))).alias("spread"),
        )
        .select(
            "room",
            "train_hours",
            when(has_enough_hours, col("median")).alias("baseline"),
            when(
                has_enough_hours, col("median") + mad_multiplier * col("spread")
            ).alias("upper_limit"),
        )
    )


def flag_unusual_hours(hourly: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join the room baselines and flag hours above the upper limit as ``unusual`` (null if there is no baseline)."""
    is_unusual = col("mean_rate") - col("upper_limit") > 1e-6
    return (
        hourly.join(baselines, "room", "left")
        .fillna(0, ["train_hours"])
        .withColumn("unusual", is_unusual)
    )


def learn_room_baselines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each room's baseline send rate to ``room_baselines`` and flag the last day's hours that far exceed it.

    This detects degradation that stays below the fixed threshold. A baseline requires twelve training hours.
    """
    hourly, metrics = materialize_measuring(
        read_history(spark, data_dir)
        .filter(is_present("room") & col("rate").isNotNull())
        .groupBy("room", "hour_start", "utc_day")
        .agg(count("*").alias("records"), avg("rate").alias("mean_rate")),
        last_day=F.max("utc_day"),
    )
    is_holdout = col("utc_day") == lit(metrics["last_day"])
    baselines = replace_table(
        fit_baselines(hourly.filter(~is_holdout)),
        f"{resolve_output_folder(spark, output_dir)}/room_baselines",
    )
    return flag_unusual_hours(hourly.filter(is_holdout).drop("utc_day"), baselines)


def recommend_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all rooms for each ISP label by expected send rate and write the ranking to ``routing``.

    Unobserved pairs are included, estimated from the effects of the room, the label, and the label's ISP on the
    room's network.
    """
    daily, metrics = materialize_measuring(
        read_history(spark, data_dir)
        .filter(is_present("room") & col("rate").isNotNull())
        .groupBy("utc_day", "isp_label", "room")
        .agg(
            count("*").alias("train_records"),
            F.sum(clamp_rate(col("rate"))).alias("rate_sum"),
            F.min("public_ip_isp").alias("isp"),
            F.min(text("server_ip_isp")).alias("room_network"),
        ),
        last_day=F.max("utc_day"),
    )
    train = daily.filter(col("utc_day") < lit(metrics["last_day"]))
    observed_routes = train.groupBy("isp_label", "room").agg(
        *sum_columns("train_records", "rate_sum")
    )
    global_mean = train.agg(F.sum("rate_sum") / F.sum("train_records")).scalar()

    # The result is the cross product of labels and rooms. Joining on a salt key spreads the work over many tasks.
    rooms = (
        train.groupBy("room")
        .agg(mode("room_network", deterministic=True).alias("room_network"))
        .withColumn("lane", pmod(F.hash("room"), _ROOM_SALT_BUCKETS))
    )
    routes = (
        train.groupBy("isp_label")
        .agg(F.min("isp").alias("isp"))
        .withColumn("lane", explode(sequence(lit(0), lit(_ROOM_SALT_BUCKETS - 1))))
        .join(rooms, "lane")
        .join(observed_routes, ["isp_label", "room"], "left")
        .fillna(0, ["train_records", "rate_sum"])
        .withColumn("expected_rate", global_mean)
    )
    residual = col("rate_sum") - col("train_records") * col("expected_rate")
    for columns, prior_records in _ROUTE_EFFECTS:
        window = Window.partitionBy(*columns)
        effect = F.sum(residual).over(window) / (
            F.sum("train_records").over(window) + prior_records
        )
        routes = routes.withColumn("expected_rate", col("expected_rate") + effect)

    expected_rate = clamp_rate(col("expected_rate")).alias("expected_rate")
    ranking = routes.select("isp_label", "room", "train_records", expected_rate)
    rank = row_number().over(
        Window.partitionBy("isp_label").orderBy("expected_rate", "room")
    )
    return replace_table(
        ranking.withColumn("place", rank),
        f"{resolve_output_folder(spark, output_dir)}/routing",
    )
