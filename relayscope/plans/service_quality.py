"""Service quality reports built from the stored records.

Each report first aggregates the records to counts by location and time. Window functions run only on those
aggregates, whose cardinality depends on the fleet size and time range rather than on traffic volume.
"""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    row_number,
    sqrt,
    try_divide,
)

from relayscope.functions.aggregates import count_records, sum_columns
from relayscope.functions.clock import HOUR, time_slot
from relayscope.functions.fields import is_present, text, text_or_empty
from relayscope.scratch import materialize_measuring
from relayscope.sources.tables import read_history

_REGION_COLUMNS = ("public_ip_isp", "public_ip_prov", "public_ip_city")
_SEGMENT_COLUMNS = (
    "app_id",
    "client_type",
    "public_ip_isp",
    "public_ip_prov",
    "server_machine_room",
)


def _bad_share(window: WindowSpec | None = None) -> Column:
    if window is None:
        return col("bad_records") / col("records")
    return F.sum("bad_records").over(window) / F.sum("records").over(window)


def _sum_excluding_current_row(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(window) - col(col_name)


def _as_decimal(col_name: str) -> Column:
    """Cast a count to decimal so that products of counts do not overflow or lose precision."""
    return col(col_name).cast("decimal(19, 0)")


def isp_room_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quality per ISP and room pair to find poor links that per-ISP or per-room totals would hide.

    Each pair's ``bad_share`` is reported with two baselines: the same ISP in all other rooms, and all other ISPs in
    the same room. ``cross_network_records`` counts records sent to a server on another ISP's network.
    """

    def leave_one_out_share(partition_col: str) -> Column:
        window = Window.partitionBy(partition_col)
        return try_divide(
            _sum_excluding_current_row("bad_records", window),
            _sum_excluding_current_row("records", window),
        )

    return (
        read_history(spark, data_dir)
        .filter(is_present("public_ip_isp", "room"))
        .groupBy("public_ip_isp", "room")
        .agg(
            *count_records(),
            count_if(text("server_ip_isp") != col("public_ip_isp")).alias(
                "cross_network_records"
            ),
            avg("rate").alias("mean_rate"),
        )
        .withColumns(
            {
                "bad_share": _bad_share(),
                "isp_elsewhere_share": leave_one_out_share("public_ip_isp"),
                "room_others_share": leave_one_out_share("room"),
            }
        )
    )


def quality_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily quality by ISP, province and city, with subtotals and a service-wide total at ``depth`` 0.

    Rolled-up columns are null. Records with a missing value are grouped under the empty string.
    """
    per_device_df = (
        read_history(spark, data_dir)
        .groupBy(
            "utc_day",
            *(text_or_empty(name).alias(name) for name in _REGION_COLUMNS),
            text("peer_id").alias("peer_id"),
        )
        .agg(
            *count_records(),
            F.sum("rate").alias("rate_sum"),
            count("rate").alias("rates"),
        )
    )
    grouping_sets = [
        ["utc_day", *_REGION_COLUMNS[:depth]]
        for depth in range(len(_REGION_COLUMNS) + 1)
    ]
    totals_df = per_device_df.groupingSets(
        grouping_sets, "utc_day", *_REGION_COLUMNS
    ).agg(
        *sum_columns("records", "bad_records"),
        count_distinct("peer_id").alias("devices"),
        try_divide(F.sum("rate_sum"), F.sum("rates")).alias("mean_rate"),
    )
    return totals_df.select(
        "utc_day",
        _count_non_null_columns(_REGION_COLUMNS).alias("depth"),
        *_REGION_COLUMNS,
        "records",
        "bad_records",
        "devices",
        "mean_rate",
    )


def _count_non_null_columns(columns: tuple[str, ...]) -> Column:
    return sum(col(name).isNotNull().cast("int") for name in columns)


def server_outliers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank each day's worst servers relative to the rest of their room, using a two-proportion z-test.

    This finds servers that only underperform their peers, which the blame rule does not flag.
    """
    room_window = Window.partitionBy("utc_day", "room")
    peer_count_cols = {
        f"peer_{name}": _sum_excluding_current_row(name, room_window)
        for name in ("records", "bad_records")
    }
    server_records = col("records")
    peer_records = col("peer_records")
    pooled_share = (col("bad_records") + col("peer_bad_records")) / (
        server_records + peer_records
    )
    share_diff = _bad_share() - col("peer_bad_records") / peer_records
    rank_window = Window.partitionBy("utc_day").orderBy(
        F.round("z_score", 6).desc(), "room", "relay_ip"
    )
    return (
        read_history(spark, data_dir)
        .filter(is_present("relay_ip", "room"))
        .groupBy("utc_day", "room", "relay_ip")
        .agg(*count_records())
        .withColumns(peer_count_cols)
        .filter(
            _as_decimal("bad_records") * peer_records
            > _as_decimal("peer_bad_records") * server_records
        )
        .withColumn(
            "z_score",
            share_diff
            / sqrt(
                pooled_share
                * (1 - pooled_share)
                * (1 / server_records + 1 / peer_records)
            ),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "utc_day",
            "place",
            "room",
            "relay_ip",
            "records",
            "bad_records",
            *peer_count_cols,
            "z_score",
        )
    )


def room_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each room's hourly share of bad records with the trailing 24 hours and the same hour a day earlier.

    Hours without records produce no row but still count toward the window range. A baseline with no records is null.
    """
    hourly_window = Window.partitionBy("room").orderBy(time_slot("hour_start", HOUR))
    return (
        read_history(spark, data_dir)
        .filter(is_present("room"))
        .groupBy("room", "hour_start")
        .agg(*count_records())
        .withColumns(
            {
                "bad_share": _bad_share(),
                "trailing_share": _bad_share(hourly_window.rangeBetween(-24, -1)),
                "day_before_share": _bad_share(hourly_window.rangeBetween(-24, -24)),
            }
        )
    )


def relay_return_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each room's traffic by relay return code to show which codes correlate with bad send rates.

    ``bad_lift`` is a code's share of bad records divided by its room's share. No code is assumed to mean success.
    """
    room_window = Window.partitionBy("room")
    return (
        read_history(spark, data_dir)
        .filter(is_present("relay_ip", "room"))
        .groupBy("room", text_or_empty("returnvalue").alias("returnvalue"))
        .agg(*count_records(), count_distinct("relay_ip").alias("servers"))
        .withColumns(
            {
                "room_share": col("records") / F.sum("records").over(room_window),
                "bad_lift": try_divide(_bad_share(), _bad_share(room_window)),
            }
        )
    )


def bad_rate_segments(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.01,
    min_lift: float = 1.5,
    max_depth: int = 3,
) -> DataFrame:
    """Find combinations of app, client type, ISP, province and room where bad send rates are overrepresented.

    A segment is returned if it contains at least ``min_support`` of all bad records and its share of bad records is
    at least ``min_lift`` times the overall share. Both thresholds are compared as exact fractions.
    """
    counts_df, totals = materialize_measuring(
        read_history(spark, data_dir)
        .withColumnRenamed("room", "server_machine_room")
        .groupBy(*(text(name).alias(name) for name in _SEGMENT_COLUMNS))
        .agg(*count_records()),
        records=F.sum("records"),
        bad_records=F.sum("bad_records"),
    )
    total_records = totals["records"] or 0
    total_bad = totals["bad_records"] or 0
    support = Fraction(str(min_support))
    lift = Fraction(str(min_lift))
    meets_support = (
        _as_decimal("bad_records") * support.denominator
        >= total_bad * support.numerator
    )
    meets_lift = _as_decimal("bad_records") * (
        total_records * lift.denominator
    ) >= _as_decimal("records") * (total_bad * lift.numerator)

    grouping_sets = [
        list(columns)
        for depth in range(1, max_depth + 1)
        for columns in combinations(_SEGMENT_COLUMNS, depth)
    ]
    grouping_depth = len(_SEGMENT_COLUMNS) - bit_count(grouping_id())
    return (
        counts_df.groupingSets(grouping_sets, *_SEGMENT_COLUMNS)
        .agg(grouping_depth.alias("depth"), *sum_columns("records", "bad_records"))
        .filter(
            (col("depth") == _count_non_null_columns(_SEGMENT_COLUMNS))
            & (col("bad_records") > 0)
            & meets_support
            & meets_lift
        )
        .withColumn(
            "lift",
            try_divide(_bad_share(), try_divide(lit(total_bad), lit(total_records))),
        )
    )
