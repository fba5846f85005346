"""Hourly fault localization over the stored records, for when the raw logs are no longer available."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    getbit,
    lit,
    posexplode,
    row_number,
    when,
)

from relayscope.functions.aggregates import sum_columns
from relayscope.functions.clock import utc_day
from relayscope.functions.fields import BAD_RATE, is_bad, is_present
from relayscope.operators import blame, hourly_blame
from relayscope.operators.components import find_connected_components
from relayscope.operators.hourly_blame import SuspectCriteria
from relayscope.operators.joins import PATH_COLUMNS
from relayscope.operators.lanes import salted_lookup_join
from relayscope.scratch import materialize, scratch_scope
from relayscope.sinks.tables import resolve_output_folder, replace_table
from relayscope.sources.tables import read_history


def _materialize_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(hourly_blame.count_hourly_records(read_history(spark, data_dir)))


def localize_from_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run both stages of the blame rule on each clock hour of the stored records.

    The result overwrites the ``hourly_blame`` table.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/hourly_blame"
    with scratch_scope(spark):
        return replace_table(
            hourly_blame.localize_faults(_materialize_hourly_counts(spark, data_dir)),
            path,
        )


def localize_tolerant(
    spark: SparkSession, data_dir: str, min_records: int = 5, min_bad_share: float = 0.9
) -> DataFrame:
    """Run the hourly blame rule with noise tolerance, so that a single record neither clears nor flags a suspect.

    A suspect needs ``min_records`` records in the hour, at least ``min_bad_share`` of them bad. The rest of the rule
    is unchanged.
    """
    criteria = SuspectCriteria(min_records, Fraction(str(min_bad_share)))
    return hourly_blame.localize_faults(
        _materialize_hourly_counts(spark, data_dir), criteria
    )


def localize_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate the hourly blame rule to a fixpoint, to find faults masked by the good records of a blamed ISP.

    Each iteration drops all records of the entities it blames. ``round_no`` is the iteration that blamed an entity;
    the first returns the same rows as ``localize_from_store``.
    """
    blamed_df = hourly_blame.localize_faults_iteratively(
        _materialize_hourly_counts(spark, data_dir)
    )
    return blamed_df.select(
        "hour_start", "kind", "entity", "round_no", "records", "bad_records"
    )


def greedy_top_causes(
    spark: SparkSession, data_dir: str, picks: int = 5, min_bad_share: float = 0.9
) -> DataFrame:
    """Greedily select the causes that explain the most bad records per hour, treating all four entity kinds equally.

    An entity is eligible if at least ``min_bad_share`` of its remaining records are bad. Once it is selected, its
    records are dropped and all other entities are re-evaluated.
    """
    criteria = SuspectCriteria(min_bad_share=Fraction(str(min_bad_share)))
    return hourly_blame.select_causes_greedily(
        _materialize_hourly_counts(spark, data_dir), picks, criteria
    )


def repeat_offenders(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Return the entities of each kind that the hourly blame rule flags most often.

    Entities are ranked by the number of days blamed, then hours blamed, then bad records.
    """
    rank_order = (
        desc("blamed_days"),
        desc("blamed_hours"),
        desc("bad_records"),
        "entity",
    )
    ranked_df = (
        hourly_blame.localize_faults(_materialize_hourly_counts(spark, data_dir))
        .groupBy("kind", "entity")
        .agg(
            count_distinct(utc_day("hour_start")).alias("blamed_days"),
            count("*").alias("blamed_hours"),
            *sum_columns("bad_records"),
            F.max("hour_start").alias("last_hour"),
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy("kind").orderBy(*rank_order))
        )
        .filter(col("place") <= places)
    )
    return ranked_df.select(
        "kind",
        "place",
        "entity",
        "blamed_days",
        "blamed_hours",
        "bad_records",
        "last_hour",
    )


def blame_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the evidence for each hourly blame, since one faulty device can get a low-traffic server blamed.

    For a room or server, ``witnesses`` counts the devices with a bad record there; for an ISP or device, it counts
    the servers. ``sound_witnesses`` counts those that also had a non-bad record elsewhere in the same hour. The
    counts cover all of the entity's records in that hour, including those explained by the first stage.
    """
    counts_df = _materialize_hourly_counts(spark, data_dir)
    blamed_df = materialize(hourly_blame.localize_faults(counts_df))
    entity_keys = ["hour_start", "kind", "entity"]
    is_server_stage = col("kind").isin(
        blame.SERVER_STAGE.group_kind, blame.SERVER_STAGE.member_kind
    )
    entity_witness_df = counts_df.select("*", blame.explode_entities()).withColumns(
        {
            "witness": when(is_server_stage, col("peer_id")).otherwise(col("relay_ip")),
            "good": col("records") - col("bad_records"),
        }
    )
    witness_totals_df = entity_witness_df.groupBy("hour_start", "kind", "witness").agg(
        F.sum("good").alias("good_anywhere")
    )
    has_bad_records = col("bad_records") > 0
    return (
        salted_lookup_join(
            entity_witness_df,
            blamed_df.select(*entity_keys),
            entity_keys,
            "witness",
            "left_semi",
        )
        .groupBy(*entity_keys, "witness")
        .agg(*sum_columns("records", "bad_records", "good"))
        .join(witness_totals_df, ["hour_start", "kind", "witness"], "left")
        .groupBy(*entity_keys)
        .agg(
            *sum_columns("records", "bad_records"),
            count_if(has_bad_records).alias("witnesses"),
            count_if(has_bad_records & (col("good_anywhere") > col("good"))).alias(
                "sound_witnesses"
            ),
        )
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.25, 0.375, 0.5, 0.625, 0.75),
) -> DataFrame:
    """Compare hourly blame results under alternative bad send rate thresholds with those under the default.

    All thresholds are evaluated in a single pass: each uses one bit of the rule's window bitmask.
    """
    all_thresholds = [BAD_RATE, *thresholds]
    bad_mask = sum(
        when(is_bad(col("rate"), threshold), 1 << bit).otherwise(0)
        for bit, threshold in enumerate(all_thresholds)
    )
    paths_df = (
        hourly_blame.filter_eligible_records(read_history(spark, data_dir))
        .withColumn("bad_at", bad_mask.cast("bigint"))
        .groupBy("hour_start", *PATH_COLUMNS)
        .agg(
            bit_or("bad_at").alias("some_bad"),
            bit_or(bitwise_not("bad_at")).alias("some_good"),
        )
    )
    unpivot_expr = expr(
        "stack(2, some_bad, 1, 1, some_good, 1, 0) AS (windows, records, bad_records)"
    )
    blamed_df = (
        blame.localize(
            materialize(paths_df).select("hour_start", *PATH_COLUMNS, unpivot_expr),
            scope=["hour_start"],
        )
        .groupBy("hour_start", "kind", "entity")
        .agg(bit_or("windows").alias("blamed_at"))
    )
    kind_placeholders_df = spark.range(1).select(
        explode(lit(list(blame.ENTITY_COLUMNS))).alias("kind"),
        lit(0).alias("blamed_at"),
    )

    blamed_at_default = getbit("blamed_at", lit(0)) == 1
    blamed_at_threshold = getbit("blamed_at", col("position") + 1) == 1
    return (
        blamed_df.unionByName(kind_placeholders_df, allowMissingColumns=True)
        .select(
            "*",
            posexplode(lit([str(threshold) for threshold in thresholds])).alias(
                "position", "threshold"
            ),
        )
        .groupBy("threshold", "kind")
        .agg(
            count_if(blamed_at_threshold).alias("blames"),
            count_distinct(when(blamed_at_threshold, col("entity"))).alias("entities"),
            count_if(blamed_at_threshold & ~blamed_at_default).alias("gained"),
            count_if(blamed_at_default & ~blamed_at_threshold).alias("lost"),
        )
    )


def fault_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's connected components of servers and devices, linking pairs whose records are all bad.

    Each device is first contracted into its server with the minimum ``relay_ip``, so the iteration runs on servers only.
    """
    edges_df = materialize(
        read_history(spark, data_dir)
        .filter(is_present("peer_id", "relay_ip"))
        .groupBy("utc_day", "peer_id", "relay_ip")
        .agg(bool_and("bad").alias("wholly_bad"))
        .filter("wholly_bad")
    )
    devices_df = edges_df.groupBy("utc_day", "peer_id").agg(
        F.min("relay_ip").alias("anchor"), count("*").alias("links")
    )
    servers_df = edges_df.groupBy("utc_day", "relay_ip").agg(count("*").alias("links"))
    components_df = find_connected_components(
        edges_df.join(devices_df, ["utc_day", "peer_id"]),
        ["utc_day"],
        "relay_ip",
        "anchor",
    )

    nodes_df = materialize(
        devices_df.selectExpr(
            "utc_day", "'device' AS node_type", "peer_id AS node", "anchor", "links"
        )
        .union(
            servers_df.selectExpr(
                "utc_day", "'server'", "relay_ip AS node", "relay_ip AS anchor", "links"
            )
        )
        .join(
            components_df.withColumnRenamed("node", "anchor"),
            ["utc_day", "anchor"],
            "left",
        )
        .select(
            "utc_day",
            "node_type",
            "node",
            coalesce("root", "anchor").alias("cluster_id"),
            "links",
        )
    )
    cluster_sizes_df = nodes_df.groupBy("utc_day", "cluster_id").agg(
        count_if(col("node_type") == "server").alias("cluster_servers"),
        count_if(col("node_type") == "device").alias("cluster_devices"),
    )
    return nodes_df.join(cluster_sizes_df, ["utc_day", "cluster_id"], "left").select(
        "utc_day",
        "node_type",
        "node",
        "cluster_id",
        "cluster_servers",
        "cluster_devices",
        "links",
    )
