"""Evaluate the blame rule by simulating a failure of each entity in turn on real traffic.

A drill marks the records of one room, server, ISP or device as bad and all others in that hour as good. Running the
rule on a copy of the hour per drill would cost O(entities * records). An entity with no bad records is never blamed,
so a drill only needs to compare its own paths with the hourly totals. Each path belongs to four drills.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from relayscope.functions.aggregates import sum_if
from relayscope.operators.blame import (
    DEVICE_STAGE,
    SERVER_STAGE,
    BlameStage,
    explode_entities,
)
from relayscope.operators.hourly_blame import filter_eligible_records
from relayscope.operators.joins import PATH_COLUMNS
from relayscope.operators.lanes import salted_lookup_join
from relayscope.scratch import materialize
from relayscope.sources.tables import read_history

_DRILL_KEYS = ["hour_start", "kind", "entity"]
_UNIT_KEYS = ["member", "group_name"]
_FALSE_POSITIVE_COLUMNS = {
    "room": "wrong_rooms",
    "ip": "wrong_servers",
    "isp": "wrong_isps",
    "cid": "wrong_devices",
}

# Sentinel for any member or any group. Safe because no entity has an empty name.
_WILDCARD = ""


def _explode_units(stage: BlameStage) -> Column:
    """Explode a path into three aggregation units: its member, its group and the (member, group) pair."""
    member = col(stage.member)
    group = col(stage.group)
    wildcard = lit(_WILDCARD)
    units = ((member, wildcard), (wildcard, group), (member, group))
    return inline(
        array(*(struct(m.alias("member"), g.alias("group_name")) for m, g in units))
    )


def _count_paths_per_unit(
    paths: DataFrame, bad_paths: DataFrame, stage: BlameStage, **counts: Column
) -> DataFrame:
    """Aggregate ``counts`` over the bad paths per drill and unit, and add each unit's total path count as ``paths``."""
    join_keys = ["hour_start", *_UNIT_KEYS]
    totals = (
        paths.select("hour_start", _explode_units(stage))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("paths"))
    )
    aliased = (count.alias(name) for name, count in counts.items())
    units = (
        bad_paths.select("*", _explode_units(stage))
        .groupBy(*_DRILL_KEYS, *_UNIT_KEYS)
        .agg(*aliased)
    )
    return salted_lookup_join(units, totals, join_keys, "entity")


def _judge(units: DataFrame, stage: BlameStage) -> DataFrame:
    """Apply one blame stage to each unit's ``bad`` and ``paths`` counts, returning ``blamed_kind`` and ``blamed``."""
    units = materialize(units)
    any_member = col("member") == _WILDCARD
    any_group = col("group_name") == _WILDCARD
    suspects = (
        units.filter(~any_member)
        .groupBy(*_DRILL_KEYS, "member")
        .agg(
            F.min(when(~any_group, col("group_name"))).alias("group_name"),
            bool_and(col("bad") == col("paths")).alias("wholly_bad"),
        )
        .filter("wholly_bad")
    )
    # Every member has a bad path in the group if the members with one account for all of the group's paths.
    is_failing = sum_if(~any_member, "paths") == sum_if(any_member, "paths")
    groups = (
        units.filter(~any_group)
        .groupBy(*_DRILL_KEYS, "group_name")
        .agg(is_failing.alias("failing"))
    )
    verdicts = salted_lookup_join(
        suspects, groups, [*_DRILL_KEYS, "group_name"], "member"
    ).select(
        *_DRILL_KEYS,
        when(col("failing"), stage.group_kind)
        .otherwise(stage.member_kind)
        .alias("blamed_kind"),
        when(col("failing"), col("group_name"))
        .otherwise(col("member"))
        .alias("blamed"),
    )
    return verdicts.distinct()


def _count_device_stage_units(
    paths: DataFrame, bad_paths: DataFrame, server_verdicts: DataFrame
) -> DataFrame:
    """Count paths left after the server stage. Blamed servers remove only bad paths; blamed rooms remove good ones too."""
    rooms, servers = (
        server_verdicts.filter(col("blamed_kind") == kind).select(
            *_DRILL_KEYS, col("blamed").alias(column)
        )
        for kind, column in (
            (SERVER_STAGE.group_kind, "room"),
            (SERVER_STAGE.member_kind, "relay_ip"),
        )
    )
    remaining_paths = materialize(
        salted_lookup_join(
            bad_paths, rooms, [*_DRILL_KEYS, "room"], "path", "left_anti"
        )
    )
    flagged = salted_lookup_join(
        remaining_paths,
        servers.withColumn("gone", lit(1)),
        [*_DRILL_KEYS, "relay_ip"],
        "path",
        "left",
    )
    units = _count_paths_per_unit(
        paths,
        flagged,
        DEVICE_STAGE,
        gone=F.count("gone"),
        bad=F.count("*") - F.count("gone"),
    )
    units = materialize(
        units.filter(col("bad") > 0).withColumn("paths", col("paths") - col("gone"))
    )

    room_keys = ["hour_start", "room", *_UNIT_KEYS]
    room_counts = (
        paths.select("hour_start", "room", _explode_units(DEVICE_STAGE))
        .groupBy(*room_keys)
        .count()
    )
    excluded = salted_lookup_join(
        salted_lookup_join(units, rooms, _DRILL_KEYS, "member"),
        room_counts,
        room_keys,
        "entity",
    )
    excluded = excluded.groupBy(*_DRILL_KEYS, *_UNIT_KEYS).agg(
        F.sum("count").alias("taken")
    )
    return units.join(excluded, [*_DRILL_KEYS, *_UNIT_KEYS], "left").withColumn(
        "paths", col("paths") - zeroifnull("taken")
    )


def fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blame rule's precision and recall per hour and entity kind under simulated single-entity failures.

    A drill is ``found`` if its entity is blamed under its own kind and ``silent`` if nothing is blamed. Every other
    verdict is a false positive, counted under the kind that was blamed.
    """
    paths = materialize(
        filter_eligible_records(read_history(spark, data_dir))
        .select("hour_start", *PATH_COLUMNS)
        .distinct()
    )
    bad_paths = paths.select(
        "*", F.hash(*PATH_COLUMNS).alias("path"), explode_entities()
    )
    server_verdicts = materialize(
        _judge(
            _count_paths_per_unit(paths, bad_paths, SERVER_STAGE, bad=F.count("*")),
            SERVER_STAGE,
        )
    )
    verdicts = server_verdicts.unionByName(
        _judge(
            _count_device_stage_units(paths, bad_paths, server_verdicts), DEVICE_STAGE
        )
    )

    is_correct = (col("blamed_kind") == col("kind")) & (col("blamed") == col("entity"))
    false_positives = (
        count_if(~is_correct & (col("blamed_kind") == kind)).alias(name)
        for kind, name in _FALSE_POSITIVE_COLUMNS.items()
    )
    outcomes = verdicts.unionByName(
        bad_paths.select(*_DRILL_KEYS), allowMissingColumns=True
    ).groupBy(*_DRILL_KEYS)
    drills = outcomes.agg(
        count_if(is_correct).alias("found"),
        F.count("blamed").alias("blames"),
        *false_positives,
    )
    return drills.groupBy("hour_start", "kind").agg(
        F.count("*").alias("drills"),
        F.sum("found").alias("found"),
        count_if(col("blames") == 0).alias("silent"),
        *(F.sum(name).alias(name) for name in _FALSE_POSITIVE_COLUMNS.values()),
        avg("found").alias("blame_recall"),
        try_divide(F.sum("found"), F.sum("blames")).alias("blame_precision"),
    )
