"""The blame rule applied to counts per clock hour, for variants that need the number of bad records.

Input rows contain ``hour_start``, a path, ``records`` and ``bad_records``. Results contain ``hour_start``, ``kind``,
``entity`` and the entity's two counts.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    first,
    lit,
    struct,
    when,
)

from relayscope.functions.aggregates import count_records, sum_if, sum_columns
from relayscope.functions.fields import is_present
from relayscope.operators.blame import (
    DEVICE_STAGE,
    ENTITY_COLUMNS,
    SERVER_STAGE,
    BlameStage,
    explode_entities,
)
from relayscope.operators.joins import PATH_COLUMNS
from relayscope.operators.lanes import join_salted_totals, compute_salted_totals
from relayscope.scratch import materialize, materialize_measuring

_COUNT_COLUMNS = ("records", "bad_records")


@dataclass(frozen=True)
class SuspectCriteria:
    """The minimum record count and share of bad records for an entity to be a suspect."""

    min_records: int = 1
    min_bad_share: Fraction = Fraction(1)

    def passed(self) -> Column:
        threshold = self.min_bad_share
        meets_threshold = (
            col("bad_records") * threshold.denominator
            >= col("records") * threshold.numerator
        )
        return (col("records") >= self.min_records) & meets_threshold


ALL_BAD_CRITERIA = SuspectCriteria()


def filter_eligible_records(history: DataFrame) -> DataFrame:
    """Keep the stored records that have a device, a server and a room."""
    return history.filter(is_present("peer_id", "relay_ip", "room"))


def count_hourly_records(history: DataFrame) -> DataFrame:
    return (
        filter_eligible_records(history)
        .groupBy("hour_start", *PATH_COLUMNS)
        .agg(*count_records())
    )


def compute_stage_blame(
    counts: DataFrame, stage: BlameStage, criteria: SuspectCriteria = ALL_BAD_CRITERIA
) -> DataFrame:
    """Return the groups and members blamed by one stage."""
    # With a non-nullable key, the join below infers no null filter, so both sides reuse the shuffle of pair_counts.
    group_name = coalesce(stage.group, lit("")).alias("group_name")
    pair_counts = (
        counts.filter(col("hour_start").isNotNull())
        .groupBy("hour_start", col(stage.member).alias("member"), group_name)
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )
    suspects = (
        pair_counts.groupBy("hour_start", "member")
        .agg(F.min("group_name").alias("group_name"), *sum_columns(*_COUNT_COLUMNS))
        .filter(criteria.passed())
        .select(
            "hour_start",
            "group_name",
            "member",
            _blame_struct(stage.member_kind, "member").alias("on_member"),
        )
    )
    group_keys = ["hour_start", "group_name"]
    totals = {name: F.sum(name) for name in _COUNT_COLUMNS}
    failing_groups = (
        compute_salted_totals(
            pair_counts, group_keys, "member", fewest_bad=F.min("bad_records"), **totals
        )
        .filter(col("fewest_bad") > 0)
        .withColumn("on_group", _blame_struct(stage.group_kind, "group_name"))
    )
    return (
        join_salted_totals(suspects, failing_groups, group_keys, "member", "left")
        .select("hour_start", coalesce("on_group", "on_member").alias("blame"))
        .select("hour_start", "blame.*")
        .distinct()
    )


def _blame_struct(kind: str, entity_col: str) -> Column:
    return struct(
        lit(kind).alias("kind"), col(entity_col).alias("entity"), *_COUNT_COLUMNS
    )


def exclude_blamed(
    counts: DataFrame, blamed: DataFrame, stage: BlameStage
) -> DataFrame:
    """Drop all rows, including good ones, whose group or member the stage blamed in that hour."""
    for kind, column in (
        (stage.group_kind, stage.group),
        (stage.member_kind, stage.member),
    ):
        entities = blamed.filter(col("kind") == kind).select(
            "hour_start", col("entity").alias(column)
        )
        counts = counts.join(entities, ["hour_start", column], "left_anti")
    return counts


def localize_faults(
    counts: DataFrame, criteria: SuspectCriteria = ALL_BAD_CRITERIA
) -> DataFrame:
    """Run the server and device stages. ``counts`` is read once per stage, so it should be materialized."""
    server_blame = materialize(compute_stage_blame(counts, SERVER_STAGE, criteria))
    return server_blame.unionByName(
        compute_stage_blame(
            exclude_blamed(counts, server_blame, SERVER_STAGE), DEVICE_STAGE, criteria
        )
    )


def localize_faults_iteratively(counts: DataFrame) -> DataFrame:
    """Repeat both stages on the remaining rows until nothing is blamed; ``round_no`` records the iteration.

    Each iteration keeps only the hours changed by the previous one and drops at least one row from each of them,
    so the loop terminates.
    """
    results = []
    for round_no in count(1):
        server_blame, server_metrics = materialize_measuring(
            compute_stage_blame(counts, SERVER_STAGE), blamed=F.count("*")
        )
        remaining = exclude_blamed(counts, server_blame, SERVER_STAGE)
        device_blame, device_metrics = materialize_measuring(
            compute_stage_blame(remaining, DEVICE_STAGE), blamed=F.count("*")
        )
        blamed = server_blame.unionByName(device_blame)
        results.append(blamed.withColumn("round_no", lit(round_no)))
        if not server_metrics["blamed"] and not device_metrics["blamed"]:
            return reduce(DataFrame.unionByName, results)
        changed_hours = blamed.select("hour_start").distinct()
        counts = materialize(
            exclude_blamed(remaining, device_blame, DEVICE_STAGE).join(
                changed_hours, "hour_start", "left_semi"
            )
        )


def select_causes_greedily(
    counts: DataFrame, max_picks: int, criteria: SuspectCriteria
) -> DataFrame:
    """Select up to ``max_picks`` entities of any kind per hour, each covering the most remaining bad records.

    Ties are broken by the narrower kind, then by entity name. ``covered_share`` is the cumulative share of the
    hour's bad records covered by the picks up to ``pick_no``.
    """
    kind_rank = array_position(lit(["cid", "ip", "isp", "room"]), col("kind"))
    sort_key = struct(
        (-col("bad_records")).alias("fewer"),
        kind_rank.alias("wider"),
        "entity",
        "kind",
        *_COUNT_COLUMNS
    )
    picked_entity = coalesce(
        *(
            when(col("kind") == kind, col(column))
            for kind, column in ENTITY_COLUMNS.items()
        )
    )
    results = []
    for pick_no in range(1, max_picks + 1):
        top_causes = (
            counts.select("hour_start", explode_entities(), *_COUNT_COLUMNS)
            .groupBy("hour_start", "kind", "entity")
            .agg(*sum_columns(*_COUNT_COLUMNS))
            .groupBy("hour_start")
            .agg(
                F.min(when(criteria.passed(), sort_key)).alias("best"),
                sum_if(col("kind") == "room", "bad_records").alias("bad_left"),
            )
            .filter(col("best").isNotNull())
            .select("hour_start", lit(pick_no).alias("pick_no"), "best.*", "bad_left")
        )
        top_causes, metrics = materialize_measuring(top_causes, hours=F.count("*"))
        results.append(top_causes)
        if not metrics["hours"]:
            break
        with_pick = counts.join(
            top_causes.select("hour_start", "kind", "entity"), "hour_start"
        )
        counts = with_pick.filter(picked_entity != col("entity")).drop("kind", "entity")

    cumulative_window = Window.partitionBy("hour_start").orderBy("pick_no")
    covered_share = F.sum("bad_records").over(cumulative_window) / first(
        "bad_left"
    ).over(cumulative_window)
    return reduce(DataFrame.unionByName, results).select(
        "hour_start",
        "pick_no",
        "kind",
        "entity",
        *_COUNT_COLUMNS,
        covered_share.alias("covered_share")
    )
