"""Compute the counts that support the verdicts, per member and sliding window.

Counts are stored as one array per block and exploded only after the last shuffle, which keeps every shuffle
smaller than the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
)

from relayscope.functions.clock import minute_to_timestamp
from relayscope.functions.window_sets import sum_per_window, subtract_windows
from relayscope.operators.blame import (
    BlameStage,
    assign_blame,
    union_over_preceding_groups,
    member_group_keys,
    aggregate_observations,
    find_suspects,
)
from relayscope.operators.lanes import join_salted_totals, compute_salted_totals
from relayscope.operators.sliding import (
    explode_windows,
    assign_nested_windows,
    nested_weights,
    restrict_windows,
)

_MEMBER_KEYS = ["block", "member"]
_GROUP_KEYS = ["block", "group_name"]
_SUBSET_KEYS = ["block", "subset"]

# Maps each record subset to its count column.
_SUBSET_COUNT_COLUMNS = {"all": "records", "bad": "bad_records"}


def _window_end() -> Column:
    return minute_to_timestamp("minute").alias("window_end")


def _current_window_count(counts: str) -> Column:
    return coalesce(get(counts, col("bit")), lit(0)).alias(counts)


def _rollup_by_subset(rows: DataFrame, stage: BlameStage) -> DataFrame:
    """Roll up all records and bad records, using ``subset`` as an extra key to share aggregations and joins."""
    subset_structs = (
        struct(lit(name).alias("subset"), col(count_col).alias("records"))
        for name, count_col in _SUBSET_COUNT_COLUMNS.items()
    )
    subset_counts_df = rows.select(
        "block", "windows", *member_group_keys(stage), inline(array(*subset_structs))
    )
    subset_counts_df = subset_counts_df.filter(col("records") > 0)
    member_keys = [*_SUBSET_KEYS, "member"]
    group_keys = [*_SUBSET_KEYS, "group_name"]
    observations_df = subset_counts_df.groupBy(*member_keys, "group_name").agg(
        bit_or("windows").alias("windows")
    )
    member_totals_df = subset_counts_df.groupBy(*member_keys).agg(
        sum_per_window("records").alias("records")
    )
    group_sizes_df = compute_salted_totals(
        observations_df, group_keys, "member", members=sum_per_window("1")
    )
    first_group_df = restrict_windows(
        observations_df,
        subtract_windows(
            col("windows"), union_over_preceding_groups("windows", _SUBSET_KEYS)
        ),
    )
    return join_salted_totals(
        first_group_df.join(member_totals_df, member_keys, "left"),
        group_sizes_df,
        group_keys,
        "member",
        "left",
    )


def rollup(rows: DataFrame, stage: BlameStage) -> DataFrame:
    """Return each member's ``records`` count, first group by name and that group's ``members`` count per window.

    Each window is aggregated twice: over all records (``subset`` "all") and over bad records only ("bad").
    """
    return explode_windows(_rollup_by_subset(rows, stage)).select(
        _window_end(),
        "subset",
        "member",
        _current_window_count("records"),
        "group_name",
        _current_window_count("members"),
    )


def verdicts_with_evidence(rows: DataFrame, stage: BlameStage) -> DataFrame:
    """Return both rollups and the resulting ``verdict``, if any, for each window and member with a bad record."""

    def collect_rollups(subset: str, *exprs: str) -> Column:
        return collect_list(
            when(col("subset") == subset, struct(*map(expr, exprs)))
        ).alias(subset)

    # A member is reported under one group per window, so both lists are bounded by the number of windows in a block.
    bad_rollups = collect_rollups(
        "bad",
        "group_name",
        "windows",
        "records AS bad_records",
        "members AS bad_members",
    )
    all_rollups = collect_rollups("all", "windows AS counted", "records", "members")
    rollups_df = (
        _rollup_by_subset(rows, stage)
        .groupBy(*_MEMBER_KEYS)
        .agg(bad_rollups, all_rollups)
    )
    rollups_df = rollups_df.select("*", inline("bad")).select("*", inline("all"))
    rollups_df = restrict_windows(rollups_df, col("windows").bitwiseAND(col("counted")))
    count_cols = map(
        _current_window_count, ("records", "bad_records", "members", "bad_members")
    )
    verdict_kind = when(
        col("bad_members") == col("members"), stage.group_kind
    ).otherwise(stage.member_kind)
    return (
        explode_windows(rollups_df)
        .select(_window_end(), "member", "group_name", *count_cols)
        .withColumn("verdict", when(col("bad_records") == col("records"), verdict_kind))
    )


def _extend_sightings_to_next_block(rows: DataFrame, stage: BlameStage) -> DataFrame:
    """Return each observation plus an empty copy in the next block, where its member can still be a nested suspect."""
    observations_df = aggregate_observations(rows, stage)
    return observations_df.unionByName(
        observations_df.withColumns(
            {"block": col("block") + 1, "bad": lit(0), "good": lit(0)}
        )
    )


def compute_nested_verdicts(rows: DataFrame, stage: BlameStage) -> DataFrame:
    """Compute verdicts by finding suspects over nested windows and evaluating their groups over a single window."""
    return assign_blame(
        find_suspects(aggregate_observations(assign_nested_windows(rows), stage)),
        _extend_sightings_to_next_block(rows, stage),
        stage,
    )


def build_nested_evidence(
    verdicts_df: DataFrame, rows: DataFrame, stage: BlameStage
) -> DataFrame:
    """Explode the output of ``compute_nested_verdicts`` by window, adding each suspect's weight and group size."""
    observations_df = _extend_sightings_to_next_block(rows, stage)
    weights_df = (
        assign_nested_windows(rows)
        .groupBy("block", col(stage.member).alias("member"))
        .agg(nested_weights().alias("weight"))
    )
    member_counts = sum_per_window("1", "bad | good")
    bad_member_counts = sum_per_window("1", "bad")
    group_sizes_df = compute_salted_totals(
        observations_df,
        _GROUP_KEYS,
        "member",
        members=member_counts,
        bad_members=bad_member_counts,
    )
    block_evidence_df = join_salted_totals(
        verdicts_df.join(weights_df, _MEMBER_KEYS, "left"),
        group_sizes_df,
        _GROUP_KEYS,
        "member",
        "left",
    )
    count_cols = map(_current_window_count, ("weight", "members", "bad_members"))
    return explode_windows(block_evidence_df).select(
        _window_end(), "member", "group_name", *count_cols, col("kind").alias("verdict")
    )
