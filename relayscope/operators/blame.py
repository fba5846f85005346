"""The blame rule, evaluated in blocks of 60 windows.

A member (server or device) that has only bad records in a window is a *suspect*. If every member observed in the
suspect's group (room or ISP label) has a bad record there, the group is blamed; otherwise the suspect is. A
suspect observed in several groups is evaluated in the one that sorts first. Servers and rooms are evaluated first;
devices and ISPs are then evaluated on the records left unexplained.

Input rows are path counts with window sets, from ``sliding.assign_sliding_windows``. *Verdict* rows have the scope
columns, ``kind``, ``entity``, the suspect as ``member``, its ``group_name`` and the affected ``windows``.
Each step starts with a ``bit_or`` that Spark partially aggregates before the shuffle, so even a hot device or server
sends one row per block and group. Member-to-group joins are salted to spread a large group across all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, bit_or, coalesce, col, inline, lit, struct

from relayscope.functions.window_sets import union_if, subtract_windows
from relayscope.operators.lanes import join_salted_totals, compute_salted_totals
from relayscope.operators.sliding import restrict_windows
from relayscope.scratch import materialize


@dataclass(frozen=True)
class BlameStage:
    """One stage of the rule: its member and group columns, and the kinds of blame it assigns."""

    name: str
    member: str
    group: str
    member_kind: str
    group_kind: str


SERVER_STAGE = BlameStage(
    "server", member="relay_ip", group="room", member_kind="ip", group_kind="room"
)
DEVICE_STAGE = BlameStage(
    "device", member="peer_id", group="isp_label", member_kind="cid", group_kind="isp"
)

# The entity column for each kind, in order of precedence when attributing a record.
ENTITY_COLUMNS = {
    "room": "room",
    "ip": "relay_ip",
    "isp": "isp_label",
    "cid": "peer_id",
}

# Rows that differ in a scope column are evaluated independently.
BLOCK_SCOPE = ("block",)


def explode_entities() -> Column:
    """Explode a row's path into ``kind`` and ``entity`` rows for its room, server, ISP and device."""
    entities = [
        struct(lit(kind).alias("kind"), col(column).alias("entity"))
        for kind, column in ENTITY_COLUMNS.items()
    ]
    return inline(array(*entities))


def member_group_keys(stage: BlameStage) -> list[Column]:
    """Return non-nullable keys, so later joins infer no null filters and an aggregate's consumers reuse its shuffle."""
    return [
        coalesce(stage.member, lit("")).alias("member"),
        coalesce(stage.group, lit("")).alias("group_name"),
    ]


def aggregate_observations(
    rows: DataFrame, stage: BlameStage, scope: Sequence[str] = BLOCK_SCOPE
) -> DataFrame:
    """Aggregate the windows with ``bad`` records and those with ``good`` records per member and group."""
    return rows.groupBy(*scope, *member_group_keys(stage)).agg(
        union_if(col("bad_records") > 0).alias("bad"),
        union_if(col("bad_records") < col("records")).alias("good"),
    )


def union_over_preceding_groups(
    windows: Column | str, scope: Sequence[str] = BLOCK_SCOPE
) -> Column:
    """Union ``windows`` over the member's observations in groups that sort before the current one."""
    window_spec = Window.partitionBy(*scope, "member").orderBy("group_name")
    return bit_or(windows).over(window_spec.rowsBetween(Window.unboundedPreceding, -1))


def find_suspects(
    observations: DataFrame, scope: Sequence[str] = BLOCK_SCOPE
) -> DataFrame:
    """Return, per member and group, the windows in which the member is a suspect evaluated in that group."""
    good_windows = bit_or("good").over(Window.partitionBy(*scope, "member"))
    windows = subtract_windows(
        col("bad"), good_windows, union_over_preceding_groups("bad", scope)
    )
    return restrict_windows(observations, windows).drop("bad", "good")


def assign_blame(
    suspects: DataFrame,
    observations: DataFrame,
    stage: BlameStage,
    scope: Sequence[str] = BLOCK_SCOPE,
) -> DataFrame:
    """Blame each suspect's group, or the suspect itself in windows where some member has only good records there.

    ``observations`` must have a row for every suspect in its group, even if its window sets are empty.
    """
    group_keys = [*scope, "group_name"]
    good_only_windows = subtract_windows(col("good"), col("bad"))
    group_totals = compute_salted_totals(
        observations, group_keys, "member", cleared=bit_or(good_only_windows)
    )
    group_windows = subtract_windows(col("windows"), col("cleared"))
    member_windows = subtract_windows(col("windows"), group_windows)

    def build_verdict(kind: str, entity_col: str, windows: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            col(entity_col).alias("entity"),
            windows.alias("windows"),
        )

    verdicts = array(
        build_verdict(stage.group_kind, "group_name", group_windows),
        build_verdict(stage.member_kind, "member", member_windows),
    )
    return (
        join_salted_totals(suspects, group_totals, group_keys, "member", "left")
        .select(*scope, "member", "group_name", inline(verdicts))
        .filter(col("windows") != 0)
    )


def judge(
    rows: DataFrame, stage: BlameStage, scope: Sequence[str] = BLOCK_SCOPE
) -> DataFrame:
    """Compute the verdicts for one stage."""
    observations = aggregate_observations(rows, stage, scope)
    return assign_blame(find_suspects(observations, scope), observations, stage, scope)


def with_blamed_windows(
    rows: DataFrame, verdicts: DataFrame, kind: str, scope: Sequence[str] = BLOCK_SCOPE
) -> DataFrame:
    """Add ``<kind>_blamed``: the windows in which the row's entity of that kind is blamed, or null."""
    entity_col = ENTITY_COLUMNS[kind]
    blamed_windows = (
        verdicts.filter(col("kind") == kind)
        .groupBy(*scope, col("entity").alias(entity_col))
        .agg(bit_or("windows").alias(f"{kind}_blamed"))
    )
    return rows.join(blamed_windows, [*scope, entity_col], "left")


def exclude_blamed_windows(
    rows: DataFrame, server_verdicts: DataFrame, scope: Sequence[str] = BLOCK_SCOPE
) -> DataFrame:
    """Exclude each row, good or bad, from the windows in which its room or server is blamed."""
    for kind in (SERVER_STAGE.group_kind, SERVER_STAGE.member_kind):
        rows = with_blamed_windows(rows, server_verdicts, kind, scope)
    remaining_windows = subtract_windows(
        col("windows"), col("room_blamed"), col("ip_blamed")
    )
    return restrict_windows(rows, remaining_windows).drop("room_blamed", "ip_blamed")


def localize(rows: DataFrame, scope: Sequence[str] = BLOCK_SCOPE) -> DataFrame:
    """Compute the verdicts for both stages. ``rows`` is read once per stage, so it should be materialized."""
    server_verdicts = materialize(judge(rows, SERVER_STAGE, scope))
    return server_verdicts.unionByName(
        judge(exclude_blamed_windows(rows, server_verdicts, scope), DEVICE_STAGE, scope)
    )
