"""Track blame over time.

These transformations operate on the minutes at which verdicts start or end. An entity has at most one such row per
minute, regardless of its record or suspect count, which bounds the size of every window partition here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lag, lead, sequence, when

from relayscope.functions.aggregates import sum_if
from relayscope.functions.clock import minute_to_timestamp
from relayscope.operators.blame import DEVICE_STAGE, SERVER_STAGE
from relayscope.operators.sliding import explode_window_edges

ENTITY = ("kind", "entity")


def _get_suspect_count_intervals(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the intervals [``minute``, ``until``) in which an entity has a constant, positive ``suspects`` count."""
    window_spec = Window.partitionBy(*keys).orderBy("minute")
    deltas = (
        edges.groupBy(*keys, "minute")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    intervals = deltas.withColumns(
        {
            "suspects": F.sum("step").over(window_spec),
            "until": lead("minute").over(window_spec),
        }
    )
    return intervals.filter(col("suspects") > 0)


def aggregate_blame_per_window(verdicts: DataFrame) -> DataFrame:
    """Return one row per ``window_end``, kind and blamed entity, with the number of contributing suspects."""
    minutes = explode(sequence("minute", col("until") - 1))
    windows = _get_suspect_count_intervals(
        explode_window_edges(verdicts), ENTITY
    ).select(minutes.alias("minute"), *ENTITY, "suspects")
    return windows.select(
        minute_to_timestamp("minute").alias("window_end"), *ENTITY, "suspects"
    )


def find_episodes(edges: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Group verdict edges into episodes of consecutive blamed windows, from ``first`` to ``until - 1``."""
    window_spec = Window.partitionBy(*keys).orderBy("minute")
    episode_no = count_if(col("suspects") == col("step")).over(window_spec)
    return (
        _get_suspect_count_intervals(edges, keys)
        .withColumn("episode_no", episode_no.cast("int"))
        .groupBy(*keys, "episode_no")
        .agg(
            F.min("minute").alias("first"),
            F.max("until").alias("until"),
            F.max("suspects").alias("peak_suspects"),
        )
    )


def find_escalations(verdicts: DataFrame) -> DataFrame:
    """Find the windows in which blame moves directly from a suspect to its group, or vice versa."""
    is_group_verdict = col("kind").isin(
        SERVER_STAGE.group_kind, DEVICE_STAGE.group_kind
    )
    is_server_stage = col("kind").isin(
        SERVER_STAGE.group_kind, SERVER_STAGE.member_kind
    )
    stage = when(is_server_stage, SERVER_STAGE.name).otherwise(DEVICE_STAGE.name)
    changes = (
        explode_window_edges(verdicts)
        .groupBy(stage.alias("stage"), "member", "minute")
        .agg(
            sum_if(is_group_verdict, "step").alias("group_step"),
            sum_if(~is_group_verdict, "step").alias("member_step"),
            F.max(when(col("step") > 0, col("group_name"))).alias("group_name"),
        )
        .filter((col("group_step") != 0) | (col("member_step") != 0))
    )
    previous_change = lag("minute").over(
        Window.partitionBy("stage", "member").orderBy("minute")
    )
    return (
        changes.withColumn("windows_before", col("minute") - previous_change)
        .filter(col("group_step") + col("member_step") == 0)
        .select(
            minute_to_timestamp("minute").alias("window_end"),
            "stage",
            "member",
            when(col("group_step") > 0, "widened")
            .otherwise("narrowed")
            .alias("direction"),
            "group_name",
            "windows_before",
        )
    )
