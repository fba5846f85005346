"""Mitigate data skew by detecting hot keys in a sample and spreading their rows across tasks.

Sampling affects only performance, never results: hot keys that it misses are processed as regular keys.
Every input is sampled regardless of size, and there is no limit on the number of hot keys.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from relayscope.operators.lanes import get_salt_bucket_count, salted_lookup_join
from relayscope.scratch import materialize_measuring

# A key table is broadcast only if its row count is known and does not exceed this limit.
BROADCAST_KEYS = 2_000_000

# A sort buffers all rows of its task. This many full records take about 200 MB.
ROWS_PER_TASK = 250_000

_SAMPLED_SHARE = 0.01
_MIN_HOT_ROWS = 500
_ROWS_PER_LANE = 100
_HOT_KEY_CONDITION = "_left_lanes > 1 OR _right_lanes > 1"

# Messages that share a hot arrival timestamp are split by id into slots of at most 2^14 rows.
_SLOT_ID_BITS = 14


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. Call this before any expensive step, such as parsing."""
    return rows.sample(_SAMPLED_SHARE, seed=0)


def broadcast_if_small(keys: DataFrame, key_count: int) -> DataFrame:
    """Broadcast ``keys`` if ``key_count`` is small enough, so a semi or anti join avoids shuffling the large table."""
    return broadcast(keys) if key_count <= BROADCAST_KEYS else keys


def fits_one_task(row_count: int) -> bool:
    return row_count <= ROWS_PER_TASK


def repartition_by_row_count(
    rows: DataFrame, row_count: int, *keys: str, by_range: bool = False
) -> DataFrame:
    """Repartition up to ``row_count`` rows by key before a sort, targeting at most ``ROWS_PER_TASK`` per partition.

    Spark sizes partitions by compressed bytes, but a record is many times larger in memory than on disk.
    """
    if fits_one_task(row_count):
        return rows
    num_partitions = max(
        ceil(row_count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if by_range
        else rows.repartition(num_partitions, *keys)
    )


class HotKeys:
    """Join keys that are frequent in either side's ``sample_for_skew``, with their salt bucket counts per side.

    Adaptive query execution alone is not enough for such keys: it cannot split the right side of a left join, and it
    does not detect skew that arises only from join fan-out.
    """

    def __init__(
        self, left_sample: DataFrame, right_sample: DataFrame, on: Sequence[str]
    ):
        self._on = list(on)

        def bucket_count(side: str) -> Column:
            estimated_rows = count_if(col("side") == side) / _SAMPLED_SHARE
            num_buckets = least(
                F.ceil(estimated_rows / _ROWS_PER_LANE),
                lit(get_salt_bucket_count(left_sample.sparkSession)),
            )
            return (
                when(estimated_rows >= _MIN_HOT_ROWS, num_buckets)
                .otherwise(1)
                .alias(f"_{side}_lanes")
            )

        samples = left_sample.select(*on, lit("left").alias("side")).union(
            right_sample.select(*on, lit("right"))
        )
        hot_keys = (
            samples.groupBy(*on)
            .agg(bucket_count("left"), bucket_count("right"))
            .filter(_HOT_KEY_CONDITION)
        )
        self._table, metrics = materialize_measuring(hot_keys, keys=count("*"))
        self._count = metrics["keys"]

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Run an inner or left join, salting each hot key's rows and replicating them to the other side's buckets.

        Both sides need an integer ``salt`` that distinguishes duplicates and is deterministic across task retries.
        For a left join, the right sample must have been taken from ``right``.
        """
        if not self._count:
            return left.join(right, self._on, how).drop("salt")
        salted_right = self._in_lanes(right, "right", "left").drop(
            "_left_lanes", "_right_lanes"
        )
        join_keys = [*self._on, "_left_lane", "_right_lane"]
        joined = self._in_lanes(left, "left", "right").join(
            salted_right.withColumn("_matched", lit(True)), join_keys, how
        )
        # A key that is hot on the right has matches, though maybe not in every bucket, so drop unmatched replicas.
        joined = joined.filter(col("_matched").isNotNull() | (col("_right_lanes") == 1))
        return joined.drop(
            "salt",
            "_matched",
            "_left_lane",
            "_right_lane",
            "_left_lanes",
            "_right_lanes",
        )

    def deal(self, rows: DataFrame, row_count: int) -> list[DataFrame]:
        """Split up to ``row_count`` rows into bounded partitions for aggregation: regular keys, then any hot keys.

        Regular keys are partitioned by key and need no second shuffle. Hot keys are partitioned by ``salt``, so
        each task partially aggregates its share first.
        """
        if not self._count:
            return [repartition_by_row_count(rows, row_count, *self._on)]
        rows = self._with_lane_counts(rows)
        is_hot = expr(_HOT_KEY_CONDITION)
        return [
            repartition_by_row_count(rows.filter(~is_hot), row_count, *self._on),
            repartition_by_row_count(rows.filter(is_hot), row_count, "salt"),
        ]

    def _with_lane_counts(self, rows: DataFrame) -> DataFrame:
        if self._count <= BROADCAST_KEYS:
            rows = rows.join(broadcast(self._table), self._on, "left")
        else:
            rows = salted_lookup_join(rows, self._table, self._on, "salt", "left")
        return rows.fillna(1, ["_left_lanes", "_right_lanes"])

    def _in_lanes(self, rows: DataFrame, side: str, other_side: str) -> DataFrame:
        rows = self._with_lane_counts(rows).withColumn(
            f"_{side}_lane", pmod("salt", f"_{side}_lanes")
        )
        return rows.withColumn(
            f"_{other_side}_lane",
            explode(sequence(lit(0), col(f"_{other_side}_lanes") - 1)),
        )


def arrival_slot(
    messages: DataFrame, arrived_at: str = "arrived_at", msg_id: str = "msg_id"
) -> Column:
    """Build a ``sequences`` slot expression for rows derived from ``messages`` and ordered by the two named columns.

    Each slot is one second. Seconds containing a burst of messages with the same timestamp are split further. The
    collected list of those seconds is bounded by the time span of the messages, not by their count.
    """
    bursts = sample_for_skew(messages).groupBy("arrived_at").count()
    bursts = bursts.filter(col("count") >= (1 << _SLOT_ID_BITS) * _SAMPLED_SHARE)
    hot_seconds = bursts.agg(collect_set(unix_seconds("arrived_at"))).first()[0]
    second = unix_seconds(arrived_at)
    if not hot_seconds:
        return second
    return struct(
        second,
        when(
            second.isin(hot_seconds),
            struct(arrived_at, shiftright(msg_id, _SLOT_ID_BITS)),
        ),
    )
