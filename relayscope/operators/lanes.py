"""Salted joins that attach group-level values to rows without shuffling a whole group to one task.

Each row gets a salt (``_lane``) by hashing a column that varies within its group. The group's values are replicated
only to the salt buckets that it uses, and the join is on group keys and salt. A single-row group therefore costs one
copy, while a hot group is spread across all tasks without sampling, thresholds or adaptive query execution.

The input is read twice, so it should be cheap to compute or come from a shuffle or a materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, pmod

from relayscope.session import get_shuffle_partitions

# Salt buckets are hash-partitioned, so fewer than this would load the tasks unevenly.
_MIN_SALT_BUCKETS = 64


def get_salt_bucket_count(spark: SparkSession) -> int:
    return max(_MIN_SALT_BUCKETS, get_shuffle_partitions(spark))


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn(
        "_lane", pmod(F.hash(salt_by), get_salt_bucket_count(rows.sparkSession))
    )


def _replicate_by_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", explode("_lanes")).drop("_lanes")


def _aggregate_with_salts(
    rows: DataFrame, group: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    return (
        _with_salt(rows, salt_by)
        .groupBy(*group)
        .agg(collect_set("_lane").alias("_lanes"), *aggregates)
    )


def compute_salted_totals(
    rows: DataFrame, group: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Aggregate each group and replicate it per salt, for ``join_salted_totals`` with any subset of ``rows``."""
    aliased = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return _replicate_by_salt(_aggregate_with_salts(rows, group, salt_by, *aliased))


def join_salted_totals(
    rows: DataFrame, totals: DataFrame, group: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    """Join ``rows`` to the output of ``compute_salted_totals``. Supports inner and all left join types."""
    return _with_salt(rows, salt_by).join(totals, [*group, "_lane"], how).drop("_lane")


def with_group_totals(
    rows: DataFrame,
    group: Sequence[str],
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window aggregation.

    Drops rows with a null ``group`` key and groups whose totals do not satisfy ``having``.
    """
    totals = compute_salted_totals(rows, group, salt_by, **aggregates)
    return join_salted_totals(
        rows,
        totals if having is None else totals.filter(having),
        group,
        salt_by,
        "inner",
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted ``rows.join(lookup, on, how)``, for inner or any left join where only ``rows`` has hot keys."""
    matched_lookup = _aggregate_with_salts(rows, on, salt_by).join(lookup, list(on))
    return join_salted_totals(
        rows, _replicate_by_salt(matched_lookup), on, salt_by, how
    )
