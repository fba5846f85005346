"""Ordered per-key window operations that avoid sorting all rows of a key in one task.

The caller splits each key's rows into *slots*, such as minutes; slot values must be non-decreasing in the sort
order. Each slot is processed independently first. Only boundary rows or per-slot totals are then grouped by key
to correct the results across slot boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, row_number, when

PreviousValueGetter = Callable[[str], Column]
"""Returns the named column's value in the previous row."""


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slot: Column,
    value: Column,
    depth: int = 1,
) -> DataFrame:
    """Add ``previous_1`` to ``previous_<depth>``: ``value`` lagged by that many rows within the key, or null."""
    lag_names = {offset: f"previous_{offset}" for offset in range(1, depth + 1)}
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(*order_by)
    lagged = df.withColumns({"_slot": slot, "_value": value}).withColumns(
        {
            **{
                name: lag("_value", offset).over(slot_window)
                for offset, name in lag_names.items()
            },
            "_opens": lag("_slot", depth).over(slot_window).isNull(),
            "_closes": lead("_slot", depth).over(slot_window).isNull(),
        }
    )
    # Each slot's interior rows keep their own window partition; all of a key's boundary rows share one.
    tagged = lagged.withColumn(
        "_middle_of", when(~col("_opens") & ~col("_closes"), col("_slot"))
    )
    boundary_window = Window.partitionBy(*keys, "_middle_of").orderBy(*order_by)
    corrected_lags = {
        name: when(
            col("_opens"), lag("_value", offset).over(boundary_window)
        ).otherwise(col(name))
        for offset, name in lag_names.items()
    }
    return tagged.withColumns(corrected_lags).drop(
        "_slot", "_value", "_opens", "_closes", "_middle_of"
    )


def merge_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slot: Column,
    continues: Callable[[PreviousValueGetter], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate each maximal run in which every row ``continues`` the previous one (gaps and islands).

    Partial runs are re-aggregated, so ``aggregates`` must accept their own output and must produce every column
    that ``continues`` reads. They may use the 1-based ``place_in_run`` column.
    """

    def merge(
        rows: DataFrame,
        partition_keys: Sequence[str],
        sort_keys: Sequence[str],
        can_merge: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        extends_run = can_merge & continues(lambda name: lag(name).over(window))
        flagged = rows.withColumns(
            {"_row": row_number().over(window), "_joins": extends_run.eqNullSafe(True)}
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            flagged.withColumn(
                "_run", F.max(when(~col("_joins"), col("_row"))).over(running_window)
            )
            .withColumn("place_in_run", col("_row") - col("_run") + 1)
            .groupBy(*partition_keys, "_run")
            .agg(*aggregates)
        )

    slot_keys = [*keys, "_slot"]
    partial_runs = merge(
        df.withColumn("_slot", slot), slot_keys, order_by, lit(True)
    ).withColumnRenamed("_run", "_part")
    is_first = col("_part") == 1
    is_last = col("_part") == F.max("_part").over(Window.partitionBy(*slot_keys))
    tagged = partial_runs.withColumn(
        "_middle_of", when(~is_first & ~is_last, col("_slot"))
    )
    return merge(tagged, [*keys, "_middle_of"], ["_slot", "_part"], is_first).drop(
        "_middle_of", "_run"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    slot: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_so_far``, the running total within the key, and ``<column>_in_all``, the key's overall total.

    Keys and slots must not be null. ``df`` is read twice, so it should come from a table or an aggregation.
    """
    slot_keys = [*keys, "_slot"]
    slotted = df.withColumn("_slot", slot)
    key_window = Window.partitionBy(*keys)
    preceding_slots = key_window.orderBy("_slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        slotted.groupBy(*slot_keys)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *slot_keys,
            *(
                coalesce(F.sum(name).over(preceding_slots), lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in columns
            ),
            *(F.sum(name).over(key_window).alias(f"{name}_in_all") for name in columns),
        )
    )
    slot_window = Window.partitionBy(*slot_keys).orderBy(order_by)
    totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(slot_window)
        for name in columns
    }
    return slotted.join(offsets, slot_keys).withColumns(totals).drop("_slot")
