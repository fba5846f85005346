"""Assign, filter and explode sliding windows. See ``functions.window_sets`` for the bitmask encoding."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    shiftleft,
    when,
)

from relayscope.functions.window_sets import (
    BLOCK_SIZE,
    block_index,
    low_bits_mask,
    pack_minutes,
    window_range_mask,
)

WINDOW_MINUTES = 60


def assign_sliding_windows(
    batches: DataFrame, length: Column | int = WINDOW_MINUTES
) -> DataFrame:
    """Replace each row's ``minute`` with the ``block`` and ``windows`` bitmask of all windows containing that batch."""
    start = col("minute")
    end = start + length
    blocks = batches.withColumn(
        "block", explode(sequence(block_index(start), block_index(end - 1)))
    )
    return blocks.withColumn("windows", window_range_mask(start, end)).drop("minute")


def restrict_windows(df: DataFrame, mask: Column) -> DataFrame:
    """Set ``windows`` to ``mask`` and drop rows whose mask is empty."""
    return df.withColumn("windows", mask).filter(col("windows") != 0)


def between(df: DataFrame, first: int, last: int) -> DataFrame:
    """Keep only the windows from ``first`` to ``last``, inclusive."""
    return restrict_windows(
        df, col("windows").bitwiseAND(window_range_mask(lit(first), lit(last + 1)))
    )


def filter_by_window_ends(df: DataFrame, window_ends: Collection[int]) -> DataFrame:
    """Keep only the given windows. ``window_ends`` must not be empty."""
    map_entries = ", ".join(
        f"{block}L, {mask}L" for block, mask in pack_minutes(window_ends).items()
    )
    return restrict_windows(
        df, expr(f"windows & coalesce(try_element_at(map({map_entries}), block), 0)")
    )


def _explode_bits(df: DataFrame, mask: Column, width: int) -> DataFrame:
    exploded = df.withColumn("bit", explode(sequence(lit(0), lit(width - 1))))
    set_bits = exploded.filter(getbit(mask, col("bit")) == 1)
    return set_bits.withColumn("minute", col("block") * BLOCK_SIZE + col("bit"))


def explode_windows(df: DataFrame) -> DataFrame:
    """Return one row per window, with its end as ``minute`` and its offset in the block as ``bit``."""
    return _explode_bits(df, col("windows"), BLOCK_SIZE)


def explode_window_edges(df: DataFrame) -> DataFrame:
    """Return one row per ``minute`` at which a row becomes active (``step`` 1) or inactive (``step`` -1)."""
    edges = _explode_bits(
        df, col("windows").bitwiseXOR(shiftleft("windows", 1)), BLOCK_SIZE + 1
    )
    return edges.withColumn("step", getbit("windows", col("bit")) * 2 - 1)


def assign_nested_windows(df: DataFrame) -> DataFrame:
    """Apply an outer one-hour sliding window to rows that are already assigned to windows.

    A row stays active for 59 more minutes after each of its inner windows. ``inner`` holds the original bitmask, and
    ``carried`` flags whether it belongs to the previous block; ``nested_weights`` needs both.
    """
    inner_mask = col("inner")
    current_block_mask = inner_mask.bitwiseOR(-inner_mask).bitwiseAND(
        (1 << BLOCK_SIZE) - 1
    )
    next_block_mask = low_bits_mask(F.length(F.bin(inner_mask)) - 1)
    replicated = (
        df.withColumnRenamed("windows", "inner")
        .withColumn("carried", explode(array(lit(False), lit(True))))
        .withColumn("block", col("block") + col("carried").cast("int"))
    )
    return restrict_windows(
        replicated, when(col("carried"), next_block_mask).otherwise(current_block_mask)
    )


def nested_weights() -> Column:
    """Sum ``assign_nested_windows`` output into a per-window array, counting records once per inner window covered."""
    totals = []
    for bit in range(BLOCK_SIZE):
        prefix_mask = (2 << bit) - 1
        covered_mask = f"if(carried, {~prefix_mask}L, {prefix_mask}L)"
        totals.append(f"sum(records * bit_count(`inner` & {covered_mask}))")
    return expr(f"array({', '.join(totals)})")
