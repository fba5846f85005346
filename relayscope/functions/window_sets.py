"""Sets of sliding windows, encoded as bitmasks.

The 60 windows that end within one clock hour form a *block*. A row with the columns ``block`` and
``windows`` belongs to window ``block * 60 + i`` when bit ``i`` of ``windows`` is set. A batch that falls in
60 windows therefore needs two rows instead of 60, and ``bit_or`` merges the masks before the shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    when,
)

BLOCK_SIZE = 60


def block_index(minute: Column) -> Column:
    return floor(minute / BLOCK_SIZE)


def pack_minutes(minutes: Iterable[int]) -> dict[int, int]:
    """Pack epoch minutes into one bitmask per block."""
    masks = defaultdict(int)
    for minute in minutes:
        masks[minute // BLOCK_SIZE] |= 1 << minute % BLOCK_SIZE
    return masks


def low_bits_mask(count: Column) -> Column:
    """Return the bitmask of a block's first ``count`` windows, with ``count`` clamped to [0, BLOCK_SIZE]."""
    clamped = least(greatest(count, lit(0)), lit(BLOCK_SIZE)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), clamped) - 1


def window_range_mask(start: Column, end: Column) -> Column:
    """Return the bitmask of the windows in ``[start, end)`` that fall in the row's block."""
    offset = col("block") * BLOCK_SIZE
    return subtract_windows(low_bits_mask(end - offset), low_bits_mask(start - offset))


def subtract_windows(mask: Column, *other_masks: Column) -> Column:
    """Clear the bits of ``mask`` that are set in any of ``other_masks``. Nulls in ``other_masks`` count as empty."""
    for other_mask in other_masks:
        mask = mask.bitwiseAND(bitwise_not(coalesce(other_mask, lit(0))))
    return mask


def union_if(condition: Column) -> Column:
    """Aggregate the ``windows`` bitmasks of the rows that match ``condition`` into their union."""
    return bit_or(when(condition, col("windows")).otherwise(0))


def sum_per_window(value_expr: str, mask_expr: str = "windows") -> Column:
    """Aggregate the SQL expression ``value_expr`` into an array with one sum per window in the block."""
    sum_exprs = ", ".join(
        f"sum(getbit({mask_expr}, {bit}) * {value_expr})" for bit in range(BLOCK_SIZE)
    )
    return expr(f"array({sum_exprs})")
