"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when


def count_records() -> list[Column]:
    """Return the ``records`` and ``bad_records`` counts for unaggregated rows with a ``bad`` flag."""
    return [count("*").alias("records"), count_if("bad").alias("bad_records")]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    value_col = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value_col)), lit(0))
