"""Helpers for building complex column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, and once per element inside an array function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs. Callers may chain ``otherwise``."""
    first, *rest = cases
    expr = when(*first)
    for condition, value in rest:
        expr = expr.when(condition, value)
    return expr
