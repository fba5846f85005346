"""Connected components by alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
long chains collapse in a polylogarithmic number of passes. Neighbours are processed with an aggregate and a salted
join, never collected into a list, so the edges of a high-degree node are spread across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from relayscope.operators.lanes import salted_lookup_join, with_group_totals
from relayscope.scratch import ScratchPasses, materialize_measuring


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood. ``moved`` flags changed edges."""
    min_parents = edges.groupBy(*scope, col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    return salted_lookup_join(
        edges, min_parents, [*scope, "parent"], "node", "left"
    ).select(
        *scope,
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        col("grandparent").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_parent = col("parent") == col("smallest")
    return (
        with_group_totals(edges, [*scope, "node"], "parent", smallest=F.min("parent"))
        .select(
            *scope,
            when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
            col("smallest").alias("parent"),
            (col("moved") | ~is_min_parent).alias("moved"),
        )
        .groupBy(*scope, "node", "parent")
        .agg(bool_or("moved").alias("moved"))
    )


def find_connected_components(
    edges: DataFrame, scope: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``node`` with the smallest node in its component as ``root``. Root nodes themselves are omitted.

    Edges that differ in a ``scope`` column belong to different graphs.
    """
    endpoints = (src_col, dst_col)
    edges = edges.filter(col(src_col) != col(dst_col))
    edges = edges.select(
        *scope, greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    ).distinct()
    scratch = ScratchPasses(edges.sparkSession)
    with scratch.next_pass():
        edges, metrics = materialize_measuring(edges, unsettled=count("*"))
    while metrics["unsettled"]:
        next_edges = _small_star(_large_star(edges, scope), scope)
        with scratch.next_pass():
            edges, metrics = materialize_measuring(
                next_edges, unsettled=count_if("moved")
            )
    return edges.select(*scope, "node", col("parent").alias("root"))
