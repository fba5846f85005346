"""Find near-duplicate embeddings by cosine similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from relayscope.llm.neighbour_graph import NNDescentConfig, find_similarity_links
from relayscope.operators.components import find_connected_components
from relayscope.operators.lanes import salted_lookup_join, with_group_totals
from relayscope.scratch import materialize, materialize_result


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & exists(vector, lambda x: x != 0)


def _fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of the columns as a struct of two 64-bit hashes."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        xxhash64("label", size("embedding")).alias("block"),
        col("embedding").alias("vector"),
        _fingerprint("label", "embedding").alias("content"),
        (col("label").isNotNull() & _is_finite_nonzero(col("embedding"))).alias(
            "usable"
        ),
    )


def _group_identical_vectors(vectors: DataFrame) -> DataFrame:
    """Group exact duplicates within a label, adding the group's minimum id as ``node`` and its size as ``copies``.

    Only fingerprints are shuffled. An id without a valid vector has null ``content`` and becomes a singleton node.
    """
    fingerprints = materialize(
        vectors.groupBy("vec_id").agg(
            F.min(when(vectors.usable, vectors.content)).alias("content")
        )
    )
    grouped = with_group_totals(
        fingerprints, ["content"], "vec_id", node=F.min("vec_id"), copies=count("*")
    )
    singletons = fingerprints.filter(col("content").isNull()).withColumns(
        {"node": col("vec_id"), "copies": lit(1)}
    )
    return grouped.unionByName(singletons)


def _build_nodes(vectors: DataFrame, members: DataFrame) -> DataFrame:
    deduplicated = (
        vectors.filter("usable")
        .groupBy("vec_id")
        .agg(F.min(struct("content", "block", "vector")).alias("point"))
    )
    representatives = members.filter(col("vec_id") == col("node"))
    return deduplicated.join(representatives, "vec_id").select(
        "node", "point.block", "point.vector", "copies"
    )


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    config: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and the search's ``audited_recall`` for each ``vec_id``.

    Vectors with the same ``label`` and dimension are linked if their cosine similarity, in double precision, is at
    least ``threshold``. ``component_id`` is the minimum id in the connected component, and that vector is the one
    kept. Exact duplicates are collapsed before the search and add no search cost, but n distinct, mutually similar
    vectors still produce O(n^2) links. ``audited_recall`` is null if no two distinct vectors are linked, because
    recall is then undefined.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite element. For duplicate ids, one valid vector is chosen deterministically. A row with a null id has no
    links, has a null component and is kept. Other columns are ignored, and empty input produces empty output.
    """

    def assign_components() -> DataFrame:
        vectors = _prepare_vectors(embeddings)
        members = materialize(_group_identical_vectors(vectors))
        nodes = materialize(_build_nodes(vectors, members))
        links, recall = find_similarity_links(nodes, threshold, config)
        weighted_links = links.join(nodes.select("node", "copies"), "node")
        degrees = weighted_links.groupBy(col("neighbour").alias("node")).agg(
            F.sum("copies").alias("degree")
        )
        components = find_connected_components(
            links.filter(col("node") > col("neighbour")), [], "node", "neighbour"
        )
        linked_nodes = degrees.join(components, "node", "left")
        assignments = salted_lookup_join(
            members.select("vec_id", "node", "copies"),
            linked_nodes,
            ["node"],
            "vec_id",
            "left",
        )
        null_id_rows = embeddings.filter(col("vec_id").isNull()).select(
            lit(1).alias("copies")
        )
        return assignments.unionByName(null_id_rows, allowMissingColumns=True).select(
            "vec_id",
            (coalesce("degree", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("component_id"),
            coalesce("root", "node").eqNullSafe(col("vec_id")).alias("kept"),
            lit(recall).cast("double").alias("audited_recall"),
        )

    return materialize_result(embeddings.sparkSession, assign_components)
