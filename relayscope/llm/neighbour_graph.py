"""Find vector pairs above a cosine similarity threshold using NN-descent.

See Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures" (2011).

A link is a pair whose cosine similarity meets the threshold.

1. Neighbour lists are seeded from the leaves of a few random projection trees.
2. Each iteration runs a local join: a node's new neighbours (pivots) are compared with its other neighbours, and each
   list keeps the best candidates. A high-degree node would generate many duplicate pairs, so it and its neighbours
   are instead compared with their whole block by brute force, once each. Iteration stops when almost no new links
   are found.
3. A list whose entries all meet the threshold may be missing further links, so its capacity doubles. Links are never
   evicted.
4. A vector is shuffled once per tree and once per list that contains it, so it is quantised to one byte per
   component. The threshold is lowered by the maximum quantisation error, and borderline pairs are verified against
   their full vectors in double precision.
5. Recall is estimated by comparing a sample of nodes with all nodes, growing the sample until enough of them have
   true links. If recall is too low, more trees are added and the search continues.

Nodes are rows of ``node``, ``block`` and ``vector``, and are only compared within a block. They are renumbered in tree
order for the search. Members of a cluster, which all generate the same candidates, therefore share a task, and their
candidates are deduplicated before the shuffle.

The graph has one row per pair, with the smaller id as ``node``. Each iteration materializes it and deletes the previous
version. A task holds a bounded number of vectors regardless of block or neighbour list size.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from relayscope.llm.batches import Batches, map_batches, slice_by_weight
from relayscope.llm.vectors import (
    PROPOSAL_SCHEMA,
    decode,
    encode,
    propose_pairs,
    tree_paths,
    normalise_vectors,
)
from relayscope.operators.skew import broadcast_if_small
from relayscope.scratch import ScratchPasses, materialize, materialize_measuring

_LEAF_SIZE = 96
_VECTORS_PER_SLICE = 4096
_CELL_SIDE = 2048
_COSINES_PER_SLICE = 1 << 19
_PROPOSALS_PER_PIVOT = 2
_PAIR_COLUMNS = ("node", "neighbour")

# Angular tolerance for rounding a cosine to single precision, sufficient even where the cosine curve is flat.
_ROUNDING_TOLERANCE = 5e-4


class NNDescentConfig(NamedTuple):
    """Search parameters. The recall audit grows from ``audit_sample`` nodes until ``audit_linked`` have links."""

    neighbours: int = 8
    pivots: int = 6
    """A node with more links than this is treated as a high-degree hub."""
    trees: int = 8
    settled_share: float = 0.001
    audit_sample: int = 1000
    min_recall: float = 0.95
    max_trees: int = 128
    audit_linked: int = 100


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_SLICE):
            yield batch.slice(start, _VECTORS_PER_SLICE)


def _range_partition_and_sort(df: DataFrame, *sort_keys: str | Column) -> DataFrame:
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def _key_aligned_slices(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices that never split a run of equal keys, each with its run offsets."""
    remainder = None
    for batch in _slice_batches(batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = np.unique(
            np.concatenate([_run_offsets(batch[key].to_numpy()) for key in keys])
        )[:-1]
        if starts[-1]:
            yield batch[: starts[-1]], starts
        remainder = batch[starts[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    swapped = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return pairs.select(
        inline(array(struct(*_PAIR_COLUMNS), swapped)),
        *pairs.drop(*_PAIR_COLUMNS).columns,
    )


def _quantise_nodes(nodes: DataFrame) -> tuple[DataFrame, float]:
    """Return the nodes with each vector quantised to a ``code``, and the maximum angular error for any pair.

    ``node`` is renumbered in the order of the first tree, and ``id`` holds its original value.
    """

    def encode_vectors(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            codes, angle_errors = encode(batch["vector"])
            columns = {
                "id": batch["node"],
                "block": batch["block"],
                "code": codes,
                "turn": angle_errors,
            }
            yield pa.record_batch({**columns, "path": tree_paths(decode(codes), 0)})

    encoded = map_batches(
        nodes,
        encode_vectors,
        "id long, block long, code binary, turn double, path long",
    )
    numbered = _range_partition_and_sort(encoded, "block", "path", "id").withColumn(
        "node", monotonically_increasing_id()
    )
    quantised, metrics = materialize_measuring(
        numbered.drop("path"), turn=zeroifnull(F.max("turn"))
    )
    return quantised.drop("turn"), 2 * metrics["turn"] + _ROUNDING_TOLERANCE


def _propose_leaf_pairs(
    quantised: DataFrame, trees: range, threshold: float, offers: int
) -> DataFrame:
    """Generate candidates per leaf. Sorting by path makes subtrees contiguous, so leaves are fixed-size row ranges."""

    def assign_tree_paths(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            vectors = decode(batch["code"])
            for tree in trees:
                with_tree = batch.append_column(
                    "tree", pa.array(np.full(len(batch), tree, np.int64))
                )
                yield with_tree.append_column(
                    "path", pa.array(tree_paths(vectors, tree))
                )

    def join_leaves(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            run_offsets = [
                _run_offsets(batch[name].to_numpy()) for name in ("block", "tree")
            ]
            leaf_offsets = np.union1d(
                np.concatenate(run_offsets), range(0, len(batch), _LEAF_SIZE)
            )
            yield propose_pairs(
                batch, leaf_offsets, np.diff(leaf_offsets), threshold, offers
            )

    nodes = quantised.select("node", "block", "code")
    with_paths = map_batches(
        nodes, assign_tree_paths, f"{nodes.schema.toDDL()}, tree long, path long"
    )
    return map_batches(
        _range_partition_and_sort(with_paths, "block", "tree", "path", "node"),
        join_leaves,
        PROPOSAL_SCHEMA,
    )


def _find_high_degree_hubs(
    graph: DataFrame, threshold: float, max_links: int
) -> DataFrame:
    """Return each ``hub`` with more than ``max_links`` links or more than ``_LEAF_SIZE`` neighbours."""
    degree_aggs = count_if(col("cosine") >= threshold).alias("links"), F.count(
        "*"
    ).alias("neighbours")
    degrees = (
        _symmetrise_pairs(graph).groupBy(col("node").alias("hub")).agg(*degree_aggs)
    )
    hubs = degrees.filter((col("links") > max_links) | (col("neighbours") > _LEAF_SIZE))
    hubs, metrics = materialize_measuring(
        hubs.select("hub", lit(True).alias("crowded")), hubs=F.count("*")
    )
    return broadcast_if_small(hubs, metrics["hubs"])


def _hub_memberships(graph: DataFrame) -> DataFrame:
    return _symmetrise_pairs(graph.select(*_PAIR_COLUMNS, "fresh")).withColumnRenamed(
        "neighbour", "hub"
    )


def build_neighbourhoods(
    quantised: DataFrame,
    graph: DataFrame,
    threshold: float,
    seed: int,
    high_degree_hubs: DataFrame | None = None,
) -> DataFrame:
    """Return one row per ``hub`` and adjacent ``node``, with the node's ``code`` and the pair's ``fresh`` flag.

    Rows are range-partitioned by hub. High-degree hubs are salted across tasks; every other hub stays in one partition.
    """
    high_degree_hubs = (
        _find_high_degree_hubs(graph, threshold, NNDescentConfig().pivots)
        if high_degree_hubs is None
        else high_degree_hubs
    )
    memberships = (
        _hub_memberships(graph)
        .join(high_degree_hubs, "hub", "left")
        .fillna({"crowded": False})
    )
    salt = when(col("crowded"), F.hash("hub", "node", lit(seed)))
    return _range_partition_and_sort(
        memberships.join(quantised.select("node", "code"), "node"), "hub", salt
    )


def _propose_neighbour_pairs(neighbourhoods: DataFrame, threshold: float) -> DataFrame:
    """Run the neighbours-of-neighbours join, skipping high-degree hubs. Every new neighbour is a pivot."""

    def join_locally(batches: Batches) -> Batches:
        for batch, offsets in _key_aligned_slices(batches, "hub"):
            hubs = batch["hub"].to_numpy()
            is_new = batch["fresh"].to_numpy(zero_copy_only=False)
            pivot_counts = np.add.reduceat(is_new, offsets[:-1], dtype=np.int64)
            yield propose_pairs(
                batch.take(np.lexsort((~is_new, hubs))),
                offsets,
                pivot_counts,
                threshold,
                _PROPOSALS_PER_PIVOT,
            )

    return map_batches(
        neighbourhoods.filter(~col("crowded")), join_locally, PROPOSAL_SCHEMA
    )


def _replicate_to_cells(nodes: DataFrame) -> DataFrame:
    """Replicate nodes into bounded-size cells that pair each query node (``asked``) with every node in its block once.

    Cells are keyed by ``block``, ``row`` and ``column``. Within a cell, ``asking`` rows are compared with the rest.
    """
    grid_dims = ceil(count_if("asked") / _CELL_SIDE).alias("rows"), ceil(
        F.count("*") / _CELL_SIDE
    ).alias("columns")
    grids, metrics = materialize_measuring(
        nodes.groupBy("block").agg(*grid_dims).filter("rows > 0"), blocks=F.count("*")
    )
    with_grid = nodes.join(broadcast_if_small(grids, metrics["blocks"]), "block")
    roles = when(col("asked"), lit([True, False])).otherwise(lit([False]))
    is_query = col("asking")
    cell_keys = ("block", "row", "column")
    replica_indices = sequence(
        lit(0), when(is_query, col("columns")).otherwise(col("rows")) - 1
    )
    replicas = with_grid.withColumn("asking", explode(roles)).withColumn(
        "across", explode(replica_indices)
    )
    row = when(is_query, pmod(F.hash("node"), "rows")).otherwise(col("across"))
    column = when(is_query, col("across")).otherwise(pmod(F.hash("node"), "columns"))
    assigned = replicas.select(
        *nodes.columns, "asking", row.alias("row"), column.alias("column")
    )
    return assigned.repartition(*cell_keys).sortWithinPartitions(*cell_keys)


def _cell_cosines(
    batches: Batches, get_vectors: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[tuple[np.ndarray, pa.RecordBatch, np.ndarray]]:
    """Yield the query ids, target rows and cosine similarity matrix for each chunk of a cell's query nodes."""
    for batch, offsets in _key_aligned_slices(batches, "block", "row", "column"):
        for start, stop in pairwise(offsets):
            cell = batch[start:stop]
            is_query = cell["asking"].to_numpy(zero_copy_only=False)
            if is_query.all() or not is_query.any():
                continue
            vectors = get_vectors(cell)
            query_ids = cell["node"].to_numpy()[is_query]
            target_rows = cell.filter(~is_query)
            queries = vectors[is_query]
            targets = vectors[~is_query].T
            for chunk in slice_by_weight(
                np.full(len(query_ids), len(target_rows)), _COSINES_PER_SLICE
            ):
                yield query_ids[chunk], target_rows, queries[chunk] @ targets


def _mark_query_nodes(
    nodes: DataFrame, graph: DataFrame, high_degree_hubs: DataFrame
) -> tuple[DataFrame, int]:
    """Flag high-degree hubs and their neighbours as ``asked``. Return all nodes and the number flagged."""
    members = (
        _hub_memberships(graph)
        .join(high_degree_hubs, "hub")
        .select(explode(array("hub", "node")).alias("node"))
        .distinct()
    )
    marked = nodes.join(members.withColumn("asked", lit(True)), "node", "left").fillna(
        {"asked": False}
    )
    marked, metrics = materialize_measuring(marked, asked=count_if("asked"))
    return marked, metrics["asked"]


def _brute_force_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return every distinct pair that includes a query node (``asked``) and meets the threshold."""

    def find_pairs(batches: Batches) -> Batches:
        for query_ids, target_rows, cosines in _cell_cosines(
            batches, lambda cell: decode(cell["code"])
        ):
            target_ids = target_rows["node"].to_numpy()
            target_is_query = target_rows["asked"].to_numpy(zero_copy_only=False)
            rows, columns = np.nonzero(
                (cosines >= threshold)
                & (~target_is_query | (query_ids[:, None] < target_ids))
            )
            endpoints = np.sort([query_ids[rows], target_ids[columns]], axis=0)
            yield pa.record_batch(
                {
                    **dict(zip(_PAIR_COLUMNS, endpoints)),
                    "cosine": cosines[rows, columns].astype(np.float32),
                }
            )

    return map_batches(_replicate_to_cells(nodes), find_pairs, PROPOSAL_SCHEMA)


def _merged(
    existing: DataFrame | None, proposals: DataFrame, threshold: float
) -> tuple[DataFrame, dict]:
    """Merge and deduplicate pairs, flagging new ones as ``fresh``. Also return ``links`` and ``new_links`` counts."""
    combined = proposals.withColumn("fresh", lit(True))
    if existing is not None:
        combined = combined.unionByName(existing.withColumn("fresh", lit(False)))
    pairs = combined.groupBy(*_PAIR_COLUMNS).agg(
        F.max("cosine").alias("cosine"), bool_and("fresh").alias("fresh")
    )
    is_link = col("cosine") >= threshold
    return materialize_measuring(
        pairs, links=count_if(is_link), new_links=count_if(is_link & col("fresh"))
    )


def select_top_pairs(pairs: DataFrame, threshold: float, neighbours: int) -> DataFrame:
    """Keep the pairs that fit in the neighbour list of either endpoint.

    A list's capacity starts at ``neighbours`` and doubles while links fill it. Any remaining slots go to the nearest
    nodes below the threshold, up to ``neighbours`` of them.
    """
    is_link = col("cosine") >= threshold
    links = pairs.filter(is_link)
    non_links = _symmetrise_pairs(pairs.filter(~is_link))
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), "neighbour")
    )
    nearest = non_links.withColumn("rank", rank).filter(col("rank") <= neighbours)
    degrees = _symmetrise_pairs(links).groupBy("node").agg(F.count("*").alias("links"))
    degree = zeroifnull("links")
    capacity = neighbours * F.pow(
        lit(2), greatest(ceil(log2((degree + 1) / neighbours)), lit(0))
    )
    selected = nearest.join(degrees, "node", "left").filter(
        degree + col("rank") <= capacity
    )
    canonical = selected.select(
        least(*_PAIR_COLUMNS).alias("node"),
        greatest(*_PAIR_COLUMNS).alias("neighbour"),
        "cosine",
        "fresh",
    )
    return links.unionByName(canonical.distinct())


def _widen_cosine_angle(cosine: float, angle: float) -> float:
    """Return ``cos(acos(cosine) + angle)``. Outside (0, pi), return a threshold that no pair or every pair meets."""
    widened_angle = math.acos(cosine) + angle
    return (
        math.cos(widened_angle)
        if 0 < widened_angle < math.pi
        else math.copysign(2, -angle)
    )


def _restore_node_ids(pairs: DataFrame, quantised: DataFrame) -> DataFrame:
    for endpoint in _PAIR_COLUMNS:
        id_lookup = quantised.select(col("node").alias(endpoint), "id")
        pairs = (
            pairs.join(id_lookup, endpoint).withColumn(endpoint, col("id")).drop("id")
        )
    return pairs


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, threshold: float, max_angle_error: float
) -> DataFrame:
    """Keep candidates whose full vectors meet the threshold, rechecking only those within ``max_angle_error`` of it."""

    def filter_by_exact_cosine(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            cosines = np.einsum(
                "ij,ij->i",
                normalise_vectors(batch["one"]),
                normalise_vectors(batch["other"]),
            )
            yield batch.select(_PAIR_COLUMNS).filter(cosines >= threshold)

    is_certain = col("cosine") >= _widen_cosine_angle(threshold, -max_angle_error)
    endpoints = candidates.filter(~is_certain).select(
        *_PAIR_COLUMNS, explode(array(*_PAIR_COLUMNS)).alias("end")
    )
    with_vectors = endpoints.join(
        nodes.select(col("node").alias("end"), "vector"), "end"
    )
    borderline = with_vectors.groupBy(*_PAIR_COLUMNS).agg(
        collect_list("vector").alias("both")
    )
    borderline = borderline.select(
        *_PAIR_COLUMNS, col("both")[0].alias("one"), col("both")[1].alias("other")
    )
    verified = materialize(
        map_batches(borderline, filter_by_exact_cosine, "node long, neighbour long")
    )
    return candidates.filter(is_certain).select(*_PAIR_COLUMNS).union(verified)


def audit_recall(
    nodes: DataFrame,
    links: DataFrame,
    threshold: float,
    sample_size: int,
    min_linked: int = NNDescentConfig().audit_linked,
) -> float | None:
    """Estimate the mean per-node recall of ``links`` over sampled nodes that have at least one true link.

    Averaging per node prevents one dense cluster from masking many missed isolated pairs. The sample starts at about
    ``sample_size`` nodes and grows until ``min_linked`` of them have a true link or it covers all nodes. A result of
    None therefore means that no node has a true link.
    """

    def count_links(batches: Batches) -> Batches:
        for query_ids, target_rows, cosines in _cell_cosines(
            batches, lambda cell: normalise_vectors(cell["vector"])
        ):
            counts = (
                (cosines >= threshold)
                & (query_ids[:, None] != target_rows["node"].to_numpy())
            ).sum(axis=1)
            yield pa.record_batch({"node": query_ids, "exact": counts}).filter(
                counts > 0
            )

    n_buckets = max(1, nodes.count() // sample_size)
    buckets = range(1)
    n_linked = 0
    recall_sum = 0.0
    while buckets.start < n_buckets and n_linked < max(min_linked, 1):
        is_sampled = pmod(xxhash64("node"), n_buckets).between(
            buckets.start, buckets.stop - 1
        )
        exact_counts = map_batches(
            _replicate_to_cells(nodes.withColumn("asked", is_sampled)),
            count_links,
            "node long, exact long",
        )
        link_counts = exact_counts.withColumn("found", lit(0)).union(
            links.filter(is_sampled).select("node", lit(0), lit(1))
        )
        node_recall = link_counts.groupBy("node").agg(
            try_divide(F.sum("found"), F.sum("exact")).alias("share")
        )
        count, partial_sum = node_recall.agg(
            F.count("share"), zeroifnull(F.sum("share"))
        ).first()
        n_linked = n_linked + count
        recall_sum = recall_sum + partial_sum
        buckets = range(buckets.stop, 4 * buckets.stop)
    return recall_sum / n_linked if n_linked else None


def find_similarity_links(
    nodes: DataFrame, threshold: float, config: NNDescentConfig = NNDescentConfig()
) -> tuple[DataFrame, float | None]:
    """Return (``node``, ``neighbour``) links in both directions, and the estimated recall (None if no links exist)."""
    nodes = nodes.select("node", "block", "vector")
    pairs = None
    trees = range(config.trees)
    iteration = 0
    quantised, max_angle_error = _quantise_nodes(nodes)
    relaxed_threshold = _widen_cosine_angle(threshold, max_angle_error)
    graph_scratch = ScratchPasses(nodes.sparkSession)
    unqueried = quantised.select("node", "block", "code")
    query_scratch = ScratchPasses(nodes.sparkSession)
    while True:
        seed_pairs = _propose_leaf_pairs(
            quantised,
            trees,
            relaxed_threshold,
            offers=math.ceil(2 * config.neighbours / len(trees)),
        )
        with graph_scratch.next_pass():
            pairs, _ = _merged(pairs, seed_pairs, relaxed_threshold)
        converged = False
        while not converged:
            iteration += 1
            with graph_scratch.next_pass():
                graph = materialize(
                    select_top_pairs(pairs, relaxed_threshold, config.neighbours)
                )
                high_degree_hubs = _find_high_degree_hubs(
                    graph, relaxed_threshold, config.pivots
                )
            with query_scratch.next_pass():
                marked, n_queries = _mark_query_nodes(
                    unqueried, graph, high_degree_hubs
                )
                unqueried = marked.filter(~col("asked")).drop("asked")
            proposals = _propose_neighbour_pairs(
                build_neighbourhoods(
                    quantised, graph, relaxed_threshold, iteration, high_degree_hubs
                ),
                relaxed_threshold,
            )
            if n_queries:
                proposals = proposals.unionByName(
                    _brute_force_pairs(marked, relaxed_threshold)
                )
            with graph_scratch.next_pass():
                pairs, counts = _merged(graph, proposals, relaxed_threshold)
            # Keep iterating while a dense cluster is still growing, even if it is a tiny fraction of all links.
            converged = counts["new_links"] <= (
                0 if n_queries else config.settled_share * counts["links"]
            )
        candidates = materialize(
            _restore_node_ids(
                pairs.filter(col("cosine") >= relaxed_threshold).drop("fresh"),
                quantised,
            )
        )
        links = _symmetrise_pairs(
            _verify_candidates(candidates, nodes, threshold, max_angle_error)
        )
        recall = audit_recall(
            nodes, links, threshold, config.audit_sample, config.audit_linked
        )
        if recall is None or recall >= config.min_recall:
            return links, recall
        if trees.stop >= config.max_trees:
            raise RuntimeError(
                f"Recall is {recall:.3f} with {trees.stop} trees; allow more trees or neighbours."
            )
        trees = range(trees.stop, 2 * trees.stop)
