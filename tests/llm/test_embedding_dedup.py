from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from relayscope.llm import neighbour_graph
from relayscope.llm.embedding_dedup import find_similar_vectors
from relayscope.llm.neighbour_graph import (
    NNDescentConfig,
    audit_recall,
    select_top_pairs,
    build_neighbourhoods,
    find_similarity_links,
)
from relayscope.llm.vectors import PROPOSAL_SCHEMA, decode, encode, normalise_vectors
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import collect_sorted_rows, new_session_with_settings

SCHEMA = "vec_id long, embedding array<double>, label int"
NODE_SCHEMA = "node long, block long, vector array<double>"


def sample_cluster(rng, centre, count, noise):
    return centre + noise * rng.standard_normal((count, len(centre)))


def test_links_match_brute_force_when_neighbour_lists_must_grow(spark):
    rng = np.random.default_rng(0)
    background = rng.standard_normal((1200, 24))
    arc = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(12) * 0.15],
        ((0, 0), (0, 22)),
    )
    cluster = sample_cluster(rng, background[0], 300, 0.06)
    near_duplicates = background[:100] + 0.1 * rng.standard_normal((100, 24))
    vectors = np.concatenate(
        [background, cluster, near_duplicates, arc, background[:5], background[:5]]
    )
    labels = np.where(np.arange(len(vectors)) % 7 == 3, 1, 0)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    session = new_session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
    )
    vectors_df = session.createDataFrame(
        zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    expected = [
        (node, adjacency[node].sum(), root, node == root, 1.0)
        for node, root in roots.items()
    ]
    assert collect_sorted_rows(find_similar_vectors(vectors_df)) == expected


def test_finds_all_links_in_large_sparse_cluster(spark):
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(64)
    centre /= np.linalg.norm(centre)
    vectors = np.concatenate([[centre], sample_cluster(rng, centre, 3000, 0.025)])

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = spark.createDataFrame(
        [(node, vector, 0) for node, vector in enumerate(vectors.tolist())], SCHEMA
    )
    expected = [
        (node, adjacency[node].sum(), root, node == root, 1.0)
        for node, root in roots.items()
    ]
    assert collect_sorted_rows(find_similar_vectors(vectors_df)) == expected


def test_pairs_all_new_hub_neighbours_across_arrow_batches(spark):
    session = new_session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    nodes_df = session.range(31).selectExpr("id AS node", "X'7F' AS code")
    graph_df = nodes_df.filter("node > 0").selectExpr(
        "0L AS node", "node AS neighbour", "0.9F AS cosine", "true fresh"
    )
    pairs_df = neighbour_graph._propose_neighbour_pairs(
        build_neighbourhoods(nodes_df, graph_df, 0.98, seed=0), 0.98
    )
    assert collect_sorted_rows(pairs_df, "node", "neighbour") == list(
        combinations(range(1, 31), 2)
    )


def test_quantisation_error_matches_reported_angle():
    rng = np.random.default_rng(0)
    vectors = pa.array(
        [
            *(rng.standard_normal(length) for length in (3, 64, 1, 768)),
            [1e300, -1.0],
            [0.0, -1e-300],
        ]
    )
    codes, angular_errors = encode(vectors[1:])
    assert (
        list(map(len, codes.to_pylist())) == [64, 1, 768, 2, 2]
        and angular_errors.max() < 0.02
    )
    assert np.allclose(
        (decode(codes[1:]) * normalise_vectors(vectors[2:])).sum(axis=1),
        np.cos(angular_errors[1:]),
        rtol=0,
        atol=1e-14,
    )


def test_pairs_near_threshold_are_verified_at_full_precision(spark):
    rng, rows = np.random.default_rng(0), []
    for block in range(100):
        base, orthogonal = np.linalg.qr(rng.standard_normal((16, 2)))[0].T
        cosine = 0.98 + (1e-12 if block % 2 else -1e-12)
        rotated = cosine * base + (1 - cosine**2) ** 0.5 * orthogonal
        rows += [
            (2 * block, block, base.tolist()),
            (2 * block + 1, block, rotated.tolist()),
        ]
    links_df, _ = find_similarity_links(spark.createDataFrame(rows, NODE_SCHEMA), 0.98)
    assert collect_sorted_rows(links_df) == [
        (node, node ^ 1) for node, block, _ in rows if block % 2
    ]


@pytest.mark.parametrize("cosine", [0.9, 0.99])
def test_skewed_hub_neighbourhood_is_split_into_bounded_partitions(spark, cosine):
    settings = {
        "spark.sql.shuffle.partitions": "60",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    nodes_df = (
        new_session_with_settings(spark, settings)
        .range(20_001)
        .selectExpr("id AS node", "X'7F' AS code")
    )
    graph_df = nodes_df.filter("node > 0").selectExpr(
        "0L AS node", "node AS neighbour", f"{cosine}F AS cosine", "true fresh"
    )
    neighbourhoods_df = build_neighbourhoods(nodes_df, graph_df, 0.98, seed=0)
    sizes = [
        size
        for *_, size in collect_sorted_rows(
            neighbourhoods_df.groupBy("hub", spark_partition_id()).count()
        )
    ]
    assert sum(sizes) == 2 * graph_df.count() and max(sizes) < 1_200


@pytest.mark.parametrize("links, others", [(0, 4), (3, 1), (4, 4), (7, 1), (8, 4)])
def test_neighbour_list_capacity_doubles_when_full_of_links(spark, links, others):
    linked_pairs = [(0, 100 + i, 0.99, True) for i in range(links)]
    candidate_pairs = [(0, 10 + i, 0.9 - i / 100, True) for i in range(6)]
    closer_pairs = [
        (node, 200 + i, 0.95, True) for _, node, *_ in candidate_pairs for i in range(4)
    ]
    pairs_df = spark.createDataFrame(
        linked_pairs + candidate_pairs + closer_pairs,
        f"{PROPOSAL_SCHEMA}, fresh boolean",
    )
    actual = collect_sorted_rows(
        select_top_pairs(pairs_df, 0.98, neighbours=4).filter("node = 0"), "neighbour"
    )
    assert actual == [
        (neighbour,) for _, neighbour, *_ in candidate_pairs[:others] + linked_pairs
    ]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    isolated_rows = [
        *((vector, 1) for vector in invalid_vectors),
        ([1.0, 1.0], None),
        ([1.0, 1.0], None),
        ([1.0, 1.0, 0.0], 1),
    ]
    similar_rows = [
        (90, [1.0, 1.0], 1),
        (90, [1.0, 1.0], 1),
        (90, None, 1),
        (91, [1e300, 1e300], 1),
        (92, [1e-300] * 2, 1),
    ]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(isolated_rows)),
        *similar_rows,
        (None, [1.0, 1.0], 1),
    ]
    result_df = find_similar_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    expected = [
        *((vec_id, 0, vec_id) for vec_id in range(len(isolated_rows))),
        (90, 2, 90),
        (91, 2, 90),
        (92, 2, 90),
    ]
    assert collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == [
        (None, 0, None),
        *expected,
    ]


def test_empty_input_returns_empty_output(spark):
    assert find_similar_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_recall_audit_detects_missing_links(spark):
    vectors = [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0], [0.0, 2.0], [1.0, 1.0]]
    nodes_df = spark.createDataFrame(
        [(node, 0, vector) for node, vector in enumerate(vectors)], NODE_SCHEMA
    )
    links_df = spark.createDataFrame([(0, 1), (1, 0)], "node long, neighbour long")
    assert audit_recall(nodes_df, links_df, 0.98, sample_size=100) == 0.5


def test_recall_audit_samples_until_linked_nodes_are_found(spark):
    vectors = np.random.default_rng(0).standard_normal((400, 24))
    vectors[[1, 3]] = 2 * vectors[[0, 2]]
    nodes_df = spark.createDataFrame(
        [(node, 0, vector) for node, vector in enumerate(vectors.tolist())], NODE_SCHEMA
    )
    links_df = spark.createDataFrame([(0, 1), (1, 0)], "node long, neighbour long")
    assert audit_recall(nodes_df, links_df, 0.98, sample_size=10) == 0.5


def test_recall_is_null_when_no_links_exist(spark):
    result_df = find_similar_vectors(
        spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 1)], SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0, 0, True, None),
        (1, 0, 1, True, None),
    ]
    assert dict(result_df.dtypes)["audited_recall"] == "double"


def test_failed_recall_audit_retries_with_more_trees_then_raises(spark):
    nodes_df = spark.createDataFrame(
        [(0, 0, [1.0, 0.0]), (1, 0, [2.0, 0.0])], NODE_SCHEMA
    )
    with pytest.raises(RuntimeError, match="with 2 trees"):
        find_similarity_links(
            nodes_df, 0.98, NNDescentConfig(trees=1, max_trees=2, min_recall=1.1)
        )
