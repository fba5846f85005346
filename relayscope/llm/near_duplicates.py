"""Cluster near-duplicate documents with HyperMinHash and locality-sensitive hashing (LSH).

1. Sketch every text in one pass. Documents with identical shingle sets are represented by the one with the smallest id.
2. Split the registers into bands. Documents that match on a whole band share an LSH bucket.
3. Make each bucket's most connected member its leader. Buckets with the same leader form a group, so a text is
   shuffled about once rather than once per band.
4. Partition groups into blocks of bounded size. Within a block, filter pairs by the collision-corrected estimate and
   verify them on their full shingle sets. Already connected pairs are skipped, and each task emits only a spanning
   forest.
5. Replicate the leader to every block of its group, which connects a large cluster of near-duplicates in linear time.
6. In large groups, prune members with too many shingles that no other member has. This eliminates documents that
   only share a passage, also in linear time.
7. Compare members still disconnected from the leader with the other blocks, so nothing is capped and no link is lost.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from relayscope.llm import hyperminhash
from relayscope.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    slice_by_text_bytes,
    slice_by_weight,
)
from relayscope.operators.components import find_connected_components
from relayscope.operators.lanes import salted_lookup_join, with_group_totals
from relayscope.scratch import materialize, materialize_measuring, materialize_result

_SHINGLE_BATCH_BYTES = 1 << 20

# Fixed overhead added to each member's text size. It also bounds the number of short texts in a block.
_MEMBER_BYTES = 4096

# Counting a group's shingles shuffles about as much data as replicating each of its texts to this many blocks.
_PRUNING_MIN_BLOCKS = 8


class SimilarityConfig(NamedTuple):
    """Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no LSH band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def is_reached(self, intersection_size, union_size):
        """Check whether the given set sizes (arrays or columns) meet the threshold.

        Uses integer arithmetic so that a pair exactly at the threshold is linked.
        """
        threshold = Fraction(str(self.threshold)).limit_denominator()
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def sketch_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, the shingle set's ``digest`` and ``registers`` for each row."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches, _SHINGLE_BATCH_BYTES):
            hashes, offsets = hyperminhash.shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in np.split(hashes, offsets[1:-1])
                    ],
                    "registers": [
                        row.tobytes()
                        for row in hyperminhash.compute_sketches(hashes, offsets)
                    ],
                }
            )

    schema = (
        "doc_id long, text_hash long, n_shingles long, digest binary, registers binary"
    )
    return map_batches(_select_keyed_texts(documents), sketch_batches, schema)


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )


def _mark_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the same shingle set. Only originals with shingles keep their registers."""
    rows = with_group_totals(sketches, ["digest"], "doc_id", smallest=F.min("doc_id"))
    has_shingles = col("n_shingles") > 0
    original = when(
        has_shingles & col("doc_id").isNotNull(), col("smallest")
    ).otherwise(col("doc_id"))
    registers = when(
        has_shingles & (col("smallest") == col("doc_id")), col("registers")
    )
    return rows.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        original.alias("original"),
        registers.alias("registers"),
    )


def _find_lsh_candidates(
    sketches: DataFrame, documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the originals that share an LSH bucket, with their registers and text.

    ``buckets`` lists a document's shared buckets and ``company`` is the sum of their sizes.
    """
    originals = sketches.filter(col("registers").isNotNull())
    row_key = ["doc_id", "text_hash"]
    band_bytes = 2 * hyperminhash.band_width(similarity.threshold, similarity.miss_rate)
    band_starts = range(0, 2 * hyperminhash.BUCKETS - band_bytes + 1, band_bytes)
    band_hashes = array(
        *(
            xxhash64(lit(start), substring("registers", start + 1, band_bytes))
            for start in band_starts
        )
    )
    memberships = originals.select("doc_id", explode(band_hashes).alias("bucket"))
    shared_buckets = with_group_totals(
        memberships, ["bucket"], "doc_id", having=col("size") > 1, size=count("*")
    )
    buckets_by_doc = shared_buckets.groupBy("doc_id").agg(
        collect_set("bucket").alias("buckets"), F.sum("size").alias("company")
    )
    candidate_sketches = (
        originals.join(buckets_by_doc, "doc_id")
        .dropDuplicates(row_key)
        .drop("original")
    )
    return (
        _select_keyed_texts(documents)
        .join(candidate_sketches, row_key)
        .dropDuplicates(row_key)
    )


def _group_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by bucket leader, returning one row per (``leader``, ``doc_id``) with the document's ``weight``."""
    weight = octet_length("text").cast("long") + _MEMBER_BYTES
    memberships = candidates.select(
        "doc_id", "company", weight.alias("weight"), explode("buckets").alias("bucket")
    )
    with_leaders = with_group_totals(
        memberships,
        ["bucket"],
        "doc_id",
        leader=F.max(struct("company", "doc_id"))["doc_id"],
    )
    return with_leaders.groupBy("leader", "doc_id").agg(F.max("weight").alias("weight"))


def _merge_cell_components(cell: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Merge components linked between the cell's left and right blocks and return each member's new ``root``."""
    registers = np.frombuffer(b"".join(cell["registers"].to_pylist()), "<u2").reshape(
        len(cell), -1
    )
    sizes, roots, blocks = (
        cell[name].to_numpy().copy() for name in ("n_shingles", "root", "block")
    )
    leader, left, right = (
        cell[name][0].as_py() for name in ("leader", "left", "right")
    )
    texts, shingle_sets = cell["text"].combine_chunks(), []
    for row_slice in slice_by_weight(
        pc.binary_length(texts).to_numpy(), _SHINGLE_BATCH_BYTES
    ):
        hashes, offsets = hyperminhash.shingle_sets(
            texts[row_slice], similarity.shingle_words
        )
        shingle_sets += np.split(hashes, offsets[1:-1])
    min_estimate = hyperminhash.estimate_lower_bound(similarity.threshold)

    is_pending = blocks == right
    for i in np.flatnonzero(blocks == left):
        is_pending[i] = False
        candidates = np.flatnonzero(is_pending & (roots != roots[i]))
        estimates = hyperminhash.estimate_jaccard(
            registers[i], sizes[i], registers[candidates], sizes[candidates]
        )
        if not len(candidates := candidates[estimates >= min_estimate]):
            continue
        is_shared = pc.is_in(
            np.concatenate([shingle_sets[j] for j in candidates]),
            pa.array(shingle_sets[i]),
        )
        intersection_sizes = np.diff(
            lengths_to_offsets(is_shared.to_numpy(zero_copy_only=False))[
                lengths_to_offsets(sizes[candidates])
            ]
        )
        is_linked = similarity.is_reached(
            intersection_sizes, sizes[i] + sizes[candidates] - intersection_sizes
        )
        roots_to_merge = np.append(roots[candidates[is_linked]], roots[i])
        roots[np.isin(roots, roots_to_merge)] = (
            leader if leader in roots_to_merge else roots_to_merge.min()
        )
    return roots


def _compare_cells(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the members of each cell (a pair of ``left`` and ``right`` blocks) and update their ``root``."""
    passthrough_columns = ["leader", "doc_id", "weight", "blocks"]

    def compare_cell(cell: pa.Table) -> pa.Table:
        return cell.select(passthrough_columns).append_column(
            "root", pa.array(_merge_cell_components(cell, similarity))
        )

    cells = assignments.join(
        candidates.drop("buckets", "company", "text_hash"), "doc_id"
    ).groupBy("leader", "left", "right")
    return cells.applyInArrow(
        compare_cell, "leader long, doc_id long, weight long, blocks long, root long"
    )


def _block_count(weight: Column, block_bytes: int) -> Column:
    return greatest(ceil(F.sum(weight) / block_bytes), lit(1))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _assign_within_block_cells(groups: DataFrame, block_bytes: int) -> DataFrame:
    members = with_group_totals(
        groups, ["leader"], "doc_id", blocks=_block_count(col("weight"), block_bytes)
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_assign_block(col("blocks")))
    block = explode(
        when(col("doc_id") == col("leader"), all_blocks).otherwise(assigned_block)
    )
    assignments = members.withColumn("block", block)
    return assignments.withColumns(
        {"left": col("block"), "right": col("block"), "root": col("doc_id")}
    )


def _is_disconnected_from_leader() -> Column:
    return (col("blocks") > 1) & (col("root") != col("leader"))


def _prune_unlinkable_members(
    compared_members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of multi-block groups. In large groups, drop those sharing too few shingles to meet the threshold."""
    member_key = ["leader", "doc_id", "text_hash", "n_shingles"]

    def extract_shingles(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches, _SHINGLE_BATCH_BYTES):
            hashes, offsets = hyperminhash.shingle_sets(
                batch["text"], similarity.shingle_words
            )
            yield batch.select(member_key).append_column(
                "shingles", to_list_array(hashes.view(np.int64), offsets)
            )

    members = (
        compared_members.filter(col("blocks") > 1).distinct().join(candidates, "doc_id")
    )
    schema = f"{members.select(*member_key).schema.toDDL()}, shingles array<long>"
    large_group_members = members.filter(col("blocks") > _PRUNING_MIN_BLOCKS).select(
        *member_key, "text"
    )
    unshared_counts = (
        map_batches(large_group_members, extract_shingles, schema)
        .select(*member_key, explode("shingles").alias("shingle"))
        .groupBy("leader", "shingle")
        .agg(
            count("*").alias("holders"),
            *(F.max(name).alias(name) for name in member_key[1:]),
        )
        .filter(col("holders") == 1)
        .groupBy(*member_key)
        .count()
    )
    unlinkable_members = unshared_counts.filter(
        ~similarity.is_reached(col("n_shingles") - col("count"), col("n_shingles"))
    )
    return (
        members.join(unlinkable_members, member_key, "left_anti")
        .select(*compared_members.columns)
        .distinct()
    )


def _assign_cross_block_cells(
    linkable_members: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign members to cells for cross-block comparison.

    Members disconnected from the leader go in the first blocks, each paired with itself and every later block.
    """
    members = with_group_totals(
        linkable_members,
        ["leader"],
        "doc_id",
        having=col("any_apart"),
        any_apart=bool_or(_is_disconnected_from_leader()),
        apart=_block_count(
            when(_is_disconnected_from_leader(), col("weight")), block_bytes
        ),
        tied=_block_count(
            when(~_is_disconnected_from_leader(), col("weight")), block_bytes
        ),
    )
    n_disconnected_blocks = col("apart")
    n_connected_blocks = col("tied")
    block = when(
        _is_disconnected_from_leader(), _assign_block(n_disconnected_blocks)
    ).otherwise(n_disconnected_blocks + _assign_block(n_connected_blocks))
    partner_blocks = sequence(
        lit(0),
        when(
            _is_disconnected_from_leader(), n_disconnected_blocks + n_connected_blocks
        ).otherwise(n_disconnected_blocks)
        - 1,
    )
    assignments = members.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    return assignments.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )


def _find_links(
    candidates: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    assignments = _assign_within_block_cells(
        materialize(_group_candidates(candidates)), block_bytes
    )
    within_block_links, metrics = materialize_measuring(
        _compare_cells(assignments, candidates, similarity),
        apart=count_if(_is_disconnected_from_leader()),
    )
    if not metrics["apart"]:
        return within_block_links
    linkable_members = materialize(
        _prune_unlinkable_members(within_block_links, candidates, similarity)
    )
    return within_block_links.unionByName(
        _compare_cells(
            _assign_cross_block_cells(linkable_members, block_bytes),
            candidates,
            similarity,
        )
    )


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept. Texts that
    are null or have no words are never linked. Rows with the same id count as one document, with the links of all
    their texts. A row with a null id is never linked, has a null component and is kept. Other columns are ignored,
    and empty input produces empty output. Each task holds two blocks of about ``block_bytes``; this setting does not
    affect the result.
    """
    spark = documents.sparkSession
    documents_with_id = documents.filter(col("doc_id").isNotNull())

    def assign_components() -> DataFrame:
        sketches = materialize_result(
            spark,
            lambda: _mark_exact_duplicates(
                materialize(sketch_documents(documents, similarity.shingle_words))
            ),
        )
        links = _find_links(
            materialize(_find_lsh_candidates(sketches, documents_with_id, similarity)),
            similarity,
            block_bytes,
        )
        roots = find_connected_components(
            links, [], "doc_id", "root"
        ).withColumnRenamed("node", "original")
        rows = salted_lookup_join(
            sketches.select("doc_id", "n_shingles", "original"),
            roots,
            ["original"],
            "doc_id",
            "left",
        )
        return rows.select(
            "doc_id", "n_shingles", coalesce("root", "original").alias("component_id")
        )

    return materialize_result(spark, assign_components).withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all input columns regardless of their names.

    Among rows with the same id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    kept_ids = (
        find_near_duplicates(documents, similarity).filter("kept").select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    deduplicated = (
        rows.withColumn("copy", row_number).filter(col("copy") == 1).select("row.*")
    )
    return deduplicated.union(documents.filter(col("doc_id").isNull()))
