"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Texts are split on line feeds. A line's deduplication key is the line ASCII-lowercased and trimmed of ASCII
whitespace. If a key has at least ``min_length`` code points and occurs in enough documents, its lines are removed
from every document except the one with the largest id. Keys are compared by a 128-bit hash.

All input rows and columns are preserved. ``text`` holds the remaining lines, and ``n_lines`` (the original count) and
``n_dropped`` are added, replacing any columns with those names. A null text stays null and, like an empty one, counts
as one line. Rows with the same ``doc_id`` count as one document, and a null id sorts below all others. Empty input
produces empty output.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    inline,
    lit,
    octet_length,
    percentile_approx,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from relayscope.llm.batches import (
    Batches,
    list_offsets,
    map_batches,
    parent_indices,
    slice_by_text_bytes,
)
from relayscope.llm.expressions import let
from relayscope.llm.line_index import HASH_COLUMNS, LineIndex
from relayscope.operators.lanes import salted_lookup_join
from relayscope.scratch import (
    materialize,
    materialize_measuring,
    materialize_result,
    create_scratch_folder,
)

_NULL_ID_SENTINEL = -(1 << 63)


def _row_key() -> list[Column]:
    """Return the join key that distinguishes rows whose lines may be deduplicated differently."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc_id"), xxhash64("text").alias("text_hash")]


def hashed_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the row key, ``line`` number and key hash of each line whose key meets ``min_length``."""

    def hash_lines(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches):
            lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
            keys = pc.ascii_trim_whitespace(lines.flatten())
            offsets = list_offsets(lines)
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= min_length
            )
            key_bytes = (
                keys.take(eligible_indices)
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            hashes = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<i8"
            )
            row_indices = parent_indices(offsets)[eligible_indices]
            row_keys = {
                name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")
            }
            line_numbers = (eligible_indices - offsets[row_indices]).astype(np.int32)
            yield pa.record_batch(
                {
                    **row_keys,
                    "line": line_numbers,
                    "hash_high": hashes[::2],
                    "hash_low": hashes[1::2],
                }
            )

    schema = "doc_id long, text_hash long, line int, hash_high long, hash_low long"
    return map_batches(documents.select(*_row_key(), "text"), hash_lines, schema)


def _lines_to_drop(lines: DataFrame, index: LineIndex) -> DataFrame:
    duplicates = salted_lookup_join(
        lines, index.repeated(lines), HASH_COLUMNS, "doc_id"
    ).filter(col("doc_id") != col("owner"))
    return duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set("line").alias("dropped")
    )


def _drop_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    rows = documents.select(struct("*").alias("row"), *_row_key()).join(
        lines_to_drop, ["doc_id", "text_hash"], "left"
    )
    text = col("row.text")
    dropped = col("dropped")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return concat_ws(
            "\n", transform(line_numbers, lambda line_number: get(lines, line_number))
        )

    n_line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    row = col("row").withField(
        "text",
        when(dropped.isNull(), text).otherwise(
            let(split(text, "\n"), join_remaining_lines)
        ),
    )
    row = row.withField("n_lines", coalesce(n_line_feeds + 1, lit(1)).cast("long"))
    row = row.withField("n_dropped", coalesce(array_size(dropped), lit(0)).cast("long"))
    return rows.select(inline(array(row)))


def dedupe_batch(
    documents: DataFrame, index: LineIndex, batch_name: str, min_length: int = 20
) -> DataFrame:
    """Add new documents to a persistent index and deduplicate their lines against it. Idempotent."""

    def find_lines_to_drop() -> DataFrame:
        lines = materialize(hashed_lines(documents, min_length))
        index.add(batch_name, lines)
        return _lines_to_drop(lines, index)

    return _drop_lines(
        documents, materialize_result(documents.sparkSession, find_lines_to_drop)
    )


def dedupe_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across a corpus. ``batches`` controls the shuffle size and does not affect the result.

    Batches are added to a new index in descending id order, so a line's owner is indexed first and later batches can
    skip known duplicates. A line may not reach ``min_documents`` until the last batch, so lines are removed at the end.
    """
    spark = documents.sparkSession

    def find_lines_to_drop() -> DataFrame:
        quantiles = percentile_approx(
            "doc_id", [i / batches for i in range(batches)], 100
        )
        lines, metrics = materialize_measuring(
            hashed_lines(documents, min_length), firsts=quantiles
        )
        index = LineIndex(spark, create_scratch_folder(spark), min_documents)
        pending_lines = lines
        for lower_bound in sorted(
            {_NULL_ID_SENTINEL, *(metrics["firsts"] or [])[1:]}, reverse=True
        ):
            index.add(
                f"from {lower_bound}",
                pending_lines.filter(col("doc_id") >= lower_bound),
            )
            pending_lines = lines.filter(col("doc_id") < lower_bound)
        return _lines_to_drop(lines, index)

    return _drop_lines(documents, materialize_result(spark, find_lines_to_drop))
