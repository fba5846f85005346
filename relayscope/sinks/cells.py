"""Records as the sorted cells that a wide-column store bulk-loads, and the way back."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit

from relayscope.operators.skew import broadcast_if_small
from relayscope.scratch import materialize, materialize_measuring
from relayscope.sinks.tables import replace_table
from relayscope.sources.layouts import RECORD_FIELDS

# The column family, and the two fields whose qualifier in the store differs from their column name.
COLUMN_FAMILY = "cf"
QUALIFIERS = {"session_id": "session", "time_ms": "timestamp"}


def write_cells(records: DataFrame, path: str) -> DataFrame:
    """Write every non-null cell to files with disjoint key ranges, each sorted by key and then qualifier.

    Whole records are shuffled and sorted, and only then cut into cells, already in qualifier order. That sorts
    one row instead of 42.
    """
    fields = sorted((QUALIFIERS.get(field, field), field) for field in RECORD_FIELDS)
    pairs = ", ".join(f"'{qualifier}', {field}" for qualifier, field in fields)
    cells = (
        records.repartitionByRange("row_key")
        .sortWithinPartitions("row_key")
        .select(
            "row_key",
            lit(COLUMN_FAMILY).alias("family"),
            expr(f"stack({len(fields)}, {pairs}) AS (qualifier, cell_value)"),
            "written_at",
        )
        .filter(col("cell_value").isNotNull())
    )
    return replace_table(cells, path)


def records_from_cells(cells: DataFrame) -> DataFrame:
    """Gather a dump of a wide-column store into records, to start the record table from it.

    Of several versions of a cell the newest counts, and of those written at the same instant the greatest value.
    Cells of other families and unknown qualifiers are ignored.

    Cells are gathered into parts of records where they are read, and only records with several parts are shuffled.
    Those are few, as a store dumps a row's cells together, but any order of the cells gives the same records.
    """
    parts = materialize(_build_partial_records(cells))
    repeated = (
        parts.groupBy(col("row_key").alias("split_key"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    split_keys, measured = materialize_measuring(repeated, keys=F.count("*"))
    split_keys = broadcast_if_small(split_keys, measured["keys"])
    is_split = expr("row_key <=> split_key")
    newest = (
        expr(f"max(struct(cell_times[{place}], {field})).{field} AS {field}")
        for place, field in enumerate(RECORD_FIELDS)
    )
    split = parts.join(split_keys, is_split, "left_semi")
    merged = split.groupBy("row_key").agg(
        F.max("written_at").alias("written_at"), *newest
    )
    return merged.unionByName(
        parts.join(split_keys, is_split, "left_anti").select(*merged.columns)
    )


def _build_partial_records(cells: DataFrame) -> DataFrame:
    """One row per key and Arrow batch with its newest cells there, and in ``cell_times`` when each was written.

    An aggregate over strings would first sort all the cells of a task, and spill them. This holds only one batch.
    """
    qualifiers = [QUALIFIERS.get(field, field) for field in RECORD_FIELDS]
    width = len(qualifiers)
    names = ["row_key", "cell_times", *RECORD_FIELDS]
    newest_first = [
        ("slot", "ascending"),
        ("written_at", "descending"),
        ("cell_value", "descending"),
    ]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pc.dictionary_encode(batch["row_key"], null_encoding="encode")
            count, places = len(keys.dictionary), pc.index_in(
                batch["qualifier"], pa.array(qualifiers)
            )
            slots = keys.indices.to_numpy().astype(np.int64) * width + places.to_numpy()
            order = pc.sort_indices(
                pa.table(batch).append_column("slot", pa.array(slots)), newest_first
            ).to_numpy()
            newest = order[np.diff(slots[order], prepend=-1) > 0]
            by_key = np.full(count * width, -1)
            by_key[slots[newest]] = newest
            by_field = by_key.reshape(count, width).T.ravel()
            times = batch["written_at"].take(pa.array(by_key, mask=by_key < 0))
            values = batch["cell_value"].take(pa.array(by_field, mask=by_field < 0))
            cell_times = pa.ListArray.from_arrays(
                np.arange(count + 1, dtype=np.int32) * width, times
            )
            fields = (values.slice(place * count, count) for place in range(width))
            yield pa.record_batch([keys.dictionary, cell_times, *fields], names)

    known = cells.filter(
        (col("family") == COLUMN_FAMILY) & col("qualifier").isin(qualifiers)
    )
    known = known.select("row_key", "qualifier", "cell_value", "written_at")
    key_type, _, value_type, time_type = (kind for _, kind in known.dtypes)
    kinds = [key_type, f"array<{time_type}>", *[value_type] * width]
    parts = known.mapInArrow(
        gather, ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds))
    )
    return parts.withColumn("written_at", array_max("cell_times"))
