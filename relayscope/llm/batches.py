"""Helpers for running vectorised Python over Arrow batches in bounded-size slices."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from relayscope.files import write_bytes
from relayscope.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_scratch_folder(spark, lasting=True)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first shipping this package so the executors can import it."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding each slice's last item, is at most ``limit``."""
    slice_ids = (np.cumsum(weights) - weights) // limit
    boundaries = [
        *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return map(slice, boundaries, boundaries[1:])


def slice_by_text_bytes(
    batches: Batches, max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches so each has about ``max_bytes`` in its ``text`` column. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, max_bytes):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets relative to ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens. A null text produces an empty list."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return to_list_array(
        tokens.flatten().filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[list_offsets(tokens)],
    )


def split_texts(
    texts: pa.Array, is_boundary: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split texts without copying. ``is_boundary`` takes the bytes and flags the adjacent pairs to split between."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_boundary(data)
    split_mask[offsets] = True
    split_offsets = np.flatnonzero(split_mask).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
    )
    return to_list_array(parts, np.searchsorted(split_offsets, offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
