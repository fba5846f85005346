"""Read and write a tokenised corpus as Simple-8b files, in ascending ``doc_id`` order.

A folder contains one shard per ``doc_id`` range and a ``manifest.json`` that lists the shards in order. A shard is a
sequence of frames, each covering a few megabytes of document text. All numbers are 8-byte little-endian integers:

    header    magic, CRC-32 of the body, counts of documents, null doc ids, blocks, main words and escape words
    body      doc ids, document offsets into the frame's token ids,
              block offsets and words of the main stream, block offsets and words of the escape stream

Each task attempt writes to a unique file name. The manifest is written last and lists only the attempts that Spark
accepted, so partial files left by a lost executor are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from relayscope.files import hadoop_path, read_json, write_json
from relayscope.llm import simple8b
from relayscope.llm.batches import Batches, map_batches, slice_by_text_bytes
from relayscope.llm.tokenizing import encode_documents

_MAGIC = b"S8BTOK01"
_HEADER = struct.Struct("<8s6Q")
_MANIFEST = "manifest.json"


class TokenFrame(NamedTuple):
    """Encoded token ids for a batch of documents. Documents with a null ``doc_id`` come first."""

    doc_ids: pa.Array
    bounds: np.ndarray
    main: simple8b.EncodedStream
    escapes: simple8b.EncodedStream

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids of the documents at indices ``[start, stop)`` in this frame."""
        return simple8b.decode(
            self.main, self.escapes, int(self.bounds[start]), int(self.bounds[stop])
        )

    def to_bytes(self) -> bytes:
        main = self.main
        escapes = self.escapes
        doc_ids = self.doc_ids.fill_null(0).to_numpy()
        sections = (
            doc_ids,
            self.bounds,
            main.offsets,
            main.words,
            escapes.offsets,
            escapes.words,
        )
        body = b"".join(section.astype("<u8").tobytes() for section in sections)
        counts = (
            len(doc_ids),
            self.doc_ids.null_count,
            len(main.offsets) - 1,
            len(main.words),
            len(escapes.words),
        )
        return _HEADER.pack(_MAGIC, zlib.crc32(body), *counts) + body


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def read_frames(uri: str) -> Iterator[TokenFrame]:
    """Yield the frames of one shard. No Spark session is required, so training jobs can call this directly."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path) as shard:
        while header := shard.read(_HEADER.size):
            if len(header) < _HEADER.size or not header.startswith(_MAGIC):
                raise ValueError(f"{uri} is damaged or is no token shard.")
            (
                _,
                checksum,
                n_documents,
                n_null_ids,
                n_blocks,
                n_main_words,
                n_escape_words,
            ) = _HEADER.unpack(header)
            sizes = (
                n_documents,
                n_documents + 1,
                n_blocks + 1,
                n_main_words,
                n_blocks + 1,
                n_escape_words,
            )
            body = shard.read(8 * sum(sizes))
            if zlib.crc32(body) != checksum:
                raise ValueError(
                    f"{uri} is damaged: a frame does not match its checksum."
                )
            sections = np.split(np.frombuffer(body, "<u8"), np.cumsum(sizes[:-1]))
            doc_ids, bounds, main_offsets, main_words, escape_offsets, escape_words = (
                sections
            )
            yield TokenFrame(
                pa.array(
                    doc_ids.astype(np.int64), mask=np.arange(n_documents) < n_null_ids
                ),
                bounds.astype(np.int64),
                simple8b.EncodedStream(main_words, main_offsets),
                simple8b.EncodedStream(escape_words, escape_offsets),
            )


def _qualify_uri(spark: SparkSession, folder: str) -> str:
    fs, path = hadoop_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenise each ``text``, append ``end_id`` and write the ids to a ``folder`` accessible to all executors.

    Duplicate rows are kept as separate documents. Rows are sorted by ``doc_id`` (nulls first), then ``text``. Null or
    empty text is encoded as just ``end_id``. Other columns are ignored, and empty input yields a manifest with no
    shards. Writing again overwrites the manifest and leaves the previous shards orphaned.
    """
    spark = documents.sparkSession
    hadoop_fs, output_path = hadoop_path(spark, folder)
    hadoop_fs.mkdirs(output_path)
    base_uri = _qualify_uri(spark, folder)

    def write_shard(batches: Batches) -> Batches:
        slices = slice_by_text_bytes(batches)
        if (first := next(slices, None)) is None:
            return
        filename = f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.s8b"
        arrow_fs, path = _resolve_filesystem(f"{base_uri}/{filename}")
        n_documents = n_ids = 0
        with arrow_fs.open_output_stream(path) as shard:
            for batch in chain([first], slices):
                ids, bounds = encode_documents(batch["text"], tokenizer_path, end_id)
                shard.write(
                    TokenFrame(
                        batch["doc_id"], bounds, *simple8b.encode(ids)
                    ).to_bytes()
                )
                n_documents, n_ids = n_documents + len(batch), n_ids + len(ids)
        yield pa.record_batch(
            {"file": [filename], "documents": [n_documents], "ids": [n_ids]}
        )

    partitioned = documents.select(
        col("doc_id").cast("long"), "text"
    ).repartitionByRange("doc_id")
    ordered = partitioned.sortWithinPartitions("doc_id", "text")
    shards = sorted(
        map_batches(
            ordered, write_shard, "file string, documents long, ids long"
        ).collect()
    )
    starts = accumulate((shard["ids"] for shard in shards), initial=0)
    entries = [
        {**shard.asDict(), "start": start} for shard, start in zip(shards, starts)
    ]
    write_json(spark, f"{folder}/{_MANIFEST}", {"end_id": end_id, "shards": entries})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Each shard is read by one task, a frame at a time.
    """
    manifest = read_json(spark, f"{folder}/{_MANIFEST}")
    if manifest is None:
        raise FileNotFoundError(
            f"{folder} has no {_MANIFEST}, so it was never written to the end."
        )
    base_uri = _qualify_uri(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = shard["start"]
            for frame in read_frames(f"{base_uri}/{shard['file']}"):
                n_documents = len(frame.doc_ids)
                bounds = frame.bounds
                ids = frame.ids(0, n_documents)
                buffers = [
                    None,
                    pa.py_buffer((bounds * ids.itemsize).astype(np.int32)),
                    pa.py_buffer(ids),
                ]
                columns = {
                    "doc_id": frame.doc_ids,
                    "start": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "ids": pa.Array.from_buffers(pa.binary(), n_documents, buffers),
                    }
                )
                start += len(ids)

    entries = pa.Table.from_pylist(
        manifest["shards"], pa.schema({"file": pa.string(), "start": pa.int64()})
    )
    shards = spark.createDataFrame(entries).repartition(max(1, len(entries)))
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
