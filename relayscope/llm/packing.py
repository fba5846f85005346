"""Pack tokenised documents into fixed-length training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). A histogram counts the open context
windows at each fill level, and each document is placed to minimise the sum of the squared counts. This keeps gaps of
all sizes available, so most documents fill one exactly.

Each partition is packed as one online stream, so there is no shuffle and at most one sequence per partition is padded.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, shiftleft, spark_partition_id, substring

from relayscope.llm.batches import Batches, map_batches, slice_by_text_bytes
from relayscope.llm.tokenizing import encode_documents

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "number long, n_tokens long, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)
_SEQUENCE_ARROW_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_ID_BYTES = 4
_IDS_PER_BATCH = 1 << 20
_MAX_WAITING_IDS = 1 << 23


class Piece(NamedTuple):
    """A contiguous span of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


ContextWindow = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that tracks the partially filled windows of one stream."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[ContextWindow]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` more tokens, or 0 to open a new window. Ties go to the fullest."""
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        cost_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> ContextWindow | None:
        """Add a piece of at most ``capacity`` tokens, and return its window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = [*self._take(level), piece] if level else [piece]
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self.counts[level] += 1
        self._windows[level].append(window)
        return None

    def drain(self) -> Iterator[ContextWindow]:
        """Flush all open windows, splitting the emptiest to fill the fullest so that only the last can have a gap."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts).tolist()
        windows = deque(self._take(level) for level in levels)
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap and windows:
                filler, remainder = windows[0].pop().cut(gap)
                window.append(filler)
                gap -= len(filler.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window

    def _take(self, level: int) -> ContextWindow:
        self.counts[level] -= 1
        return self._windows[level].pop()


def pack_stream(documents: Iterable[Piece], capacity: int) -> Iterator[ContextWindow]:
    """Pack a document stream into windows. Long documents are split into full windows plus a remainder to pack."""
    packer = SumOfSquaresPacker(capacity)
    for remainder in documents:
        while len(remainder.ids):
            piece, remainder = remainder.cut(capacity)
            # Copy the ids: a view would keep the whole batch's ids in memory while the window stays open.
            if full_window := packer.place(piece._replace(ids=piece.ids.copy())):
                yield full_window
        if packer.counts.sum() * capacity > _MAX_WAITING_IDS:
            yield from packer.drain()
    yield from packer.drain()


def _build_sequence_row(
    number: int, window: ContextWindow, capacity: int, pad_id: int
) -> dict:
    ids = np.full(capacity, pad_id, "<u4")
    pieces = []
    n_tokens = 0
    for piece in window:
        length = len(piece.ids)
        ids[n_tokens : n_tokens + length] = piece.ids
        pieces.append((piece.doc_id, piece.start, length, piece.doc_tokens, n_tokens))
        n_tokens += length
    padded_length = n_tokens if n_tokens.bit_count() == 1 else capacity
    return {
        "number": number,
        "n_tokens": n_tokens,
        "ids": ids[:padded_length].tobytes(),
        "pieces": pieces,
    }


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise and pack documents into one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit integers, padded to ``capacity`` unless the token count is a power of
    two. Every document ends in ``end_id``, and each of its tokens belongs to exactly one piece. Sequence ids are unique
    but not consecutive.

    Every input row is a document, including duplicates and rows with a null ``doc_id``. Null or empty text encodes to
    just ``end_id``. Other columns are ignored, and empty input produces empty output. Partitions are sorted so that
    task retries are deterministic.
    """

    def tokenise(batches: Batches) -> Iterator[Piece]:
        for batch in slice_by_text_bytes(batches):
            ids, offsets = encode_documents(batch["text"], tokenizer_path, end_id)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield Piece(doc_id, len(token_ids), 0, token_ids)

    def pack(batches: Batches) -> Batches:
        windows = enumerate(pack_stream(tokenise(batches), capacity))
        rows = (
            _build_sequence_row(number, window, capacity, pad_id)
            for number, window in windows
        )
        while chunk := list(islice(rows, 1 + _IDS_PER_BATCH // capacity)):
            yield pa.RecordBatch.from_pylist(chunk, _SEQUENCE_ARROW_SCHEMA)

    sorted_docs = documents.select(
        col("doc_id").cast("long"), "text"
    ).sortWithinPartitions("doc_id", "text")
    sequence_id = shiftleft(spark_partition_id().cast("long"), 32) + col("number")
    sequences = map_batches(sorted_docs, pack, _SEQUENCE_SCHEMA)
    return sequences.select(
        sequence_id.alias("sequence_id"), "n_tokens", "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the ``ids`` at that piece's ``offset``."""
    piece_ids = substring(
        "ids", col("offset") * _ID_BYTES + 1, col("length") * _ID_BYTES
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_ids.alias("ids"),
    )
