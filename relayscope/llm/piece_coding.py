"""Encode and decode a corpus with SentencePiece, producing the same ids as the ``sentencepiece`` library.

The library only supplies the vocabulary and normalisation; ``piece_lattice`` does the segmentation. Each row is
processed independently and in full, without a shuffle, so duplicates and null ``doc_id`` values are preserved and empty
input produces empty output. Null text and null ids are treated as empty. Other columns are ignored.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from relayscope.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    split_texts,
    list_offsets,
    map_batches,
    slice_by_text_bytes,
    slice_by_weight,
)
from relayscope.llm.piece_lattice import segment
from relayscope.llm.piece_model import load_piece_model
from relayscope.llm.tokenizing import WordCache

_LATTICE_BYTES = 1 << 17
_IDS_PER_SLICE = 1 << 20
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


@lru_cache(maxsize=1)
def _get_word_cache(model_path: str) -> WordCache:
    model = load_piece_model(model_path)

    def encode_words(words: pa.Array) -> pa.ListArray:
        slices = slice_by_weight(pc.binary_length(words).to_numpy(), _LATTICE_BYTES)
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.concat_arrays(
            [segment(model, word_bytes[rows].tolist()) for rows in slices]
        )

    return WordCache(encode_words)


@lru_cache(maxsize=1)
def _load_surface_forms(model_path: str) -> pa.ListArray:
    surfaces = load_piece_model(model_path).surfaces
    return to_list_array(
        np.frombuffer(b"".join(surfaces), np.uint8),
        lengths_to_offsets([len(surface) for surface in surfaces]),
    )


def _word_boundary_mask(content: np.ndarray) -> np.ndarray:
    is_space = content == ord(" ")
    return is_space[1:] & ~is_space[:-1]


def encode_texts(texts: pa.Array, model_path: str) -> pa.ListArray:
    model = load_piece_model(model_path)
    normalised = pa.array(
        [model.normalize(text or "") for text in texts.to_pylist()], pa.string()
    )
    return _get_word_cache(model_path).encode(
        split_texts(normalised, _word_boundary_mask)
    )


def _decode_utf8(text_bytes: bytes) -> str:
    try:
        return text_bytes.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub(
            "\ufffd", text_bytes.decode(errors="surrogateescape")
        )


def decode_ids(encoded: pa.ListArray, model_path: str) -> pa.Array:
    """Decode token ids to text.

    Control ids are dropped, out-of-vocabulary ids map to the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    model = load_piece_model(model_path)
    ids = encoded.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    surfaces = _load_surface_forms(model_path).take(ids)
    text_bytes = surfaces.flatten().to_numpy().tobytes()
    piece_offsets = list_offsets(surfaces)
    row_offsets = piece_offsets[
        lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
    ]
    first_nonempty = np.searchsorted(piece_offsets, row_offsets[:-1], side="right") - 1
    starts = (
        row_offsets[:-1]
        + np.append(model.opens_with_added_space[ids], False)[first_nonempty]
    )
    return pa.array(
        [
            _decode_utf8(text_bytes[start:end])
            for start, end in zip(starts, row_offsets[1:])
        ],
        pa.string(),
    )


def encode_pieces(
    documents: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Encode each document's ``text``, returning ``doc_id`` and ``ids``.

    With ``verify``, the ids are decoded in the same pass and ``round_trip`` reports whether the result equals the text.
    It is false when the model's normalisation is lossy, as it is for the whitespace marker U+2581.
    """

    def encode(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": encode_texts(batch["text"], model_path),
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    decode_ids(columns["ids"], model_path), batch["text"].fill_null("")
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", round_trip boolean" if verify else "")
    return map_batches(
        documents.select(col("doc_id").cast("long"), "text"), encode, schema
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each document's ``ids``, returning ``doc_id`` and ``text``."""

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_weight(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), _IDS_PER_SLICE
            ):
                chunk = batch[rows]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": decode_ids(chunk["ids"], model_path),
                    }
                )

    return map_batches(
        encoded.select(col("doc_id").cast("long"), "ids"),
        decode,
        "doc_id long, text string",
    )
