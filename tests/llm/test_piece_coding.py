from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from relayscope.llm.piece_coding import (
    decode_ids,
    decode_pieces,
    encode_pieces,
    encode_texts,
)
from relayscope.llm.piece_lattice import suffix_array
from relayscope.llm.queries import PIECE_MODEL
from relayscope.llm.tokenizing import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_sorted_rows

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_suffixes_are_sorted_and_end_at_word_boundaries():
    positions, suffixes = suffix_array(
        np.frombuffer(b"abab", np.uint8), np.array([0, 3, 4]), 8
    )
    assert list(zip(suffixes.tolist(), positions.tolist())) == [
        (b"a", 2),
        (b"aba", 0),
        (b"b", 3),
        (b"ba", 1),
    ]


@deterministic_settings
@given(
    st.lists(
        st.text() | st.text("aeinrst", max_size=60) | st.text(" \n=-▁aя", max_size=60),
        max_size=8,
    )
)
def test_encoding_matches_sentencepiece(path, library, texts):
    assert encode_texts(pa.array(texts, pa.string()), path).to_pylist() == [
        library.encode(text) for text in texts
    ]


@deterministic_settings
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31999), max_size=6), max_size=4
    )
)
def test_decoding_matches_sentencepiece(path, library, encoded):
    decoded = decode_ids(pa.array(encoded, pa.list_(pa.int32())), path)
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in encoded
    ]


def test_corpus_round_trips(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 1000 + "x",
        generate_prose(0, 300_000),
        "the space mark ▁ is lost",
    ]
    rows = [(None, "twice"), (None, "twice"), *enumerate(texts)]
    encoded_df = encode_pieces(make_documents_df(spark, rows), path, verify=True)
    expected_encoded = [
        (doc_id, library.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded_df) == expected_encoded
    expected_decoded = [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    ]
    assert collect_sorted_rows(decode_pieces(encoded_df, path)) == expected_decoded
    assert decode_pieces(
        encode_pieces(make_documents_df(spark, []), path), path
    ).isEmpty()


def test_out_of_vocabulary_ids_decode_as_unknown(path, library):
    decoded = decode_ids(
        pa.array([None, [-1], [10**6], [None]], pa.list_(pa.int32())), path
    )
    assert decoded.to_pylist() == ["", *[library.decode([library.unk_id()])] * 3]


def test_unigram_model_selects_highest_scoring_segmentation(path, library, tmp_path):
    # Synthetic model: the same vocabulary, with an appended protobuf field that sets the model type to unigram.
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(Path(path).read_bytes() + b"\x12\x02\x18\x01")
    words = [word for word in generate_prose(0, 2000).split() if word.isascii()]
    unigram_processor = SentencePieceProcessor(model_file=str(unigram_path))
    expected = [unigram_processor.nbest_encode_as_ids(word, 2)[0] for word in words]
    assert (
        encode_texts(pa.array(words), str(unigram_path)).to_pylist()
        == expected
        != library.encode(words)
    )
