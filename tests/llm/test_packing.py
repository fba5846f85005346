import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from relayscope.llm import packing
from relayscope.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    pack_stream,
    explode_pieces,
)
from relayscope.llm.queries import WORD_TOKENIZER
from relayscope.llm.tokenizing import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_sorted_rows


def make_document_piece(doc_id, length):
    return Piece(doc_id, length, 0, np.arange(length))


def test_every_placement_minimises_the_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(16)

    def sum_of_squares_after_placement(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for doc_id in range(2000):
        size = rng.choice([3, 5, 7, 9, 10, 11, 16])
        min_cost = min(
            sum_of_squares_after_placement(level, size)
            for level in range(17 - size)
            if level == 0 or packer.counts[level]
        )
        packer.place(make_document_piece(doc_id, size))
        assert (packer.counts**2).sum() == min_cost


def test_documents_with_complementary_lengths_are_not_split():
    windows = pack_stream(
        (make_document_piece(doc_id, size) for doc_id, size in enumerate([7, 6, 3, 4])),
        10,
    )
    assert [[piece.doc_id for piece in window] for window in windows] == [
        [0, 2],
        [1, 3],
    ]


def test_only_last_window_is_partial_and_few_documents_are_split():
    sizes = np.random.default_rng(0).integers(1, 100, 5000)
    windows = list(
        pack_stream(
            (make_document_piece(doc_id, size) for doc_id, size in enumerate(sizes)),
            128,
        )
    )
    token_counts = [sum(len(piece.ids) for piece in window) for window in windows]
    assert set(token_counts[:-1]) == {128} and sum(token_counts) == sizes.sum()
    assert sum(map(len, windows)) < 1.02 * len(sizes)


def test_buffering_of_unfillable_windows_is_bounded(monkeypatch):
    monkeypatch.setattr(packing, "_MAX_WAITING_IDS", 100)
    stream = iter([make_document_piece(doc_id, 6) for doc_id in range(1000)])
    next(pack_stream(stream, 10))
    assert len(list(stream)) > 980


def test_pieces_reconstruct_documents_and_sequences(spark):
    path = vocabulary_path(WORD_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed, 7 * seed) for seed in range(60)),
    ]
    sequences_df = pack_documents(
        make_documents_df(spark, enumerate(texts)), path, end_id=1
    )
    tokens_by_doc = defaultdict(list)
    positions_by_sequence = defaultdict(list)
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for (
        doc_id,
        start,
        length,
        doc_tokens,
        sequence_id,
        offset,
        ids,
    ) in collect_sorted_rows(explode_pieces(sequences_df)):
        assert (start, doc_tokens) == (
            len(tokens_by_doc[doc_id]),
            len(expected[doc_id]) + 1,
        )
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
        positions_by_sequence[sequence_id] += range(offset, offset + length)
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(expected)
    }
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 2048
        for positions in positions_by_sequence.values()
    )
    assert (
        sum(len(positions) < 2048 for positions in positions_by_sequence.values()) <= 2
    )


def test_edge_case_rows_and_padding(spark):
    def pack_rows(rows):
        sequences_df = pack_documents(
            make_documents_df(spark, rows, 1),
            vocabulary_path(WORD_TOKENIZER),
            end_id=1,
            capacity=6,
        )
        return [
            np.frombuffer(ids, "<u4").tolist()
            for (ids,) in collect_sorted_rows(sequences_df, "ids")
        ]

    assert pack_rows([(None, None), (1, ""), (1, "")]) == [[1, 1, 1, 0, 0, 0]]
    assert pack_rows([(1, "")] * 4) == [[1, 1, 1, 1]]
    assert pack_rows([]) == []
