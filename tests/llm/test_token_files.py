from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from relayscope.llm import simple8b
from relayscope.llm.queries import WORD_TOKENIZER
from relayscope.llm.token_files import read_frames, read_token_files, write_token_files
from relayscope.llm.tokenizing import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_sorted_rows, new_session_with_settings


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_packs_max_values_into_one_word(selector):
    count = int(simple8b.COUNTS[selector])
    width = min(32, int(simple8b.WIDTHS[selector]))
    values = np.full(count, (1 << width) - 1, np.uint32)
    words = simple8b.pack(values, np.array([0, count])).words
    assert words.tolist() == [selector << 60 | (1 << count * width) - 1]
    assert simple8b.unpack(words).tolist() == values.tolist()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8), st.data()
)
def test_any_slice_of_ids_round_trips(runs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 1 << bits, count) for bits, count in runs)]
    ).astype(np.uint32)
    streams = simple8b.encode(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert simple8b.decode(*streams, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.decode(*streams, start, stop).tolist() == ids[start:stop].tolist()


def test_large_id_is_escaped_without_increasing_bit_width():
    ids = np.array([5, 2**32 - 1, simple8b.ESCAPE, 7], np.uint32)
    main_stream, escape_stream = simple8b.encode(ids)
    assert len(main_stream.words) == 1
    assert simple8b.decode(main_stream, escape_stream, 0, 4).tolist() == ids.tolist()


def test_token_files_contain_all_documents_ordered_by_id(spark, tmp_path):
    path = vocabulary_path(WORD_TOKENIZER)
    output_dir = tmp_path / "token files"
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_prose(0, 400_000)),
    ]
    rows += [(2**40 + seed, generate_prose(seed, seed)) for seed in range(40)]
    session = new_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    write_token_files(
        make_documents_df(session, rows[::-1]), str(output_dir), path, end_id=2
    )
    assert len(list(output_dir.glob("*.s8b"))) == 3
    # Simulate a partial shard left by an executor that was lost mid-write.
    (output_dir / "shard-00000000-lost.s8b").write_bytes(b"S8BTOK01 cut short")

    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    start_offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (start, doc_id, len(token_ids), token_ids.tobytes())
        for start, (doc_id, _), token_ids in zip(start_offsets, rows, token_arrays)
    ]
    assert (
        collect_sorted_rows(
            read_token_files(session, str(output_dir)),
            "start",
            "doc_id",
            "n_tokens",
            "ids",
        )
        == expected
    )


def test_corruption_is_detected_and_rewrite_replaces_content(spark, output):
    path = vocabulary_path(WORD_TOKENIZER)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, output)
    write_token_files(
        make_documents_df(spark, [(1, "a"), (2, "")]), output, path, end_id=2
    )
    (shard,) = Path(output).glob("*.s8b")
    assert next(read_frames(str(shard))).ids(1, 2).tolist() == [2]
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(ValueError, match="damaged"):
        list(read_frames(str(shard)))
    write_token_files(make_documents_df(spark, []), output, path, end_id=2)
    assert read_token_files(spark, output).isEmpty()
