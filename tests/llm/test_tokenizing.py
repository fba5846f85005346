import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from relayscope.llm.tokenizing import WordCache, text_encoder, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encode = text_encoder(vocabulary_path(name))

    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    assert_matches_reference([*EDGE_CASE_TEXTS[1:], generate_prose(1, 5000)])
    texts_strategy = st.lists(
        st.text() | st.text("aS't .!<|\n1é\u0301\x1f"), max_size=4
    )
    settings(deadline=None, database=None, derandomize=True)(
        given(texts_strategy)(assert_matches_reference)
    )()


def test_cache_evicts_rare_words_and_retains_frequent_words():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[int(word), 7] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_words, capacity=10)
    for start in [*range(1, 60, 3), 1]:
        numbers = [0, start, start + 1, start + 2, start]
        encoded = cache.encode(pa.array([[str(number) for number in numbers], []]))
        assert encoded.to_pylist() == [
            [token_id for number in numbers for token_id in (number, 7)],
            [],
        ]
    assert (cache_misses.count("0"), cache_misses.count("1")) == (1, 2)
