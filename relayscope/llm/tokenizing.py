"""Batch tokenisation with a word-level cache that avoids re-encoding repeated words."""

import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from relayscope.llm.batches import (
    to_list_array,
    split_texts,
    hash_strings,
    list_offsets,
)

Encoder = Callable[[pa.Array], pa.ListArray]
"""Maps each string to its token ids."""

_WORDS_PER_CALL = 512

_BLANK, _LETTER, _PUNCTUATION = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _BLANK
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION

# Word-level encoding is used only if it produces the same ids as full-text encoding for this text.
_PROBE_TEXT = " It's  1 2,\tTHEN\n\nÉ \u0301x \x0b\x0c\r. " + " ".join(
    f"a{letter}{punct}s"
    for letter in string.ascii_letters
    for punct in string.punctuation
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder`` (default ``$TOKENIZER_DIR``). The path must exist on all executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """LFU cache of token ids by word. Above ``capacity`` words, it evicts entries down to half capacity.

    Words are looked up by binary search over sorted hashes, which uses a fraction of the memory of a dict.
    """

    def __init__(self, encode_words: Encoder, capacity: int = 800_000):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.array([np.iinfo(np.uint64).max])
        self._rows = np.zeros(1, np.int32)
        self._uses = np.zeros(1, np.int32)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of texts that are already split into words."""
        if len(self._words) > self._capacity:
            self._forget()
        dict_encoded = texts.flatten().dictionary_encode()
        rows = self._rows_of(dict_encoded.dictionary)
        ids_per_word = self._ids.take(rows).take(dict_encoded.indices)
        return to_list_array(
            ids_per_word.flatten(), list_offsets(ids_per_word)[list_offsets(texts)]
        )

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        rows = self._rows.take(positions, mode="clip")
        misses = order[
            pc.not_equal(self._words.take(rows), words).to_numpy(zero_copy_only=False)[
                order
            ]
        ]
        if len(misses):
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(misses))]
            )
            rows[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._rows = np.insert(self._rows, positions[misses], rows[misses])
            self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[rows] += 1
        return rows

    def _forget(self) -> None:
        keep = np.zeros(len(self._words), bool)
        keep[np.argsort(self._uses, kind="stable")[-(self._capacity // 2) :]] = True
        self._words, self._ids, self._uses = (
            self._words.filter(keep),
            self._ids.filter(keep),
            self._uses[keep],
        )
        hash_mask = keep[self._rows]
        new_rows = np.cumsum(keep, dtype=np.int32) - 1
        self._hashes, self._rows = (
            self._hashes[hash_mask],
            new_rows[self._rows[hash_mask]],
        )


def _load_tokenizer(tokenizer_path: str) -> Tokenizer:
    """Load a tokenizer with multithreading off by default, since Spark provides the parallelism."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _make_word_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that batches many words per tokenizer call, separated by a dedicated newline token."""
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    separator_id = tokenizer.token_to_id("\n")

    def encode(words: pa.Array) -> pa.ListArray:
        batches = to_list_array(
            words, np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        )
        joined = pc.binary_join(batches, "\n").to_pylist()
        ids = np.fromiter(
            chain.from_iterable(_ids(tokenizer, text + "\n") for text in joined),
            np.int32,
        )
        ends = np.flatnonzero(ids == separator_id) - np.arange(len(words))
        return to_list_array(ids[ids != separator_id], np.append(0, ends))

    return encode


def _split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words, splitting off punctuation after a letter to improve the cache hit rate."""

    def is_word_boundary(text_bytes: np.ndarray) -> np.ndarray:
        classes = _BYTE_CLASSES.take(text_bytes)
        before, after = classes[:-1], classes[1:]
        return (before == _BLANK) & (after != _BLANK) | (before == _LETTER) & (
            after == _PUNCTUATION
        )

    words = split_texts(pc.ascii_lower(texts), is_word_boundary)
    return to_list_array(
        pc.ascii_rtrim_whitespace(words.flatten()), list_offsets(words)
    )


@lru_cache(maxsize=1)
def text_encoder(tokenizer_path: str) -> Encoder:
    """Return an encoder that matches the ``tokenizers`` library's output, without adding special tokens.

    Tokenizers that ignore case and whitespace are run word by word through a cache. All other tokenizers, and any
    text containing a literal special token, fall back to full-text encoding.
    """
    tokenizer = _load_tokenizer(tokenizer_path)
    cache = WordCache(_make_word_encoder(_load_tokenizer(tokenizer_path)))
    special_regex = (
        "|".join(
            rf"\Q{token.content}\E"
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        or "$."
    )

    def encode_full_text(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [_ids(tokenizer, text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        encoded = cache.encode(_split_lowercase_words(texts))
        has_special = pc.match_substring_regex(texts, special_regex)
        if not has_special.true_count:
            return encoded
        return pc.if_else(
            has_special, encode_full_text(pc.if_else(has_special, texts, "")), encoded
        )

    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if encode_by_word(probe).equals(encode_full_text(probe))
        else encode_full_text
    )


def encode_documents(
    texts: pa.Array, tokenizer_path: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids and document offsets, ending each text with ``end_id``. Nulls count as empty."""
    encoded = text_encoder(tokenizer_path)(texts.fill_null(""))
    bounds = list_offsets(encoded)
    ids = np.insert(encoded.flatten().to_numpy().view("<u4"), bounds[1:], end_id)
    return ids, bounds + np.arange(len(bounds))
