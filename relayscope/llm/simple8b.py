"""Simple-8b encoding of token ids, vectorised over blocks.

See Anh and Moffat, "Index Compression Using 64-bit Words" (2010). The top 4 bits of a word are a selector that sets
how many equal-width values its 60-bit payload holds, with the first value in the lowest bits. No word spans two
blocks, so each block can be decoded independently from its offset.

A single large id would force its neighbours into wide slots too. Ids of ``ESCAPE`` or more are therefore written as
the ``ESCAPE`` marker, and ``id - ESCAPE`` is stored in a second stream with the same block structure.
"""

from typing import NamedTuple

import numpy as np

from relayscope.llm.batches import lengths_to_offsets

# Values per word, indexed by selector. The payload is 60 bits, so the first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
PAYLOAD_BITS = 60
WIDTHS = PAYLOAD_BITS // COUNTS

BLOCK_IDS = 1024
ESCAPE = (1 << 15) - 1


class EncodedStream(NamedTuple):
    """Packed words with block offsets. Block ``i`` is ``words[offsets[i]:offsets[i + 1]]``."""

    words: np.ndarray
    offsets: np.ndarray

    def blocks(self, start: int, stop: int) -> np.ndarray:
        return self.words[self.offsets[start] : self.offsets[stop]]


def _densest_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    remaining = (
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(values))
    ).astype(np.int32)
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    window_max = values
    for selector in range(len(COUNTS) - 2, -1, -1):
        # Each count is at most twice the previous one, so two shorter windows always cover the longer one.
        step = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = (window_max < 1 << int(WIDTHS[selector])) & (
            remaining[: len(window_max)] >= int(COUNTS[selector])
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _word_starts(selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the start index of each word, advancing through all blocks at once by one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    cursors, ends = bounds[:-1], bounds[1:]
    while (active := cursors < ends).any():
        cursors, ends = cursors[active], ends[active]
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
    return np.flatnonzero(is_word_start)


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)


def pack(values: np.ndarray, bounds: np.ndarray) -> EncodedStream:
    """Bit-pack unsigned 32-bit values, split into blocks at ``bounds``."""
    selectors = _densest_selectors(values, bounds)
    starts = _word_starts(selectors, bounds)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << np.uint64(PAYLOAD_BITS)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices, (slots, shifts) = np.flatnonzero(selectors == selector), _slot_layout(
            selector
        )
        words[indices] |= np.bitwise_or.reduce(
            values[starts[indices] + slots].astype(np.uint64) << shifts
        )
    return EncodedStream(words, np.searchsorted(starts, bounds))


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack the values in ``words`` with one shift and mask per selector."""
    selectors = (words >> np.uint64(PAYLOAD_BITS)).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices, (slots, shifts) = np.flatnonzero(selectors == selector), _slot_layout(
            selector
        )
        values[starts[indices] + slots] = (words[indices] >> shifts) & np.uint64(
            (1 << int(WIDTHS[selector])) - 1
        )
    return values


def encode(ids: np.ndarray) -> tuple[EncodedStream, EncodedStream]:
    """Encode token ids into a main stream and an escape stream."""
    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escaped = np.flatnonzero(ids >= ESCAPE)
    return pack(np.minimum(ids, ESCAPE), bounds), pack(
        ids[escaped] - ESCAPE, np.searchsorted(escaped, bounds)
    )


def decode(
    main: EncodedStream, escapes: EncodedStream, start: int, stop: int
) -> np.ndarray:
    """Decode ``ids[start:stop]``, unpacking only the blocks that overlap that range."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    ids = unpack(main.blocks(start_block, stop_block))
    ids[np.flatnonzero(ids == ESCAPE)] += unpack(
        escapes.blocks(start_block, stop_block)
    )
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]
