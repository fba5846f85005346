"""HyperMinHash sketches over word shingles.

See Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2017). The top bits of a shingle's hash select a bucket. A
16-bit register encodes each bucket's minimum hash as its number of leading zeros and the bits after the leading
one, like a small floating-point number.

Short texts leave buckets empty, which would make them all collide in their LSH bands. Sketches are therefore
densified: each empty bucket copies the register of the first non-empty bucket in its own fixed random probe order,
as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017). Densified registers are
flagged and excluded from estimates.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from relayscope.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    list_offsets,
    parent_indices,
    split_words,
)

BUCKET_BITS, ZERO_BITS, MANTISSA_BITS = 8, 5, 10
BUCKETS = 1 << BUCKET_BITS
DENSIFIED_FLAG = 1 << (ZERO_BITS + MANTISSA_BITS)

# Register collision probability for two large disjoint sets of equal size, using the paper's approximation.
_COLLISION_PROBABILITY = 0.1699 / (1 << MANTISSA_BITS)


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


# Row i holds the i-th probe target of every bucket.
_DENSIFICATION_ORDER = np.argsort(
    _splitmix64_finalise(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    ),
    axis=0,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces a
    single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    encoded_words = words.flatten().dictionary_encode()
    word_offsets = list_offsets(words)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.zeros(word_offsets[-1] + width * len(texts), np.uint64)
    positions = np.arange(word_offsets[-1]) + width * parent_indices(word_offsets)
    padded[positions] = hash_strings(encoded_words.dictionary)[
        encoded_words.indices.to_numpy()
    ]
    windows = padded.copy()
    for step in range(1, width):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows[:-step] += padded[step:]

    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    text_starts = word_offsets[:-1] + width * np.arange(len(texts))
    hashes = _splitmix64_finalise(
        windows[
            np.arange(offsets[-1]) + np.repeat(text_starts - offsets[:-1], n_shingles)
        ]
    )
    for text_shingles in np.split(hashes, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    return (
        hashes[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each set returned by ``shingle_sets``."""
    slots = parent_indices(offsets) * BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
    # The 53 bits after the bucket bits convert exactly to a double in [0, 1), whose exponent counts the leading zeros.
    fractions, exponents = np.frexp(
        (hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(11)) / 2.0**53
    )
    leading_zeros = np.minimum(-exponents, (1 << ZERO_BITS) - 1)
    mantissas = (fractions * (2 << MANTISSA_BITS)).astype(np.int64) % (
        1 << MANTISSA_BITS
    )
    registers = np.full((len(offsets) - 1) * BUCKETS, DENSIFIED_FLAG, "<u2")
    registers[slots[min_indices]] = leading_zeros << MANTISSA_BITS | mantissas

    empty_slots = np.flatnonzero(
        (registers == DENSIFIED_FLAG) & np.repeat(np.diff(offsets) > 0, BUCKETS)
    )
    for probe_offsets in _DENSIFICATION_ORDER - np.arange(BUCKETS):
        if not len(empty_slots):
            break
        probed_registers = registers[
            empty_slots + probe_offsets[empty_slots & (BUCKETS - 1)]
        ]
        registers[empty_slots] = probed_registers | DENSIFIED_FLAG
        empty_slots = empty_slots[probed_registers >= DENSIFIED_FLAG]
    return registers.reshape(-1, BUCKETS)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one non-empty set to each of the others from their sketches and sizes.

    Registers are short enough to collide by chance, so the expected number of collisions is subtracted.
    """
    filled = sketch < DENSIFIED_FLAG
    others_filled = other_sketches < DENSIFIED_FLAG
    n_matches = np.count_nonzero((other_sketches == sketch) & filled, axis=1)
    n_both_filled = np.count_nonzero(others_filled & filled, axis=1)
    expected_collisions = (
        n_both_filled
        * _COLLISION_PROBABILITY
        * 4.0
        * size
        * other_sizes
        / (size + other_sizes) ** 2.0
    )
    return (n_matches - expected_collisions) / np.count_nonzero(
        others_filled | filled, axis=1
    )


def estimate_lower_bound(similarity: float) -> float:
    """Return a lower bound on the estimate for sets with this similarity, allowing six standard deviations of error."""
    return (
        similarity - 6 * (similarity * (1 - similarity) / BUCKETS) ** 0.5 - 1 / BUCKETS
    )


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the most registers per band for which the false negative rate at ``similarity`` is within ``miss_rate``."""
    widths = range(1, BUCKETS // 8 + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
        ),
        default=1,
    )
