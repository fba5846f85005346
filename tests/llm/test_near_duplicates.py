from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from relayscope.llm import hyperminhash
from relayscope.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    reference_components,
    make_documents_df,
    apply_random_edits,
    generate_prose,
    split_into_words,
)
from tests.support import collect_sorted_rows


def shingles(text):
    words = split_into_words(ascii_lower(text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_near_duplicates(texts, threshold_percent):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(shingle_sets)), 2)
    links = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_components(range(len(shingle_sets)), links)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def estimate_similarities(texts):
    hashes, offsets = hyperminhash.shingle_sets(pa.array(texts), 5)
    registers = hyperminhash.compute_sketches(hashes, offsets)
    sizes = np.diff(offsets)
    return hyperminhash.estimate_jaccard(
        registers[0], sizes[0], registers[1:], sizes[1:]
    )


@pytest.mark.parametrize("length", [40, 400, 4000])
def test_estimates_are_close_to_exact_jaccard(length):
    base = generate_prose(0, length)
    variants = [
        apply_random_edits(base, seed, 1 + length * seed // 1000) for seed in range(40)
    ]
    exact_jaccard = np.array(
        [
            len(shingles(base) & shingles(variant))
            / len(shingles(base) | shingles(variant))
            for variant in variants
        ]
    )
    errors = estimate_similarities([base, *variants]) - exact_jaccard
    assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.12


def test_jaccard_estimate_corrects_for_random_collisions():
    hashes = np.sort(
        np.random.default_rng(0).integers(0, 2**64, (600, 4000), np.uint64)
    )
    registers = hyperminhash.compute_sketches(hashes.ravel(), np.arange(601) * 4000)
    sizes = np.full(300, 4000)
    corrected = np.mean(
        [
            hyperminhash.estimate_jaccard(sketch, 4000, registers[300:], sizes)
            for sketch in registers[:300]
        ]
    )
    uncorrected = np.mean([registers[300:] == sketch for sketch in registers[:300]])
    assert abs(corrected) < uncorrected / 10


@pytest.mark.parametrize("percent, block_bytes", [(85, 4 << 20), (80, 40_000)])
def test_groups_match_brute_force_for_any_block_size(spark, percent, block_bytes):
    edit_chain = [generate_prose(1, 200)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    clustered_texts = [
        apply_random_edits(generate_prose(2, 150), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    clustered_texts += [
        f"{generate_prose(6, 100)} {generate_prose(100 + seed, 2 + seed % 30)}"
        for seed in range(90)
    ]
    boundary_texts = [
        generate_prose(3, 104),
        generate_prose(3, 4 + percent),
        generate_prose(4, 104),
        generate_prose(4, 3 + percent),
    ]
    short_texts = [
        "A b",
        "a  B",
        "b a",
        "a b c d",
        "a b c d e",
        "a a a a a",
        "a a a a a a",
        "a a a a",
        "É",
        "é",
    ]
    long_texts = [
        generate_prose(5, 30_000),
        apply_random_edits(generate_prose(5, 30_000), 0, 100),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain[::2],
        *clustered_texts,
        *edit_chain[1::2],
        *boundary_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *clustered_texts[:9],
        *long_texts,
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), (None, "a b")])
    result_df = find_near_duplicates(
        docs_df, SimilarityConfig(percent / 100), block_bytes
    )
    assert collect_sorted_rows(result_df) == [
        (None, 1, None, True),
        *reference_near_duplicates(texts, percent),
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_prose(1, 100)
    other_text = generate_prose(2, 100)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 0, 1)),
        (2, other_text),
        (3, other_text),
        (4, None),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "kept", "row") == [
        (doc_id, "extra", "extra") for doc_id in (None, 1, 4, 5)
    ]


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
