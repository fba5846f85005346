"""Segment a batch of words into pieces using a suffix array.

The words are concatenated and their suffixes sorted. Two binary searches per piece then find all its occurrences,
which form the edges of a lattice. Edges are sorted by end position and relaxed in that order, vectorised across all
words: a unigram model keeps the edge with the best total score (Viterbi), and a BPE model keeps the only edge that its
merges can produce after the preceding piece.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from relayscope.llm.batches import to_list_array, lengths_to_offsets
from relayscope.llm.piece_model import MergeOrder, PieceModel


class Edges(NamedTuple):
    """Lattice edges, where piece ``ids[i]`` covers the byte range ``[starts[i], ends[i])``."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray

    def at(self, rows) -> "Edges":
        return Edges(self.starts[rows], self.ends[rows], self.ids[rows])


def suffix_array(
    text: np.ndarray, word_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the sorted suffixes, each truncated at the end of its word or at ``depth`` bytes."""
    remaining_bytes = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
        len(text)
    )
    suffixes = sliding_window_view(np.pad(text, (0, depth - 1)), depth).copy()
    suffixes *= np.tri(depth + 1, depth, -1, np.uint8)[
        np.minimum(remaining_bytes, depth)
    ]
    order = np.lexsort(suffixes.view(">u8").astype(np.uint64).T[::-1])
    return order.astype(np.int32), suffixes.view(f"S{depth}").ravel()[order]


def _piece_edges(
    model: PieceModel, text: np.ndarray, word_offsets: np.ndarray
) -> Edges:
    positions, suffixes = suffix_array(text, word_offsets, model.key_bytes)
    first_match = np.searchsorted(suffixes, model.lowest_keys)
    counts = np.searchsorted(suffixes, model.highest_keys) - first_match
    edge_offsets = lengths_to_offsets(counts)
    starts = positions[
        np.repeat(first_match - edge_offsets[:-1], counts) + np.arange(edge_offsets[-1])
    ]
    return Edges(
        starts,
        starts + np.repeat(model.piece_lengths, counts),
        np.repeat(model.piece_ids, counts),
    )


def _range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions up to ``size`` that fall in any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )
        > 0
    )


def _add_byte_fallback_edges(
    model: PieceModel, text: np.ndarray, edges: Edges
) -> Edges:
    """Add an edge for each byte of every out-of-vocabulary character."""
    uncovered = np.flatnonzero(
        ~_range_coverage_mask(edges.starts, edges.ends, len(text))[:-1]
    ).astype(np.int32)
    return Edges(
        *map(
            np.concatenate,
            zip(edges, (uncovered, uncovered + 1, model.byte_ids[text[uncovered]])),
        )
    )


def _group_edges_by_position(edges: Edges, is_boundary: np.ndarray) -> Iterator[Edges]:
    """Group edges by the byte distance from the preceding boundary to their end, in ascending order."""
    positions = np.arange(len(is_boundary) - 1)
    distances = positions - np.maximum.accumulate(
        np.where(is_boundary[:-1], positions, 0)
    )
    steps = distances.astype(np.min_scalar_type(distances.max()))[edges.ends - 1]
    edges = edges.at(np.argsort(steps, kind="stable"))
    group_offsets = np.unique(lengths_to_offsets(np.bincount(steps))).tolist()
    return map(edges.at, map(slice, group_offsets, group_offsets[1:]))


def _relax_by_merges(
    edge_groups: Iterator[Edges], is_boundary: np.ndarray, merges: MergeOrder
) -> tuple[np.ndarray, np.ndarray]:
    last_id, last_start = np.zeros((2, len(is_boundary)), np.int32)
    for edges in edge_groups:
        selected = edges.at(
            is_boundary[edges.starts]
            | merges.stay_apart(last_id[edges.starts], edges.ids)
        )
        last_id[selected.ends], last_start[selected.ends] = (
            selected.ids,
            selected.starts,
        )
    return last_id, last_start


def _relax_by_scores(
    edge_groups: Iterator[Edges], is_boundary: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    last_id, last_start = np.zeros((2, len(is_boundary)), np.int32)
    best_scores = np.zeros(len(is_boundary))
    for edges in edge_groups:
        path_scores = (
            np.where(is_boundary[edges.starts], 0, best_scores[edges.starts])
            + scores[edges.ids]
        )
        ranked = np.lexsort((edges.starts, -path_scores, edges.ends))
        best_indices = ranked[np.diff(edges.ends[ranked], prepend=-1) > 0]
        selected = edges.at(best_indices)
        (
            last_id[selected.ends],
            last_start[selected.ends],
            best_scores[selected.ends],
        ) = (selected.ids, selected.starts, path_scores[best_indices])
    return last_id, last_start


def segment(model: PieceModel, words: list[bytes]) -> pa.ListArray:
    """Return the piece ids for each word. Words must be normalised and non-empty."""
    text = np.frombuffer(b"".join(words), np.uint8)
    word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
    edges = _add_byte_fallback_edges(
        model, text, _piece_edges(model, text, word_offsets)
    )
    # Positions that no edge crosses lie on every path, so the spans between these boundaries are independent.
    is_boundary = ~_range_coverage_mask(edges.starts + 1, edges.ends, len(text))
    edge_groups = _group_edges_by_position(edges, is_boundary)
    last_id, last_start = (
        _relax_by_merges(edge_groups, is_boundary, model.merges)
        if model.merges
        else _relax_by_scores(edge_groups, is_boundary, model.scores)
    )

    is_piece_end = np.zeros(len(is_boundary), bool)
    positions = np.flatnonzero(is_boundary)[1:]
    while len(positions):
        is_piece_end[positions] = True
        positions = last_start[positions]
        positions = positions[~is_boundary[positions]]

    # Without byte fallback, consecutive unknown bytes collapse into a single unknown id.
    is_unknown = last_id == model.unknown_id
    run_continues = np.append(
        is_unknown[:-1] & is_unknown[1:] & is_piece_end[1:], False
    )
    run_continues[word_offsets] = False
    ends = np.flatnonzero(is_piece_end & ~run_continues)
    return to_list_array(
        last_id[ends], np.searchsorted(ends, word_offsets, side="right")
    )
