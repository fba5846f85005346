"""Cosine similarity, quantisation and candidate neighbour generation for small batches of vectors within a task."""

import numpy as np
import pyarrow as pa

from relayscope.llm.batches import to_list_array, lengths_to_offsets, list_offsets

PROPOSAL_SCHEMA = "node long, neighbour long, cosine float"

_PATH_BITS = 62
_MAX_QUANTISED_VALUE = 127


def normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise non-zero vectors into the rows of a float64 matrix. Shorter vectors are zero-padded."""
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scale first to avoid overflow and underflow when the components are squared.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def encode(vectors: pa.ListArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Quantise non-zero vectors to int8 and return the codes with the angular error of each."""
    matrix = normalise_vectors(vectors)
    lengths = np.diff(list_offsets(vectors))
    quantised = np.rint(
        _MAX_QUANTISED_VALUE * matrix / np.abs(matrix).max(axis=1, keepdims=True)
    ).astype(np.int8)
    data = quantised[np.arange(matrix.shape[1]) < lengths[:, None]]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    codes = pa.Array.from_buffers(pa.binary(), len(vectors), buffers)
    return codes, 2 * np.arcsin(np.linalg.norm(matrix - decode(codes), axis=1) / 2)


def decode(codes: pa.BinaryArray) -> np.ndarray:
    """Decode the codes from ``encode`` into a matrix of unit vectors."""
    codes = codes.cast(pa.binary())
    _, offset_buffer, data_buffer = codes.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, codes.offset + len(codes) + 1)[
        codes.offset :
    ]
    return normalise_vectors(
        to_list_array(np.frombuffer(data_buffer, np.int8), offsets)
    )


def tree_paths(vectors: np.ndarray, tree_seed: int) -> np.ndarray:
    """Return each vector's path in a random projection tree: one bit per hyperplane, the root's being the highest."""
    planes = np.random.default_rng(tree_seed).standard_normal(
        (vectors.shape[1], _PATH_BITS)
    )
    return (vectors @ planes > 0) @ (1 << np.arange(_PATH_BITS)[::-1])


def propose_pairs(
    members: pa.RecordBatch,
    offsets: np.ndarray,
    pivot_counts: np.ndarray,
    threshold: float,
    top_k: int,
) -> pa.RecordBatch:
    """Generate candidate pairs by comparing the first ``pivot_counts[i]`` members of group ``i`` with all its members.

    Members have a ``node`` and a ``code``. Each pivot is paired with its ``top_k`` nearest neighbours and with all that
    reach the threshold. Pairs are deduplicated, with the smaller node first. Groups of equal size are batched together.
    """
    nodes, first_indices, node_indices = np.unique(
        members["node"].to_numpy(), return_index=True, return_inverse=True
    )
    matrix = decode(members["code"].take(first_indices))
    sizes = np.diff(offsets) * (pivot_counts > 0)
    candidates = [(node_indices[:0], node_indices[:0], np.empty(0))]
    for size in np.unique(sizes[sizes > 1]):
        group_ids = np.flatnonzero(sizes == size)
        group_nodes = node_indices[offsets[group_ids, None] + np.arange(size)]
        pivots = np.arange(pivot_counts[group_ids].max())
        vectors = matrix[group_nodes]
        cosines = vectors[:, : len(pivots)] @ vectors.transpose(0, 2, 1)
        cosines[:, pivots, pivots] = -np.inf
        cosines[pivots >= pivot_counts[group_ids, None]] = -np.inf
        cutoffs = np.sort(cosines)[..., -min(top_k, size), None].clip(-2, threshold)
        groups, left, right = np.nonzero(cosines >= cutoffs)
        candidates.append(
            (
                group_nodes[groups, left],
                group_nodes[groups, right],
                cosines[groups, left, right],
            )
        )
    left, right, cosines = map(np.concatenate, zip(*candidates))
    pair_keys, unique_indices = np.unique(
        np.minimum(left, right) * len(nodes) + np.maximum(left, right),
        return_index=True,
    )
    smaller, larger = np.divmod(pair_keys, len(nodes))
    return pa.record_batch(
        {
            "node": nodes[smaller],
            "neighbour": nodes[larger],
            "cosine": cosines[unique_indices].astype(np.float32),
        }
    )
