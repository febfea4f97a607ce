"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. Two sets cannot
share more tokens in a bucket than the smaller of their counts, so the summed minima bound their overlap. The
upper corner of a bounding box gives that bound for every vector inside it. See Zhang et al., "A
Transformation-based Framework for KNN Set Similarity Search" (2020).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from caseflow.llm.arrays import lengths_to_sequence_ids

FANOUT = 16

# With fewer hash buckets than tokens, the differences between two sets mostly cancel and the bound is loose.
GROUPS_PER_TOKEN = 2


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether sets with this overlap and sum of sizes have a Jaccard similarity of at least ``threshold``."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def count_vectors(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a row of bucket counts for each of the sets concatenated in ``hashes``."""
    num_buckets = GROUPS_PER_TOKEN * int(np.ceil(sizes.mean()))
    flat_indices = lengths_to_sequence_ids(sizes) * num_buckets + (
        hashes % np.uint64(num_buckets)
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        len(sizes), num_buckets
    )


def _bulk_load_order(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting along the highest-variance dimension, always at a node boundary."""
    if len(indices) <= FANOUT:
        return indices
    split_dim = coordinates[indices].var(axis=0).argmax()
    indices = indices[np.argsort(coordinates[indices, split_dim], kind="stable")]
    halves = np.split(indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_bulk_load_order(coordinates, half) for half in halves])


class CountTree:
    """A bulk-loaded R-tree over the points at ``indices``. Each node stores its upper corner and minimum set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, indices: np.ndarray):
        self._points, self._sizes = points, sizes
        self._members = _bulk_load_order(
            np.column_stack([sizes.astype(np.float32), points]), indices
        )
        self._levels = [(points[self._members], sizes[self._members])]
        while len(self._levels[0][1]) > FANOUT:
            corners, min_sizes = self._levels[0]
            offsets = np.arange(0, len(min_sizes), FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, offsets),
                    np.minimum.reduceat(min_sizes, offsets),
                ),
            )

    def search(
        self, query_index: int, threshold: Fraction, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return the indices of eligible points whose similarity upper bound with the query meets ``threshold``."""
        nodes = np.zeros(1, int)
        for level in self._levels:
            corners, min_sizes = level
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            if level is self._levels[-1]:
                nodes = nodes[is_eligible[self._members[nodes]]]
            bounds = (
                np.minimum(corners[nodes], self._points[query_index])
                .sum(axis=1, dtype=np.uint32)
                .astype(np.int64)
            )
            nodes = nodes[
                meets_jaccard_threshold(
                    bounds, min_sizes[nodes] + self._sizes[query_index], threshold
                )
            ]
        return self._members[nodes]
