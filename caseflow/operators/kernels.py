"""The few NumPy routines that run inside tasks, on a bounded group or on one Arrow batch.

Isolation trees (Liu, Ting and Zhou, "Isolation Forest", 2008) and boosted trees (Friedman, "Greedy Function
Approximation", 2001) are kept as complete binary heaps with their root at 1, so a whole batch descends one
level per array operation.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# This code travels with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The inputs of boosted trees are whole numbers below this.
BINS = 128

# Added to the weight of every boosted leaf, which draws the values of small ones towards zero.
_LEAF_PRIOR = 10.0

# In a tree with up to this many slots, testing every split on whole columns is quicker than following each row.
_FEW_SLOTS = 64


def expected_depth(size: int) -> float:
    """How many random splits it takes on average to isolate one of ``size`` points."""
    if size <= 2:
        return float(max(size - 1, 0))
    return 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def grow_tree(
    points: np.ndarray, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An isolation tree's split columns and thresholds by node, and its path lengths by bottom slot.

    A node that is not split keeps an infinite threshold, so its rows slide to its leftmost slot.
    """
    height = (len(points) - 1).bit_length()
    width = 2**height
    columns = np.zeros(width, dtype=np.int32)
    thresholds = np.full(width, np.inf)
    lengths = np.zeros(width)
    pending = [(1, 0, points)]
    while pending:
        node, depth, held = pending.pop()
        low, high = held.min(axis=0), held.max(axis=0)
        varying = np.flatnonzero(low < high)
        if depth == height or not len(varying):
            lengths[(node << (height - depth)) - width] = depth + expected_depth(
                len(held)
            )
            continue
        column = varying[random.integers(len(varying))]
        threshold = min(
            random.uniform(low[column], high[column]),
            np.nextafter(high[column], -np.inf),
        )
        columns[node], thresholds[node] = column, threshold
        above = held[:, column] > threshold
        pending += [
            (2 * node, depth + 1, held[~above]),
            (2 * node + 1, depth + 1, held[above]),
        ]
    return columns, thresholds, lengths


def find_leaf_indices(
    points: np.ndarray, columns: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """The slot at the bottom of one tree where each of ``points`` ends."""
    values = points.ravel()
    starts = np.arange(len(points)) * points.shape[1]
    nodes = np.ones(len(points), dtype=np.intp)
    for _ in range(len(columns).bit_length() - 1):
        nodes = 2 * nodes + (
            values.take(starts + columns.take(nodes)) > thresholds.take(nodes)
        )
    return nodes - len(columns)


def find_leaf_indices_columnar(
    by_column: np.ndarray, columns: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """``bottom_slots`` for points that are stored column by column."""
    if len(columns) > _FEW_SLOTS:
        return find_leaf_indices(by_column.T, columns, thresholds)
    slots = np.arange(len(columns), dtype=np.uint8)[:, None]
    while len(slots) > 1:
        level = slice(len(slots) // 2, len(slots))
        left = slots[::2]
        right = slots[1::2]
        is_above = by_column[columns[level]] > thresholds[level, None]
        slots = left + is_above.view(np.uint8) * (right - left)
    return slots[0].astype(np.intp)


def path_lengths(
    points: np.ndarray, columns: np.ndarray, thresholds: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The path length of each of ``points`` in one isolation tree."""
    return lengths.take(find_leaf_indices(points, columns, thresholds))


class BoostedTrees(NamedTuple):
    """The log-odds to ``start`` from, and a row for each tree: its splits by node, its values and weights by slot."""

    start: float
    columns: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, start: float, columns: list, thresholds: list, values: list, weights: list
    ) -> BoostedTrees:
        """The same from nested lists."""
        return cls(
            start,
            np.array(columns, np.intp),
            np.array(thresholds, np.int8),
            np.array(values),
            np.array(weights),
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """What all trees together say of each row."""
        by_column = np.ascontiguousarray(bins.T)
        trees = zip(self.columns, self.thresholds, self.values)
        steps = (
            values.take(find_leaf_indices_columnar(by_column, *splits), mode="clip")
            for *splits, values in trees
        )
        return sum(steps, self.start)


def unpack_bins(inputs: pa.Array | pa.ChunkedArray, targets: int) -> np.ndarray:
    """The bins by row, feature and target, from one string of bytes for each row."""
    return np.frombuffer(
        b"".join(inputs.to_numpy(zero_copy_only=False)), np.int8
    ).reshape(len(inputs), -1, targets)


def iter_training_sets(
    rows: pa.Table, targets: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bins and labels of each of ``targets``, in an order that does not depend on that of ``rows``."""
    rows = rows.sort_by("draw")
    labels = rows["labels"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    bins = unpack_bins(rows["inputs"], labels.shape[1])
    for target in targets:
        counts = labels[:, target] >= 0
        yield bins[counts, :, target], labels[counts, target]


def _boost(
    labels: np.ndarray, start: float, rounds: int, rate: float, next_tree: Callable
) -> BoostedTrees:
    """Take a Newton step on the logistic loss in every leaf of each tree that ``next_tree`` proposes."""
    scores, trees = np.full(len(labels), start), []
    # Reusing these arrays keeps them in the processor's cache.
    residuals, curvatures = np.empty((2, len(labels)))
    for turn in range(rounds):
        odds_against = np.exp(np.negative(scores, out=residuals), out=residuals)
        chances = np.divide(1, np.add(1, odds_against, out=residuals), out=residuals)
        np.multiply(chances, np.subtract(1, chances, out=curvatures), out=curvatures)
        np.subtract(labels, chances, out=residuals)
        columns, thresholds, slots = next_tree(turn, residuals, curvatures)
        weights = np.bincount(slots, curvatures, len(columns)) + _LEAF_PRIOR
        values = rate * np.bincount(slots, residuals, len(columns)) / weights
        # Slots are always in range, and clipping them is quicker than checking them.
        scores += values.take(slots, mode="clip", out=residuals)
        trees.append((columns, thresholds, values, weights))
    return BoostedTrees.of(start, *zip(*trees))


def grow_boosted_trees(
    bins: np.ndarray,
    labels: np.ndarray,
    start: float,
    rounds: int,
    depth: int,
    rate: float,
    leaf_rows: int,
) -> BoostedTrees:
    """Boost on rows of ``bins``, choosing each split from histograms of the rows in its node."""
    by_column = np.ascontiguousarray(bins.T)
    width = 2**depth
    all_rows = np.arange(len(labels))
    all_counts = [np.bincount(column, minlength=BINS) for column in by_column]

    def best_tree(
        _: int, residuals: np.ndarray, curvatures: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # As the two parts of a complex number, both amounts are added up in one pass.
        amounts = np.empty(len(labels), complex)
        amounts.real, amounts.imag = residuals, curvatures

        def sums_up_to_bin(
            held: np.ndarray, held_amounts: np.ndarray, counts: list[np.ndarray]
        ) -> np.ndarray:
            sums = np.zeros((len(held), BINS), complex)
            for column, by_bin in zip(held, sums):
                np.add.at(by_bin, column.astype(np.intp), held_amounts)
            return np.cumsum([sums.real, sums.imag, counts], axis=2)

        columns = np.zeros(width, int)
        thresholds = np.full(width, BINS - 1)
        slots = np.zeros(len(labels), np.intp)
        pending = [(1, all_rows, sums_up_to_bin(by_column, amounts, all_counts))]
        while pending:
            node, rows, below = pending.pop()
            above = below[..., -1:] - below
            merits = sum(
                side[0] ** 2 / (side[1] + _LEAF_PRIOR) for side in (below, above)
            )
            gains = np.where(
                np.minimum(below[2], above[2]) >= leaf_rows, merits - merits[:, -1:], 0
            )
            if gains.max() <= 0:
                continue
            columns[node], thresholds[node] = np.unravel_index(
                gains.argmax(), gains.shape
            )
            is_above = by_column[columns[node]].take(rows) > thresholds[node]
            upper_rows = rows.compress(is_above)
            slots[upper_rows] = (2 * node + 1) * (width >> node.bit_length()) - width
            if 2 * node < width:
                children = (2 * node, rows.compress(~is_above)), (
                    2 * node + 1,
                    upper_rows,
                )
                small, large = sorted(children, key=lambda child: len(child[1]))
                held = by_column.take(small[1], axis=1)
                sums = sums_up_to_bin(
                    held,
                    amounts.take(small[1]),
                    [np.bincount(it, minlength=BINS) for it in held],
                )
                pending += [(*small, sums), (*large, below - sums)]
        return columns, thresholds, slots

    return _boost(labels, start, rounds, rate, best_tree)


def refit_leaves(
    bins: np.ndarray, labels: np.ndarray, trees: BoostedTrees, rate: float
) -> BoostedTrees:
    """Boost on other rows with the same splits."""
    by_column = np.ascontiguousarray(bins.T)

    def same_tree(turn: int, *_: np.ndarray) -> tuple[np.ndarray, ...]:
        splits = trees.columns[turn], trees.thresholds[turn]
        return *splits, find_leaf_indices_columnar(by_column, *splits)

    return _boost(labels, trees.start, len(trees.values), rate, same_tree)
