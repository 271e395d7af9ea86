"""Regression trees with a vector in every leaf, as a task holds them.

A tree is a list of *splits*. The root is node 1 and the children of node n are 2n and 2n + 1. Each
split keeps the *sums* of both children: their rows' weight, then each weighted target. A split at
node 0 sends everything right, so that the root has its sums too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

SPLIT_SCHEMA = (
    "tree BIGINT, node BIGINT, input BIGINT, threshold DOUBLE, gain DOUBLE, lot BIGINT,"
    " left_sums ARRAY<DOUBLE>, right_sums ARRAY<DOUBLE>"
)

# Numeric inputs are numbered from 0, and one-hot slots from here on.
ONE_HOT_OFFSET = 1 << 16

# The pairs of row and tree that are walked at a time.
_TRAVERSAL_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class FeatureBatch:
    """Per row its numeric inputs, and the one-hot slots that it sets, filled up with -1."""

    numbers: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> FeatureBatch:
        return cls(
            to_matrix(rows["numbers"]), to_matrix(rows["slots"], -1).astype(np.int64)
        )

    def __len__(self) -> int:
        return len(self.numbers)


@dataclass(frozen=True)
class Splits:
    """Splits in order of tree and node. A row goes right if its input exceeds the threshold.

    `gains` is the squared error that a split removes, and `lots` decided between equal gains.
    Above a root, the lot is 1 if the tree drew no row and therefore took each once.
    """

    trees: np.ndarray
    nodes: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    lots: np.ndarray
    left_sums: np.ndarray
    right_sums: np.ndarray

    @classmethod
    def above_roots(cls, trees: np.ndarray, sums: np.ndarray) -> Splits:
        zeros = np.zeros(len(trees), np.int64)
        lowest = np.full(len(trees), -np.inf)
        return cls(
            trees, zeros, zeros, lowest, zeros * 0.0, zeros, np.zeros_like(sums), sums
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> Splits:
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        *plain, left, right = (table[name] for name in _SPLIT_COLUMN_NAMES)
        return cls(
            *(column.to_numpy() for column in plain), to_matrix(left), to_matrix(right)
        )

    def to_columns(self) -> dict[str, np.ndarray | pa.Array]:
        plain = (
            self.trees,
            self.nodes,
            self.inputs,
            self.thresholds,
            self.gains,
            self.lots,
        )
        return dict(
            zip(
                _SPLIT_COLUMN_NAMES,
                (*plain, to_list_array(self.left_sums), to_list_array(self.right_sums)),
            )
        )

    def at_cuts(self, cuts: np.ndarray) -> Splits:
        """Splits that were grown on bins, with the cut above its bin as each numeric threshold."""
        numeric = (self.nodes > 0) & (self.inputs < ONE_HOT_OFFSET)
        thresholds = self.thresholds.copy()
        thresholds[numeric] = cuts[
            self.inputs[numeric], thresholds[numeric].astype(np.intp)
        ]
        return replace(self, thresholds=thresholds)

    def __len__(self) -> int:
        return len(self.trees)

    @cached_property
    def child_sums(self) -> np.ndarray:
        """A row for each *child*: child 2i is left of split i, and child 2i + 1 right of it."""
        return np.hstack([self.left_sums, self.right_sums]).reshape(2 * len(self), -1)

    @cached_property
    def child_nodes(self) -> np.ndarray:
        return (2 * self.nodes[:, None] + [0, 1]).ravel()

    @cached_property
    def leaf_weights(self) -> np.ndarray:
        """The weight of each child's rows, or 0 if the child is split."""
        return np.where(self._split_of_child < 0, self.child_sums[:, 0], 0)

    def step(
        self, splits: np.ndarray, inputs: FeatureBatch, rows: np.ndarray
    ) -> np.ndarray:
        """The child that each of `rows` reaches from the split at that position in `splits`."""
        asked = self.inputs[splits]
        values = inputs.numbers.take(
            rows * inputs.numbers.shape[1] + asked, mode="clip"
        )
        on_slot = np.flatnonzero(asked >= ONE_HOT_OFFSET)
        values[on_slot] = (
            inputs.slots[rows[on_slot]] == asked[on_slot, None] - ONE_HOT_OFFSET
        ).any(1)
        return 2 * splits + (values > self.thresholds[splits])

    def walk(
        self, splits: np.ndarray, inputs: FeatureBatch, rows: np.ndarray
    ) -> np.ndarray:
        """Like `step`, but on to the children that are not split."""
        children = np.empty_like(splits)
        moving = np.arange(len(splits))
        while len(moving):
            children[moving] = reached = self.step(splits, inputs, rows[moving])
            splits = self._split_of_child[reached]
            moving = moving[splits >= 0]
            splits = splits[splits >= 0]
        return children

    def leaves(self, inputs: FeatureBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Some rows at a time, and for each tree the children in which they end."""
        tops = self._tops
        for rows in self._portions(inputs):
            leaves = self.walk(tops.repeat(len(rows)), inputs, np.tile(rows, len(tops)))
            yield rows, leaves.reshape(len(tops), len(rows))

    def predict(self, inputs: FeatureBatch) -> np.ndarray:
        """Per row, the mean over all trees of the mean targets in its leaf."""
        parts = [
            sum(self._means[tree] for tree in leaves)
            for _, leaves in self.leaves(inputs)
        ]
        return np.concatenate(parts) / len(self._tops)

    def predict_unseen(
        self,
        inputs: FeatureBatch,
        drawn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Like `predict`, over the trees that did not learn from the row; NaN if all of them did.

        `drawn(trees, rows)` tells how often each of those trees drew each of those rows.
        """
        parts = []
        for rows, leaves in self.leaves(inputs):
            unseen = (
                drawn(self.trees[self._tops], rows) + self.lots[self._tops, None] == 0
            )
            voters = np.where(unseen.any(axis=0), unseen.sum(axis=0), np.nan)
            total = sum(
                self._means[tree] * votes[:, None]
                for tree, votes in zip(leaves, unseen)
            )
            parts.append(total / voters[:, None])
        return np.concatenate(parts)

    def contributions(self, inputs: FeatureBatch) -> np.ndarray:
        """Each row's forecast in parts: the roots' mean, each numeric input's, and the slots'.

        A step down a tree moves the mean, and that move is credited to the input that was asked.
        """
        n_numbers = inputs.numbers.shape[1]
        credited = np.where(self.nodes > 0, 1 + np.minimum(self.inputs, n_numbers), 0)
        totals = np.zeros((len(inputs), n_numbers + 2, self._means.shape[1]))
        for portion in self._portions(inputs):
            splits = self._tops.repeat(len(portion))
            rows = np.tile(portion, len(self._tops))
            while len(splits):
                children = self.step(splits, inputs, rows)
                np.add.at(totals, (rows, credited[splits]), self._moves[children])
                splits = self._split_of_child[children]
                rows = rows[splits >= 0]
                splits = splits[splits >= 0]
        return totals / len(self._tops)

    def routed_sums(
        self,
        inputs: FeatureBatch,
        targets: np.ndarray,
        drawn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """What further rows add to the `child_sums` on their way down; see `predict_unseen`."""
        tops = self._tops
        figures = np.hstack([np.ones((len(inputs), 1)), targets])
        totals = np.zeros_like(self.child_sums)
        for portion in self._portions(inputs):
            draws = np.maximum(drawn(self.trees[tops], portion), self.lots[tops, None])
            trees, places = np.nonzero(draws)
            splits = tops[trees]
            rows = portion[places]
            weights = draws[trees, places]
            while len(splits):
                children = self.step(splits, inputs, rows)
                np.add.at(totals, children, figures[rows] * weights[:, None])
                splits = self._split_of_child[children]
                moving = splits >= 0
                splits = splits[moving]
                rows = rows[moving]
                weights = weights[moving]
        return totals

    def _portions(self, inputs: FeatureBatch) -> list[np.ndarray]:
        return np.array_split(
            np.arange(len(inputs)),
            len(inputs) * len(self._tops) // _TRAVERSAL_BATCH_SIZE + 1,
        )

    @cached_property
    def _tops(self) -> np.ndarray:
        return np.flatnonzero(self.nodes == 0)

    @cached_property
    def _moves(self) -> np.ndarray:
        """How far each child's means lie from its parent's. Above a root, they are 0."""
        parents = np.zeros((len(self), self._means.shape[1]))
        is_split = self._split_of_child >= 0
        parents[self._split_of_child[is_split]] = self._means[is_split]
        return self._means - parents.repeat(2, axis=0)

    @cached_property
    def _means(self) -> np.ndarray:
        return self.child_sums[:, 1:] / np.maximum(self.child_sums[:, :1], 1)

    @cached_property
    def _split_of_child(self) -> np.ndarray:
        own = np.flatnonzero(self.nodes)
        keys = self.trees << 32 | self.nodes
        parents = keys.searchsorted(self.trees[own] << 32 | self.nodes[own] >> 1)
        splits = np.full(2 * len(self), -1)
        splits[2 * parents + self.nodes[own] % 2] = own
        return splits


_SPLIT_COLUMN_NAMES = [column.split()[0] for column in SPLIT_SCHEMA.split(",")]


def to_matrix(lists: pa.ChunkedArray, filler: int = 0) -> np.ndarray:
    """A column of arrays as a matrix that is as wide as the longest."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    flat = lists.flatten().to_numpy()
    matrix = np.full((len(lists), lengths.max(initial=0)), filler, flat.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flat
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
