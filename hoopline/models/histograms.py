"""Task-level tree training on one block of rows: bootstrapping, histograms and split finding.

Every random value is a hash of the seed and ids, and targets are quantized to a binary grid on
which sums are exact. Trees are therefore independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoopline.models.trees import ONE_HOT_OFFSET, FeatureBatch, Splits, to_matrix
from hoopline.settings import SEED, NUM_TREES

# Numeric features use 32 bins. A cell key packs node, feature and bin, from high bits to low.
_BIN_BITS, _NODE_SHIFT = 5, 38
BINS = 1 << _BIN_BITS

MAX_DEPTH = 63 - _NODE_SHIFT

_GRID = 2.0**-24
_CELLS_AT_ONCE = 1 << 15

# Above this average number of rows per node, two features are aggregated in one pass.
_CROWDED_NODE_ROWS = 512

# Above this average number of rows per cell, histogram subtraction is faster than summing rows.
_CROWDED_CELL_ROWS = 8

# A row's weight in a bootstrap sample follows a Poisson distribution with mean 1.
_POISSON_STEPS = np.cumsum(
    [2**63 / math.e / math.factorial(k) for k in range(12)]
).astype(np.int64)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    `input_share` is the fraction of features considered per split. Shallower trees train faster.
    """

    trees: int = NUM_TREES
    max_depth: int = 10
    min_leaf_rows: int = 1
    input_share: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"A forest needs a tree, and a depth from 0 to {MAX_DEPTH}"
            )


class BootstrapSample(NamedTuple):
    """Sampled rows, each with an index in the block, a column of `sums` and a node position."""

    rows: np.ndarray
    sums: np.ndarray
    places: np.ndarray

    def moved_to(self, places: np.ndarray) -> BootstrapSample:
        """Assign rows to new node positions, dropping rows whose position is negative."""
        active = np.flatnonzero(places >= 0)
        if len(active) == len(places):
            return self._replace(places=places)
        return BootstrapSample(
            self.rows[active], self.sums.take(active, axis=1), places[active]
        )

    def within(self, node_mask: np.ndarray) -> BootstrapSample:
        """Filter to the rows at node positions where `node_mask` is true."""
        return self.moved_to(np.where(node_mask[self.places], self.places, -1))


class Histogram(NamedTuple):
    """A sparse histogram with one column of `sums` per non-empty (node, feature, bin) cell.

    Each feature's bins are contiguous and in ascending order.
    """

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, sums: np.ndarray) -> Histogram:
        unique_keys, cells = np.unique(keys, return_inverse=True)
        return cls(unique_keys, _scatter_add(cells, sums, len(unique_keys)))

    @classmethod
    def sum_of(cls, histograms: Sequence[Histogram]) -> Histogram:
        return cls.of(*map(np.hstack, zip(*histograms)))

    @classmethod
    def of_slots(cls, sample: BootstrapSample, slots: np.ndarray) -> Histogram:
        """Build the histogram of one-hot features from the block's matrix of per-row `slots`."""
        features = slots.T.take(sample.rows, axis=1) + ONE_HOT_OFFSET
        return cls.of(sample.places << _NODE_SHIFT | features << _BIN_BITS, sample.sums)

    def moved_to(self, places: np.ndarray) -> Histogram:
        """Remap nodes through `places` and sort by key, dropping nodes with a negative entry."""
        keys = (
            places[self.keys >> _NODE_SHIFT] << _NODE_SHIFT
            | self.keys & (1 << _NODE_SHIFT) - 1
        )
        active = np.argsort(keys, kind="stable")[np.count_nonzero(keys < 0) :]
        return Histogram(keys[active], self.sums.take(active, axis=1))

    def with_siblings(self, parents: Histogram) -> Histogram:
        """Append the sibling histograms, computed by subtracting these nodes from `parents`.

        `parents` must already be remapped to the siblings' positions with `moved_to`.
        """
        remainder = parents.sums.copy()
        indices = parents.keys.searchsorted(self.keys ^ 1 << _NODE_SHIFT)
        for total, child_sum in zip(remainder, self.sums):
            total[indices] -= child_sum
        nonempty = np.flatnonzero(remainder[0] > 0)
        siblings = Histogram(parents.keys[nonempty], remainder.take(nonempty, axis=1))
        return Histogram(*map(np.hstack, zip(self, siblings)))

    def best_slots(self, parents: Splits, settings: ForestSettings) -> Histogram:
        """Keep each node's best one-hot cell, as the others cannot be chosen as its split.

        Requires a fully aggregated `of_slots` histogram.
        """
        children, best = self.best_splits(parents, settings)
        cells = self.keys.searchsorted(
            children << _NODE_SHIFT | best.inputs << _BIN_BITS
        )
        return Histogram(self.keys[cells], self.sums.take(cells, axis=1))

    def shards(self, count: int) -> Iterator[tuple[int, Histogram]]:
        """Hash-partition into `count` shards, keeping each (node, feature)'s bins together."""
        shard_ids = _random_from_keys(0, self.keys >> _BIN_BITS) % count
        order = np.argsort(shard_ids, kind="stable")
        unique_ids, starts = np.unique(shard_ids[order], return_index=True)
        for shard_id, cells in zip(unique_ids, np.split(order, starts[1:])):
            yield shard_id, Histogram(self.keys[cells], self.sums.take(cells, axis=1))

    def best_splits(
        self, parents: Splits, settings: ForestSettings
    ) -> tuple[np.ndarray, Splits]:
        """Return the children of `parents` with a positive-gain split, and each one's best split."""
        places = self.keys >> _NODE_SHIFT
        groups = self.keys >> _BIN_BITS
        features = groups - (places << _NODE_SHIFT - _BIN_BITS)
        cumsums = _grouped_cumsum(self.sums, groups)
        totals = parents.child_sums.T
        cum_weights = next(cumsums)
        node_weights = totals[0][places]
        squared_diffs = np.zeros(len(places))
        for cumsum, total in zip(cumsums, totals[1:]):
            squared_diffs += (cumsum * node_weights - total[places] * cum_weights) ** 2
        remaining_weights = node_weights - cum_weights
        is_valid = np.minimum(cum_weights, remaining_weights) >= max(
            1, settings.min_leaf_rows
        )
        is_valid &= features != ONE_HOT_OFFSET - 1

        def draw_random(stream_id: int, cells: np.ndarray | slice) -> np.ndarray:
            parent, side = np.divmod(places[cells], 2)
            node = 2 * parents.nodes[parent] + side
            return _random_from_keys(
                settings.seed, stream_id, parents.trees[parent], node, features[cells]
            )

        if settings.input_share < 1:
            is_valid &= draw_random(1, slice(None)) < settings.input_share * 2.0**63
        gains = (
            is_valid
            * squared_diffs
            / np.maximum(cum_weights * remaining_weights * node_weights, 1)
        )

        # Small nodes have many splits with equal gain, so break ties randomly.
        tied = _grouped_argmax(places, gains)
        tiebreakers = (
            draw_random(2, tied) >> _BIN_BITS << _BIN_BITS | self.keys[tied] % BINS
        )
        selected = _grouped_argmax(places[tied], tiebreakers)
        selected = selected[np.argsort(places[tied[selected]])]
        best = tied[selected]

        children = places[best]
        is_one_hot = features[best] >= ONE_HOT_OFFSET
        lower_cells = best[:, None] - np.arange(BINS)
        same_feature = (lower_cells >= 0) & (
            groups.take(lower_cells, mode="clip") == groups[best, None]
        )
        prefix_sums = np.einsum(
            "snb,nb->ns", self.sums.take(lower_cells, axis=1, mode="clip"), same_feature
        )
        remaining_sums = parents.child_sums[children] - prefix_sums
        return children, Splits(
            trees=parents.trees[children >> 1],
            nodes=2 * parents.nodes[children >> 1] + children % 2,
            inputs=features[best],
            thresholds=np.where(is_one_hot, 0.5, self._middle_bins(best)),
            gains=gains[best],
            lots=tiebreakers[selected],
            left_sums=np.where(is_one_hot[:, None], remaining_sums, prefix_sums),
            right_sums=np.where(is_one_hot[:, None], prefix_sums, remaining_sums),
        )

    def _middle_bins(self, cells: np.ndarray) -> np.ndarray:
        """Return the midpoint between each cell's bin and the next non-empty bin."""
        return (
            self.keys[cells] % BINS + self.keys.take(cells + 1, mode="clip") % BINS - 1
        ) // 2


class BinnedBlock:
    """A block of training rows whose numeric features (`numbers`) are stored as bin indices."""

    def __init__(self, rows: pa.Table, settings: ForestSettings):
        self.rows = rows
        self.inputs = FeatureBatch.of(rows)
        self.settings = settings
        self._ids, self._bins = rows["row_id"].to_numpy(), self.inputs.numbers.T.copy()
        targets = np.rint(to_matrix(rows["targets"]).T / _GRID) * _GRID
        self._sums = np.vstack([np.ones(len(rows)), targets])

    def bootstrap(
        self, trees: np.ndarray, never_empty: bool = False
    ) -> tuple[BootstrapSample, Splits]:
        """Draw bootstrap samples for `trees`, assigned to placeholder splits above their roots.

        With `never_empty`, a tree whose sample is empty uses every row once instead.
        """
        weights = bootstrap_weights(self.settings.seed, trees, self._ids)
        use_all_rows = ~weights.any(axis=1) & never_empty
        weights[use_all_rows] = 1
        places, rows = np.nonzero(weights)
        sample = BootstrapSample(
            rows, self._sums.take(rows, axis=1) * weights[places, rows], places
        )
        roots = Splits.above_roots(
            trees, _scatter_add(places, sample.sums, len(trees)).T
        )
        return sample, replace(roots, lots=use_all_rows.astype(np.int64))

    def descend(self, tree: Splits) -> BootstrapSample:
        """Route the bootstrap sample of a single `tree` to its current leaves."""
        sample, _ = self.bootstrap(tree.trees[:1])
        return sample._replace(
            places=tree.walk(sample.places, self.inputs, sample.rows)
        )

    def histogram(self, sample: BootstrapSample, slots: np.ndarray) -> Histogram:
        """Build the histogram of `sample`, batching features to keep intermediate arrays small."""
        nodes = np.flatnonzero(np.bincount(sample.places))
        if len(sample.rows) > _CROWDED_NODE_ROWS * len(nodes):
            histograms = [self._by_bin_in_pairs(sample, nodes)]
        else:
            batch_size = max(1, _CELLS_AT_ONCE // (len(sample.rows) + 1))
            histograms = [
                self._by_bin(sample, start, batch_size)
                for start in range(0, len(self._bins), batch_size)
            ]
        return Histogram(
            *map(np.hstack, zip(*histograms, Histogram.of_slots(sample, slots)))
        )

    def grow(self, trees: np.ndarray) -> Iterator[Splits]:
        """Grow `trees` locally, yielding the splits of each level.

        The block must contain all training rows so that its histograms are complete.
        """
        sample, roots = self.bootstrap(trees, never_empty=True)
        yield roots
        if self.settings.max_depth:
            yield from self.grow_below(
                roots, sample._replace(places=2 * sample.places + 1)
            )

    def grow_below(self, level: Splits, sample: BootstrapSample) -> Iterator[Splits]:
        """Grow subtrees from the children of `level` that `sample` is assigned to.

        `sample` must contain all rows of those children.
        """
        histogram = split_indices = None
        while len(sample.rows):
            if histogram and len(sample.rows) * len(
                self._bins
            ) > _CROWDED_CELL_ROWS * len(histogram.keys):
                histogram = self._by_difference(sample, level, histogram, split_indices)
            else:
                histogram = self.histogram(sample, self.inputs.slots)
            split_indices = np.full(2 * len(level), -1)
            children, level = histogram.best_splits(level, self.settings)
            if not len(level):
                return
            yield level
            expandable = np.flatnonzero(2 * level.nodes < 1 << self.settings.max_depth)
            split_indices[children[expandable]] = expandable
            sample = sample.moved_to(split_indices[sample.places])
            sample = sample._replace(
                places=level.step(sample.places, self.inputs, sample.rows)
            )

    def _by_difference(
        self,
        sample: BootstrapSample,
        level: Splits,
        parents: Histogram,
        splits: np.ndarray,
    ) -> Histogram:
        """Build the histogram for the children of `level` using histogram subtraction.

        Only the lower-weight child of each split is aggregated from rows. `splits` maps each node
        of `parents` to its split in `level`, or to -1 if its rows were dropped from the sample.
        """
        left_is_smaller = level.left_sums[:, 0] < level.right_sums[:, 0]
        is_smaller = np.stack([left_is_smaller, ~left_is_smaller], axis=1).ravel()
        larger_children = np.where(splits < 0, -1, 2 * splits + left_is_smaller[splits])
        smaller_histogram = self.histogram(sample.within(is_smaller), self.inputs.slots)
        return smaller_histogram.with_siblings(parents.moved_to(larger_children))

    @cached_property
    def _bin_pairs(self) -> np.ndarray:
        """The bins of each feature pair, packed into one integer.

        An unpaired last feature is padded with bin 0.
        """
        pairs = self._bins[::2].astype(np.uint16) * BINS
        pairs[: len(self._bins) // 2] += self._bins[1::2]
        return pairs

    def _by_bin_in_pairs(self, sample: BootstrapSample, nodes: np.ndarray) -> Histogram:
        """Build a joint histogram per node and feature pair, and return the marginals."""
        offsets = nodes.searchsorted(sample.places) * BINS**2
        ones = np.ones(BINS)
        sums = np.empty((len(sample.sums), len(nodes), 2 * len(self._bin_pairs), BINS))
        for i, pair in enumerate(self._bin_pairs):
            indices = offsets + pair.take(sample.rows)
            for total, row in zip(sums, sample.sums):
                joint = np.bincount(indices, row, len(nodes) * BINS**2).reshape(
                    -1, BINS, BINS
                )
                total[:, 2 * i], total[:, 2 * i + 1] = joint @ ones, ones @ joint
        sums = sums[:, :, : len(self._bins)].reshape(len(sums), -1)
        keys = (
            nodes[:, None] << _NODE_SHIFT | np.arange(len(self._bins) * BINS)
        ).ravel()
        nonempty = np.flatnonzero(sums[0] > 0)
        return Histogram(keys[nonempty], sums.take(nonempty, axis=1))

    def _by_bin(self, sample: BootstrapSample, start: int, count: int) -> Histogram:
        """Build the histogram of `count` numeric features, beginning at index `start`.

        Unlike one-hot slots, numeric bins are few enough to index with a dense lookup array.
        """
        bins = self._bins[start : start + count].take(sample.rows, axis=1)
        width = BINS * len(bins)
        cells = sample.places * width + np.arange(0, width, BINS)[:, None]
        cells += bins
        lookup = np.zeros((sample.places.max(initial=0) + 1) * width, np.intp)
        lookup[cells] = 1
        nonempty = np.flatnonzero(lookup > 0)
        lookup[nonempty] = np.arange(len(nonempty))
        keys = (
            nonempty + nonempty // width * ((1 << _NODE_SHIFT) - width) + start * BINS
        )
        return Histogram(keys, _scatter_add(lookup[cells], sample.sums, len(nonempty)))


def bootstrap_weights(seed: int, trees: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return how many times each tree samples each row.

    The weights are deterministic, so samples can be recomputed instead of stored.
    """
    return _POISSON_STEPS.searchsorted(_random_from_keys(seed, trees[:, None], row_ids))


def quantile_cuts(numbers: np.ndarray) -> np.ndarray:
    """Compute roughly equal-frequency bin edges per column, each midway between two values."""
    bin_edges = []
    for values in np.sort(numbers.T):
        quantiles = values[np.arange(1, BINS) * (len(values) - 1) // BINS]
        next_values = values.take(values.searchsorted(quantiles, "right"), mode="clip")
        bin_edges.append((quantiles + next_values) / 2)
    return np.stack(bin_edges)


def _scatter_add(cells: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """Add each column of `sums` to every cell indexed by the matching column of `cells`."""
    totals = np.empty((len(sums), count))
    weights = np.empty(cells.shape)
    for total, row in zip(totals, sums):
        weights[:] = row
        total[:] = np.bincount(cells.ravel(), weights.ravel(), count)
    return totals


def _grouped_cumsum(sums: np.ndarray, groups: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each row's cumulative sums, reset at group boundaries so that they stay exact."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    for row in sums:
        increments = row.copy()
        increments[starts[1:]] -= np.add.reduceat(row, starts)[:-1]
        yield np.cumsum(increments, out=increments)


def _grouped_argmax(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of each group's maximum, including ties, if that maximum is positive."""
    group_max = np.zeros(groups.max(initial=0) + 1, values.dtype)
    np.maximum.at(group_max, groups, values)
    return np.flatnonzero((values == group_max[groups]) & (values > 0))


def _random_from_keys(*keys: np.ndarray | int) -> np.ndarray:
    """Hash the keys to deterministic, uniformly distributed 63-bit integers using SplitMix64."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = (
            state
            + np.asarray(key, np.int64).view(np.uint64)
            + np.uint64(0x9E3779B97F4A7C15)
        )
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return (state >> 1).view(np.int64)
