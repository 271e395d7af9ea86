"""Test that tree nodes with overlapping rows are bundled for training within per-task limits."""

import numpy as np
import pytest

from hoopline.models.bundles import bundle_nodes

ROWS, TREES, NODES = 40_000, 20, 4


@pytest.fixture(scope="module")
def reached():
    """Return each row's node ID per tree. All trees split the rows into four similar ranges."""
    rng = np.random.default_rng(0)
    splits = np.arange(1, NODES) * ROWS // NODES + rng.integers(
        -300, 300, (TREES, NODES - 1)
    )
    return np.stack(
        [
            NODES * i + tree_splits.searchsorted(np.arange(ROWS))
            for i, tree_splits in enumerate(splits)
        ]
    )


def test_bundling_overlapping_nodes_limits_row_replication(reached):
    bundles = bundle_nodes(
        np.bincount(reached.ravel()), reached[:, ::10], 15_000, np.inf
    )
    row_counts = [
        (bundles[reached] == bundle_id).any(axis=0).sum() for bundle_id in set(bundles)
    ]
    assert (
        bundles.min() == 0
        and max(row_counts) <= 15_000
        and sum(row_counts) < 1.1 * ROWS
    )


def test_bundle_stops_growing_at_work_threshold(reached):
    node_sizes = np.bincount(reached.ravel())
    bundles = bundle_nodes(node_sizes, reached[:, ::10], ROWS, 45_000)
    assert np.bincount(bundles, node_sizes).max() < 45_000 + node_sizes.max()


def test_unsampled_nodes_use_full_size_and_empty_nodes_are_unassigned():
    bundles = bundle_nodes(
        np.array([0, 6, 6, 6, 20]), np.zeros((1, 3), int), 12, np.inf
    )
    assert bundles.tolist() == [-1, 0, 0, 1, 2]
