"""Group a forest's unfinished nodes into bundles, each trained by a single task.

Trees in a forest partition rows similarly, so a node shares most of its rows with some nodes of
other trees. Grouping those nodes into a *bundle* shuffles each shared row once instead of once per
tree. Bundling only affects where a node is trained, never the result.
"""

from __future__ import annotations

import numpy as np


def bundle_nodes(
    node_sizes: np.ndarray,
    sample_nodes: np.ndarray,
    max_rows: float,
    target_size: float,
) -> np.ndarray:
    """Return a bundle id for each node, or -1 if its row count in `node_sizes` is 0.

    `sample_nodes` holds the node of each randomly sampled row in each tree, and is used to estimate
    overlap. Each bundle greedily adds the node with the lowest fraction of new rows, until it would
    exceed `max_rows` distinct rows or the sum of its node sizes reaches `target_size`.
    """
    sample_counts = np.bincount(sample_nodes.ravel(), minlength=len(node_sizes))
    rows_by_node = np.split(
        np.argsort(sample_nodes, axis=None) % sample_nodes.shape[1],
        sample_counts.cumsum(),
    )
    bundle_ids = np.full(len(node_sizes), -1)
    unassigned = np.flatnonzero(node_sizes)
    while len(unassigned):
        bundle_id = bundle_ids.max() + 1
        estimated_rows = 0
        total_size = 0
        in_bundle = np.zeros(sample_nodes.shape[1], bool)
        new_row_counts = sample_counts.copy()
        while len(unassigned) and total_size < target_size:
            # A node with no sampled rows is treated as having no overlap.
            new_row_fractions = (new_row_counts[unassigned] + 1) / (
                sample_counts[unassigned] + 1
            )
            node = unassigned[new_row_fractions.argmin()]
            estimated_rows += new_row_fractions.min() * node_sizes[node]
            if total_size and estimated_rows > max_rows:
                break
            bundle_ids[node], unassigned, total_size = (
                bundle_id,
                unassigned[unassigned != node],
                total_size + node_sizes[node],
            )
            added_rows = rows_by_node[node][~in_bundle[rows_by_node[node]]]
            in_bundle[added_rows] = True
            new_row_counts -= np.bincount(
                sample_nodes[:, added_rows].ravel(), minlength=len(node_sizes)
            )
    return bundle_ids
