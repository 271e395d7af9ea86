"""Tests that large-node optimizations reduce passes over the rows without changing splits."""

import numpy as np
import pyarrow as pa
import pytest

from hoopline.models import histograms
from hoopline.models.histograms import BINS, BinnedBlock, ForestSettings
from hoopline.models.trees import to_list_array

ROWS, DEPTH = 12_000, 6


def make_block(num_features):
    """Build a block where one slot has constant targets, so its node becomes a leaf early."""
    rng = np.random.default_rng(0)
    bins = rng.integers(0, BINS, (ROWS, num_features), np.uint8)
    slots = rng.integers(0, 9, (ROWS, 1))
    targets = np.where(slots == 4, 99.0, bins[:, [0, -1]] + rng.normal(0, 3, (ROWS, 2)))
    columns = {
        "row_id": np.arange(ROWS),
        "numbers": to_list_array(bins),
        "slots": [row if row != [0] else [] for row in slots.tolist()],
        "targets": to_list_array(targets),
    }
    return BinnedBlock(pa.table(columns), ForestSettings(max_depth=DEPTH))


def compute_splits(block):
    return pa.concat_tables(
        pa.table(level.to_columns()) for level in block.grow(np.arange(2))
    )


def test_levels_below_root_aggregate_at_most_half_the_rows(monkeypatch):
    weights = []
    original_histogram = BinnedBlock.histogram

    def record_weight(self, sample, slots):
        weights.append(sample.sums[0].sum())
        return original_histogram(self, sample, slots)

    monkeypatch.setattr(BinnedBlock, "histogram", record_weight)
    compute_splits(make_block(4))
    assert len(weights) == DEPTH and max(weights[1:]) <= weights[0] / 2


@pytest.mark.parametrize("inputs", [1, 4, 5])
def test_large_node_optimizations_do_not_change_splits(monkeypatch, inputs):
    splits = compute_splits(make_block(inputs))
    monkeypatch.setattr(histograms, "_CROWDED_NODE_ROWS", np.inf)
    monkeypatch.setattr(histograms, "_CROWDED_CELL_ROWS", np.inf)
    assert splits == compute_splits(make_block(inputs))
