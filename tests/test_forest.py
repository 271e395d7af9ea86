"""Tests for random forest training against brute-force results and across data layouts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoopline.functions.sql import aliased_columns
from hoopline.models import forest, growth
from hoopline.models.forest import Forests, ForestSettings, to_examples
from hoopline.models.growth import ForestTrainer
from hoopline.models.histograms import BinnedBlock, bootstrap_weights
from hoopline.models.trees import FeatureBatch, to_list_array, to_matrix
from tests.builders import index_rows_by_key
from tests.compare import get_physical_plan, settings

SMALL_FOREST_SETTINGS = ForestSettings(trees=3, max_depth=4, min_leaf_rows=2)


@pytest.fixture(scope="module")
def table():
    """A large and a small group, with low-cardinality features so every split is a candidate."""
    rng = np.random.default_rng(0)
    numbers = rng.integers(0, 6, (330, 3))
    slots = rng.integers(0, 8, (330, 2)) + [0, 10**9]
    signal = 3 * numbers[:, 0] + 20 * (slots[:, 1] == 10**9) + rng.integers(0, 4, 330)
    return pa.table(
        {
            "row_id": rng.permutation(330) * 2**40 - 2**45,
            "forest": ["large"] * 300 + ["small"] * 30,
            "numbers": to_list_array(numbers * 1.0),
            "slots": [row[: 2 - (i % 9 == 0)] for i, row in enumerate(slots.tolist())],
            "targets": to_list_array(
                np.stack([signal, -signal, numbers[:, 1] * 4.7], axis=1)
            ),
        }
    )


@pytest.fixture(scope="module")
def examples(spark, table):
    return spark.createDataFrame(table)


@pytest.fixture(scope="module")
def grown(examples):
    return Forests.grow(examples, "row_id", SMALL_FOREST_SETTINGS)


def collect_sorted_splits(forests):
    return sorted(forests.splits.collect())


def goes_right(node, features):
    if node.slot is not None:
        return (features.slots == node.slot).any(axis=1)
    return features.numbers[:, node.input] > node.threshold


def test_splits_maximize_gain_and_predictions_average_leaf_means(
    table, examples, grown
):
    rows = table[:300]
    features = FeatureBatch.of(rows)
    targets = to_matrix(rows["targets"])
    nodes = index_rows_by_key(grown.nodes().where("forest = 'large'"), "tree", "node")
    candidates = [
        features.numbers[:, i] > value for i in range(3) for value in range(5)
    ]
    candidates += [
        (features.slots == slot).any(axis=1)
        for slot in set(features.slots.ravel()) - {-1}
    ]
    expected = np.zeros_like(targets)

    def squared_error(weights):
        return (weights @ (targets - weights @ targets / weights.sum()) ** 2).sum()

    def split_gain(weights, right_mask):
        sides = (weights * right_mask, weights * ~right_mask)
        return (
            squared_error(weights) - sum(map(squared_error, sides))
            if min(map(sum, sides)) >= 2
            else 0
        )

    def check_subtree(tree, node_id, weights, node_mask):
        node = nodes[tree, node_id]
        assert node.samples == weights.sum()
        assert node.means == pytest.approx(weights @ targets / weights.sum())
        best_gain = (
            max(split_gain(weights, split) for split in candidates)
            if node_id < 16
            else 0
        )
        assert (node.gain or 0) == pytest.approx(best_gain, abs=1e-3)
        if node.gain is None:
            expected[node_mask] += np.divide(node.means, 3)
            return
        right_mask = goes_right(node, features)
        assert split_gain(weights, right_mask) == pytest.approx(best_gain)
        check_subtree(tree, 2 * node_id, weights * ~right_mask, node_mask & ~right_mask)
        check_subtree(
            tree, 2 * node_id + 1, weights * right_mask, node_mask & right_mask
        )

    for tree in range(3):
        sample, _ = BinnedBlock(rows, SMALL_FOREST_SETTINGS).bootstrap(np.array([tree]))
        check_subtree(
            tree, 1, np.bincount(sample.rows, sample.sums[0], 300), np.ones(300, bool)
        )
    assert any(node.slot for node in nodes.values())
    scored = index_rows_by_key(grown.predict(examples), "row_id")
    assert np.allclose(
        [scored[key].prediction for key in rows["row_id"].to_pylist()], expected
    )


def test_bootstrap_weights_are_poisson_and_vary_by_tree(table):
    sample, roots = BinnedBlock(table, SMALL_FOREST_SETTINGS).bootstrap(np.arange(200))
    frequencies = np.bincount(sample.sums[0].astype(int))[1:4] / (200 * 330)
    assert frequencies == pytest.approx(
        [1 / np.e, 1 / np.e / 2, 1 / np.e / 6], abs=0.01
    )
    assert roots.right_sums[:, 0].std() == pytest.approx(330**0.5, rel=0.2)


def test_trees_are_independent_of_block_size_row_order_and_partitioning(
    spark, examples, grown
):
    with settings(spark, adaptive_coalescePartitions_initialPartitionNum=3):
        shuffled_df = examples.repartition(5).sortWithinPartitions("numbers")
        multi_block = Forests.grow(
            shuffled_df, "row_id", SMALL_FOREST_SETTINGS, block_rows=70
        )
    assert collect_sorted_splits(multi_block) == collect_sorted_splits(grown)


@pytest.fixture
def histogram_bytes(monkeypatch):
    """Record the size in bytes of each histogram shuffle."""
    sizes, original_meet = [], ForestTrainer._meet

    def record_size(self, *args, **parts):
        if "cells" in parts:
            sizes.append(
                parts["cells"].selectExpr("sum(length(keys) + length(sums))").first()[0]
            )
        return original_meet(self, *args, **parts)

    monkeypatch.setattr(ForestTrainer, "_meet", record_size)
    return sizes


def test_splits_on_rare_and_common_slots_without_shuffling_a_cell_per_slot(
    spark, histogram_bytes
):
    signal = "if(id % 10 = 0, 40, 0) + if(id % 1000 = 7, 200, 0)"
    targets = [f"{signal} + pmod(xxhash64({i}, id), 50) / 10" for i in range(33)]
    slots = F.expr("array(if(id % 10 = 0, 0, id % 1000), 1000 + id)")
    df = to_examples(spark.range(4000), ["id % 3"], targets).withColumn("slots", slots)
    multi_block = Forests.grow(df, "id", ForestSettings(2, 2), block_rows=2000)
    assert 0 < sum(histogram_bytes) < 4000 * 33 * 8 / 4
    top_nodes_df = multi_block.nodes().where("node <= 2").select("node", "slot")
    assert set(top_nodes_df.collect()) == {(1, 0), (2, 7)}
    assert collect_sorted_splits(multi_block) == collect_sorted_splits(
        Forests.grow(df, "id", ForestSettings(2, 2))
    )


def test_histogram_shuffle_for_deep_trees_is_smaller_than_input(spark, histogram_bytes):
    features = [f"pmod(xxhash64({i}, id), 100)" for i in range(8)]
    df = to_examples(spark.range(4000), features, [" + ".join(features)])
    multi_block = Forests.grow(df, "id", ForestSettings(trees=4), block_rows=3000)
    assert 0 < sum(histogram_bytes) < 4000 * 9 * 8
    splits = collect_sorted_splits(multi_block)
    assert max(split.node for split in splits).bit_length() == 10
    assert splits == collect_sorted_splits(
        Forests.grow(df, "id", ForestSettings(trees=4))
    )


def test_pruning_matches_training_with_smaller_settings(examples, grown):
    smaller = Forests.grow(examples, "row_id", ForestSettings(2, 2, min_leaf_rows=2))
    assert collect_sorted_splits(
        grown.pruned(trees=2, max_depth=2)
    ) == collect_sorted_splits(smaller)


def test_forests_too_large_to_broadcast_give_same_predictions(
    spark, examples, grown, monkeypatch, tmp_path
):
    scoring_df = examples.selectExpr(
        "* EXCEPT (forest)", "if(row_id < 0, 'new', forest) AS forest"
    )
    expected = index_rows_by_key(grown.predict(scoring_df), "row_id")
    assert all((row.prediction is None) == (key < 0) for key, row in expected.items())
    grown.save(str(tmp_path / "forests"))
    monkeypatch.setattr(forest, "MAX_BROADCAST_BYTES", 0)
    joined_df = Forests.load(spark, str(tmp_path / "forests")).predict(scoring_df)
    assert (
        "CoGroups" in get_physical_plan(joined_df)
        and index_rows_by_key(joined_df, "row_id") == expected
    )


def test_small_forest_splits_are_shuffled_only_for_scoring(
    spark, examples, monkeypatch
):
    def get_executed_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    plans, original_write = [], growth.write_down
    monkeypatch.setattr(
        growth,
        "write_down",
        lambda *args: plans.append(get_executed_plan(args[0])) or original_write(*args),
    )
    with settings(spark, autoBroadcastJoinThreshold=-1):
        forests = Forests.grow(examples, "row_id", ForestSettings(trees=20))
    assert "Exchange" not in plans[-1].partition("FlatMapGroupsInArrow")[0]

    monkeypatch.setattr(forest, "MAX_BROADCAST_BYTES", 0)
    scoring_df = to_examples(
        spark.range(20_000), ["rand(1)", "rand(2)", "rand(3)"], forest="'large'"
    )
    with settings(spark, autoBroadcastJoinThreshold=10_000):
        assert (
            get_executed_plan(forests.predict(scoring_df)).count(
                "Exchange hashpartitioning"
            )
            == 2
        )


def test_every_tree_has_a_root_when_trained_on_one_row(examples):
    nodes = Forests.grow(examples.limit(1), "row_id", ForestSettings(trees=20)).nodes()
    assert set(index_rows_by_key(nodes.where("samples > 0"), "tree", "node")) == {
        (n, 1) for n in range(20)
    }


@pytest.mark.parametrize(("input_share", "always"), [(1.0, True), (0.3, False)])
def test_all_roots_use_informative_feature_only_without_subsampling(
    spark, input_share, always
):
    df = to_examples(
        spark.range(200), ["id", "id % 2", "id % 5", "id % 4"], ["id div 100"]
    )
    stumps = Forests.grow(df, "id", ForestSettings(20, 1, input_share=input_share))
    assert (stumps.nodes().where("node = 1 AND input = 0").count() == 20) == always


def test_grouped_forests_learn_an_interaction_and_ignore_test_labels(spark):
    features = {
        name: f"pmod(xxhash64('{name}', id), 1000) / 1000"
        for name in ("a", "b", "noise")
    }
    targets = {"y": "if(a > 0.5 AND b > 0.35, 10, 0) * side", "z": "int(10 * b)"}
    df = spark.range(3000).select(
        "id", *aliased_columns(features, side="id % 2 * 2 - 1")
    )
    train_df = to_examples(df.where("id < 2000"), features, targets.values(), "side")
    forests = Forests.grow(train_df, "id", ForestSettings(trees=10, max_depth=4))
    scored_df = forests.predict(
        to_examples(df.where("id >= 2000"), features, forest="side")
    )
    pdf = scored_df.select(
        aliased_columns(targets, pred_y="prediction[0]", pred_z="prediction[1]")
    ).toPandas()
    for target in targets:
        assert ((pdf[f"pred_{target}"] - pdf[target]) ** 2).mean() < pdf[
            target
        ].var() / 5


def get_decision_path(nodes, tree, features):
    """Return the nodes a single row visits, from root to leaf."""
    path = [nodes[tree, 1]]
    while path[-1].gain is not None:
        path.append(
            nodes[tree, 2 * path[-1].node + int(goes_right(path[-1], features)[0])]
        )
    return path


@pytest.fixture(params=["broadcast", "joined"])
def either_way(request, grown, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(forest, "MAX_BROADCAST_BYTES", 0)
    return Forests(grown.splits)


def test_out_of_bag_predictions_exclude_trees_that_sampled_the_row(
    table, examples, either_way
):
    rows = table[:300]
    nodes = index_rows_by_key(
        either_way.nodes().where("forest = 'large'"), "tree", "node"
    )
    in_bag = [
        set(
            BinnedBlock(rows, SMALL_FOREST_SETTINGS).bootstrap(np.array([tree]))[0].rows
        )
        for tree in range(3)
    ]
    scored = index_rows_by_key(
        either_way.out_of_bag(examples, "row_id", SMALL_FOREST_SETTINGS.seed), "row_id"
    )
    for i, key in enumerate(rows["row_id"].to_pylist()):
        features = FeatureBatch.of(rows[i : i + 1])
        leaf_means = [
            get_decision_path(nodes, t, features)[-1].means
            for t in range(3)
            if i not in in_bag[t]
        ]
        expected = pytest.approx(np.mean(leaf_means, axis=0)) if leaf_means else None
        assert scored[key].prediction == expected
    assert 0 < len(set.intersection(*in_bag)) < 150


def test_empty_bootstrap_falls_back_to_all_rows_leaving_none_out_of_bag(examples):
    single_row_df = examples.orderBy("row_id").limit(1)
    forest_settings = ForestSettings(trees=20)
    scored_df = Forests.grow(single_row_df, "row_id", forest_settings).out_of_bag(
        single_row_df, "row_id", forest_settings.seed
    )
    assert [row.prediction for row in scored_df.collect()] == [None]


def test_contributions_follow_decision_paths_and_sum_to_prediction(
    table, examples, either_way
):
    nodes = index_rows_by_key(
        either_way.nodes().where("forest = 'large'"), "tree", "node"
    )
    explained = index_rows_by_key(
        either_way.predict(either_way.explain(examples)), "row_id"
    )
    for i, key in enumerate(table["row_id"][:300].to_pylist()):
        expected = np.zeros((5, 3))
        for tree in range(3):
            path = get_decision_path(nodes, tree, FeatureBatch.of(table[i : i + 1]))
            expected[0] += path[0].means
            for parent, child in zip(path, path[1:]):
                contribution_index = -1 if parent.input is None else 1 + parent.input
                expected[contribution_index] += np.subtract(child.means, parent.means)
        contributions = np.reshape(explained[key].contributions, (5, 3))
        assert np.allclose(contributions, expected / 3)
        assert np.allclose(contributions.sum(axis=0), explained[key].prediction)


def test_incremental_update_matches_reference_tree_traversal(table, examples):
    initial = Forests.grow(
        examples.where("row_id < 5e13"), "row_id", SMALL_FOREST_SETTINGS
    )
    updated = initial.absorb(
        examples.where("row_id >= 5e13"), "row_id", SMALL_FOREST_SETTINGS.seed
    )
    nodes = index_rows_by_key(updated.nodes(), "forest", "tree", "node")
    visited = set()

    def check_subtree(name, rows, tree, node_id, weights):
        node = nodes[name, tree, node_id]
        targets = to_matrix(rows["targets"])
        visited.add((name, tree, node_id))
        assert node.samples == weights.sum()
        assert node.means == pytest.approx(weights @ targets / weights.sum())
        if node.gain is not None:
            right_mask = goes_right(node, FeatureBatch.of(rows))
            check_subtree(name, rows, tree, 2 * node_id, weights * ~right_mask)
            check_subtree(name, rows, tree, 2 * node_id + 1, weights * right_mask)

    for name, rows in (("large", table[:300]), ("small", table[300:])):
        weights_by_tree = bootstrap_weights(
            SMALL_FOREST_SETTINGS.seed,
            np.arange(SMALL_FOREST_SETTINGS.trees),
            rows["row_id"].to_numpy(),
        )
        for tree, weights in enumerate(weights_by_tree):
            check_subtree(name, rows, tree, 1, weights)
    assert visited == set(nodes)
    splits = [
        set(f.splits.drop("left_sums", "right_sums").collect())
        for f in (initial, updated)
    ]
    assert splits[0] == splits[1]


def test_multi_block_update_with_training_rows_doubles_every_sum(
    examples, grown, monkeypatch
):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 70)
    unmatched_df = examples.drop("forest").selectExpr("*", "'unknown' AS forest")
    updated = grown.absorb(
        examples.unionByName(unmatched_df), "row_id", SMALL_FOREST_SETTINGS.seed
    )
    initial_sums, updated_sums = (
        [s.left_sums + s.right_sums for s in collect_sorted_splits(f)]
        for f in (grown, updated)
    )
    assert np.array(updated_sums) == pytest.approx(2 * np.array(initial_sums))
    assert collect_sorted_splits(
        grown.absorb(examples.limit(0), "row_id", SMALL_FOREST_SETTINGS.seed)
    ) == collect_sorted_splits(grown)
