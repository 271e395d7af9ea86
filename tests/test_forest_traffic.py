"""Tests for shuffle volume when training a forest on multiple blocks."""

import pytest
from pyspark.sql import functions as F

from hoopline.models import growth
from hoopline.models.forest import Forests, ForestSettings, to_examples
from hoopline.models.growth import ForestTrainer
from tests.compare import settings

FEATURE_EXPRESSIONS = [f"pmod(xxhash64({i}, id), 1000)" for i in range(4)]


def examples(spark, num_rows, forest="''"):
    return to_examples(
        spark.range(num_rows),
        FEATURE_EXPRESSIONS,
        [" + ".join(FEATURE_EXPRESSIONS)],
        forest,
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record every DataFrame shuffled by `ForestTrainer._meet`."""
    shuffled_dfs = []
    original_meet = ForestTrainer._meet

    def record_inputs(self, *args, **parts):
        shuffled_dfs.extend(parts.values())
        return original_meet(self, *args, **parts)

    monkeypatch.setattr(ForestTrainer, "_meet", record_inputs)
    return shuffled_dfs


def test_stored_blocks_are_not_reshuffled_per_level(spark, shuffled):
    Forests.grow(examples(spark, 2000), "id", ForestSettings(2, 3), block_rows=700)
    block_dfs = [df for df in shuffled if {"block", "packed"} <= set(df.columns)]
    assert [row.block for df in block_dfs for row in df.select("block").collect()] == [
        0
    ]


def test_histograms_are_shuffled_per_task_not_per_block(spark, shuffled):
    with settings(spark, files_minPartitionNum=1):
        Forests.grow(examples(spark, 2000), "id", ForestSettings(3, 1), block_rows=100)
        assert [df.count() for df in shuffled if "keys" in df.columns] == [3]


def test_small_file_splits_do_not_increase_histogram_count(spark, shuffled):
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, files_maxPartitionBytes=1 << 20):
        Forests.grow(
            examples(spark, 400 * cores), "id", ForestSettings(3, 1), block_rows=100
        )
        (histogram_count,) = [df.count() for df in shuffled if "keys" in df.columns]
    assert histogram_count == 3 * cores


def test_task_emits_one_histogram_per_tree_with_interleaved_forests(spark, shuffled):
    train_df = examples(spark, 3000, forest="id % 3")
    with settings(spark, files_minPartitionNum=1, files_maxPartitionBytes=1 << 30):
        Forests.grow(train_df, "id", ForestSettings(2, 1), block_rows=100)
        assert [df.count() for df in shuffled if "keys" in df.columns] == [3 * 2]


def test_profiling_shuffles_only_the_binning_sample(spark, monkeypatch):
    plans = {}
    original_materialize = growth.materialize

    def record_plan(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return original_materialize(df, label)

    monkeypatch.setattr(growth, "materialize", record_plan)
    with settings(spark, autoBroadcastJoinThreshold=20_000):
        Forests.grow(examples(spark, 50_000), "id", ForestSettings(1, 1))
    assert plans["forest-profiles"].count("Exchange hashpartitioning") == 1


def test_multi_block_task_aggregates_forests_and_slots_separately(spark):
    slots = F.expr("array(id % 3, 3 + id % 499)")
    train_df = examples(spark, 2000, forest="id % 2").withColumn("slots", slots)
    train_df = train_df.withColumn(
        "targets", F.expr("array(targets[0], if(id % 499 = 7, 9e3, 0))")
    )
    with settings(spark, files_minPartitionNum=1):
        multi_block = Forests.grow(train_df, "id", ForestSettings(4, 3), block_rows=400)
    single_block = Forests.grow(train_df, "id", ForestSettings(4, 3))
    assert not single_block.nodes().filter("slot = 10").isEmpty()
    assert sorted(multi_block.splits.collect()) == sorted(single_block.splits.collect())
