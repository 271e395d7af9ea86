"""Tests for skew handling and query plan efficiency, including a hot key with a third of the rows."""

import random
from collections import defaultdict
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoopline.operators import boxes, form, history, joins, players, schedule
from hoopline.operators.history import WindowFrame, with_rolling_sums
from hoopline.operators.joins import find_new_rows, skew_join
from hoopline.operators.matchups import matchups
from hoopline.schemas import PLAYER_GAMES
from hoopline.sources.dataset import Dataset
from hoopline.sources.feeds import ODDS, TEAM_BOX
from tests.builders import box, event, create_df, line, make_odds_response
from tests.compare import (
    assert_matches_sql,
    metric,
    get_physical_plan,
    settings,
    get_queries_with_sql,
)

WINDOW_FRAMES = {
    "with": WindowFrame.last(5, include_current=True),
    "prior": WindowFrame.last(10, include_current=False),
}


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 0, all on the same day."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 1000) AS key",
        "if(id % 3 = 0, 1, id % 7) AS day",
        "id",
    )


@pytest.mark.parametrize("task_rows", [None, 1, 60, 900])
def test_rolling_sums_match_brute_force_for_any_partition_size(spark, task_rows):
    rng = random.Random(5)
    keys = ["hot"] * 2500 + ["warm"] * 400 + ["ten"] * 10 + ["eleven"] * 11 + ["one"]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(keys))
    rows = [
        {
            "key": key,
            "day": rng.choice([1, 2, 2, 2, 9]),
            "id": id_,
            "x": rng.randint(-9, 99),
        }
        for key, id_ in zip(keys, ids)
    ]
    rows_by_key, expected = defaultdict(list), {}
    for row in sorted(rows, key=lambda row: (row["day"], row["id"])):
        rows_by_key[row["key"]].append(row)
    for group in rows_by_key.values():
        values = [row["x"] for row in group]
        for i, row in enumerate(group):
            inclusive = values[max(0, i - 4) : i + 1]
            prior = values[max(0, i - 10) : i]
            aggregates = (
                len(inclusive),
                sum(inclusive),
                len(prior),
                sum(prior) if prior else None,
            )
            expected[row["id"]] = (*row.values(), i, len(group) - 1 - i, *aggregates)

    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    result = with_rolling_sums(
        df, "key", ["day", "id"], WINDOW_FRAMES, ["x"], task_rows
    ).collect()
    assert len(result) == len(rows)
    assert {row.id: tuple(row) for row in result} == expected


def test_rolling_sums_spread_hot_key_across_partitions(spark):
    num_rows = 120_000
    with settings(spark, adaptive_coalescePartitions_enabled=False):
        result_df = with_rolling_sums(
            make_skewed_df(spark, num_rows), "key", ["day", "id"], WINDOW_FRAMES, ["id"]
        )
        partition_counts = (
            result_df.groupBy(F.spark_partition_id()).agg(F.count("with_id")).collect()
        )
    assert sum(row[1] for row in partition_counts) == num_rows
    assert max(row[1] for row in partition_counts) < num_rows / 4


@pytest.mark.parametrize(
    "name",
    [
        "team_rolling_stats",
        "pregame_matchups",
        "player_trend_history",
        "feature_matrix",
    ],
)
def test_splitting_window_partitions_preserves_query_results(
    spark, hostile_tables, monkeypatch, name
):
    monkeypatch.setattr(history, "SHORT_HISTORY_ROWS", 1)
    monkeypatch.setattr(history, "parallelism", lambda _: 50)
    query, reference_sql = get_queries_with_sql()[name]
    result_df = query(spark, hostile_tables)
    assert "_piece" in get_physical_plan(result_df)
    assert_matches_sql(result_df, hostile_tables, reference_sql)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_games",
        "ingest_players",
        "pending_games",
        "replay_game_loads",
        "odds_prices",
    ],
)
def test_loads_match_sql_when_bloom_filter_is_saturated(
    spark, hostile_tables, monkeypatch, name
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", 1)
    query, reference_sql = get_queries_with_sql()[name]
    with settings(spark, autoBroadcastJoinThreshold=-1):
        assert_matches_sql(query(spark, hostile_tables), hostile_tables, reference_sql)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = make_skewed_df(spark, 120_000)
    small_thresholds = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive_advisoryPartitionSizeInBytes": "20k",
        "adaptive_skewJoin_skewedPartitionThresholdInBytes": "20k",
        "adaptive_skewJoin_skewedPartitionFactor": "1.5",
    }
    with settings(spark, **small_thresholds):
        joined_df = skew_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
        assert len(totals_df.collect()) == 1001
    assert "skew=true" in get_physical_plan(totals_df)


def test_small_load_does_not_shuffle_stored_table(spark):
    incoming_df = spark.range(9_999_990, 10_000_005)
    new_df = find_new_rows(incoming_df, spark.range(10_000_000), ["id"])
    assert sorted(row.id for row in new_df.collect()) == list(
        range(10_000_000, 10_000_005)
    )
    semi_joins = [
        node for node in get_physical_plan(new_df).splitlines() if "LeftSemi" in node
    ]
    assert semi_joins and all("BroadcastHashJoin" in node for node in semi_joins)


def test_prefilter_pushes_game_id_range_down_to_scan(spark, sample_tables):
    stored_df = Dataset(spark, sample_tables).player_games
    with settings(spark, maxMetadataStringLength=10_000):
        plan = get_physical_plan(
            joins.prefilter_by_games(stored_df, spark.range(70, 80).toDF("game_id"))
        )
    assert "GreaterThanOrEqual(game_id,70), LessThanOrEqual(game_id,79)" in plan


@pytest.mark.parametrize("compacted", [False, True])
def test_prefilter_skips_files_between_distant_pending_games(spark, store, compacted):
    single_row_df = create_df(spark, PLAYER_GAMES, [line(1, 0)])
    player_games_df = single_row_df.withColumn(
        "game_id", F.explode(F.sequence(F.lit(1), F.lit(40_000)))
    )
    with settings(spark, adaptive_coalescePartitions_enabled=False):
        store.player_games.create(player_games_df.repartition(8))
        if compacted:
            store.player_games.append(single_row_df)
            store.player_games.compact()
    pending_df = spark.sql("VALUES 3L, 39990L AS t(game_id)")
    filtered_df = joins.prefilter_by_games(store.player_games.read(), pending_df)
    assert sorted(row.game_id for row in filtered_df.collect()) == [3, 39_990]
    assert len(store.player_games.read().inputFiles()) == 8
    assert metric(filtered_df, "FileScan", "numOutputRows") < 3 * 40_000 / 8


@pytest.mark.parametrize("unanswered", [0, 3_000_000])
def test_parses_only_pending_box_scores_for_any_backlog_size(spark, unanswered):
    feed_df = create_df(spark, TEAM_BOX, [box(game_id, []) for game_id in range(2000)])
    pending_df = spark.range(-unanswered, 50).toDF("game_id")
    current_df = boxes.get_current_boxes(feed_df, TEAM_BOX, pending_df)
    assert {row.game_id for row in current_df.collect()} >= set(range(50))
    assert 50 <= metric(current_df, "Generate", "numOutputRows") <= 52
    assert metric(current_df, "BroadcastExchange", "numOutputRows") <= joins.BLOOM_WORDS


def test_range_filter_keeps_all_sparse_game_ids(spark):
    games_df = spark.range(20_000).selectExpr("xxhash64(id) AS game_id")
    assert joins.filter_by_game_ranges(games_df, games_df).count() == 20_000


def test_recent_rows_are_limited_before_shuffle(spark, sample_tables):
    dataset = Dataset(spark, sample_tables)
    trends_df = players.player_trends(
        dataset.player_games, matchups(dataset.team_games), date(2026, 3, 31)
    )
    assert ", 10, Partial" in get_physical_plan(trends_df)
    plan = get_physical_plan(form.team_form(dataset.team_games))
    assert (
        ", 5, Partial" in plan
        and plan.count("Exchange") == 1
        and "turnovers" not in plan
    )


def test_get_fixtures_pushes_down_date_filter_and_parses_json_once(
    spark, sample_tables
):
    feed_df = Dataset(spark, sample_tables).schedule_feed
    with settings(spark, maxMetadataStringLength=10_000):
        plan = get_physical_plan(schedule.get_fixtures(feed_df, date(2026, 3, 31)))
    assert "GreaterThanOrEqual(feed_date,2026-03-31)" in plan
    assert "LessThanOrEqual(feed_date,2026-04-01)" in plan
    assert plan.count("from_json") == 1
