import pytest
from pyspark.sql import functions as F

from hoopline.operators import matchups, players
from hoopline.plans.game_buckets import GameBuckets
from hoopline.sources.dataset import Dataset
from hoopline.sources.scratch import scratch_database
from tests.compare import assert_dataframes_equal, get_physical_plan, settings


@pytest.fixture
def data(spark, hostile_tables):
    return Dataset(spark, hostile_tables)


@pytest.fixture
def prefix(spark):
    with scratch_database(spark) as database:
        yield f"{database}."


def pair_bucketed_with_unbucketed(buckets, team_games, player_games):
    return [
        (buckets.matchups(2025), matchups.matchups(team_games, 2025)),
        (
            buckets.lines_with_opponents(),
            players.with_opponent(player_games, team_games),
        ),
        (buckets.recaps(), players.game_recaps(team_games, player_games)),
    ]


def test_bucketed_matchup_and_opponent_joins_avoid_shuffle(
    spark, data, prefix, tmp_path
):
    GameBuckets.write(
        data.team_games, data.player_games, prefix, str(tmp_path), buckets=3
    )
    buckets = GameBuckets.open(spark, prefix)
    assert len(buckets.player_games.inputFiles()) == 3
    with settings(spark, autoBroadcastJoinThreshold=-1):
        for bucketed_df, unbucketed_df in pair_bucketed_with_unbucketed(
            buckets, data.team_games, data.player_games
        ):
            assert "Exchange" not in get_physical_plan(
                bucketed_df
            ) and "Exchange" in get_physical_plan(unbucketed_df)
            assert_dataframes_equal(bucketed_df, unbucketed_df)


def test_skewed_game_is_excluded_from_buckets_but_included_in_results(
    data, prefix, tmp_path
):
    hot_game_id = matchups.matchups(data.team_games).first().game_id
    skewed_df = data.player_games.withColumn("game_id", F.lit(hot_game_id).cast("long"))
    player_games = data.player_games.union(skewed_df)
    buckets = GameBuckets.write(
        data.team_games, player_games, prefix, str(tmp_path), 3, skewed_df.count()
    )
    assert buckets.player_games.filter(f"game_id = {hot_game_id}").isEmpty()
    assert buckets.team_games_crowded.count() == 2
    for bucketed_df, unbucketed_df in pair_bucketed_with_unbucketed(
        buckets, data.team_games, player_games
    ):
        assert_dataframes_equal(bucketed_df, unbucketed_df)
