"""Tests for shuffle volume and irregular stat lines in the player form stream."""

from datetime import date

import pytest

from hoopline.schemas import PLAYER_GAMES, TEAM_GAMES
from hoopline.sources.parquet_table import ParquetTable
from hoopline.streaming import form
from hoopline.streaming.replay import replay
from tests import builders as make
from tests.builders import index_rows_by_key, create_df
from tests.compare import metric, get_physical_plan, settings
from tests.test_streaming import FileStreamSource


def make_games_df(spark, game_ids):
    """Build a games DataFrame in which higher IDs have earlier dates."""
    rows = [make.make_team_row(n, "AAA", 1, date(2026, 1, 31 - n)) for n in game_ids]
    return create_df(spark, TEAM_GAMES, rows).select("game_id", "game_date")


def count_shuffled_player_rows(df):
    return metric(df, "Exchange", "shuffleRecordsWritten", carrying="last_name")


@pytest.fixture
def merges(monkeypatch):
    """Execute and record each micro-batch's upsert DataFrame without writing it."""
    upsert_dfs = []

    def record_upsert(_, df):
        df.collect()
        upsert_dfs.append(df)

    monkeypatch.setattr(ParquetTable, "upsert", record_upsert)
    return upsert_dfs


def test_player_rows_are_shuffled_twice_after_dropping_out_of_range_games(
    spark, store, merges
):
    source = FileStreamSource(store, PLAYER_GAMES)
    source.deliver(
        *(make.line(player, game) for player in range(20) for game in (1, 2, 9000))
    )
    with settings(spark, autoBroadcastJoinThreshold=-1):
        original_conf = spark.conf.getAll
        form.start_player_form(
            store, source.stream, make_games_df(spark, [1, 2])
        ).awaitTermination()
        assert spark.conf.getAll == original_conf
    assert [count_shuffled_player_rows(df) for df in merges] == [2 * 40]


def test_hot_player_game_key_uses_skew_join_and_is_deduplicated(spark, store, merges):
    ids_df = spark.range(0, 40_000, 1, 8)
    skewed_df = ids_df.selectExpr("1 + id div 39990 AS game_id", "int(id) AS points")
    player_games_df = skewed_df.crossJoin(
        create_df(spark, PLAYER_GAMES, [make.line(7, 1)]).drop(*skewed_df.columns)
    )
    games_df = make_games_df(spark, [1, 2])
    skew_conf = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive_advisoryPartitionSizeInBytes": "20k",
        "adaptive_skewJoin_skewedPartitionThresholdInBytes": "20k",
    }

    def start_query(stream):
        with settings(spark, **skew_conf):
            return form.start_player_form(store, stream, games_df)

    replay(start_query, player_games_df, deliveries=1)
    (upsert_df,) = merges
    assert "skew=true" in get_physical_plan(upsert_df)
    assert 40_000 < count_shuffled_player_rows(upsert_df) < 40_100
    assert [(row.games, row.avg_pts_long) for row in upsert_df.collect()] == [
        (2, 39_994)
    ]


def test_duplicate_and_incomplete_rows_resolve_to_max_row(spark, store):
    source = FileStreamSource(store, PLAYER_GAMES)
    games_df = make_games_df(spark, [*range(1, 26), 3])

    def process_batch(*rows):
        source.deliver(*rows)
        form.start_player_form(store, source.stream, games_df).awaitTermination()

    season_rows = [make.line(1, game, points=game) for game in range(1, 26)]
    process_batch(
        *season_rows, *season_rows[:1] * 30, make.line(2, 1, first_name=None, points=50)
    )
    process_batch()
    process_batch(
        *season_rows[1:],
        make.line(1, 1, points=0),
        make.line(1, 2, "ZZZ", points=32),
        make.line(2, 1, "BBB", points=4),
        make.line(2, 2, points=None),
        make.line(3, None),
        *(make.line(None, 5, points=points) for points in (6, 8)),
    )
    stored = index_rows_by_key(store.table(form.LIVE_PLAYER_FORM).read(), "player_id")
    columns = ("last_game_id", "team_code", "games", "avg_pts_short", "avg_pts_long")
    assert {
        player: tuple(row[name] for name in columns) for player, row in stored.items()
    } == {
        1: (1, "AAA", 10, 12, 8.5),
        2: (1, "BBB", 2, 2, 2),
        None: (5, "AAA", 1, 8, 8),
    }


def test_player_form_is_empty_without_games(spark, store):
    source = FileStreamSource(store, PLAYER_GAMES)
    source.deliver(make.line(1, 1))
    form.start_player_form(
        store, source.stream, make_games_df(spark, [])
    ).awaitTermination()
    assert store.table(form.LIVE_PLAYER_FORM).read().isEmpty()
