"""Test that bucketed table updates match the store and write only changed partitions."""

from datetime import date

import pytest

from hoopline.operators import players
from hoopline.plans.bucket_upkeep import update_buckets
from hoopline.plans.game_buckets import TABLES
from hoopline.schemas import PLAYER_GAMES, TEAM_GAMES
from hoopline.sources.scratch import scratch_database
from tests import builders as make
from tests.builders import create_df
from tests.compare import assert_dataframes_equal, get_physical_plan, settings


def make_numbered_game(game_id, **stats):
    return make.make_game_rows(game_id, date(2026, 1, game_id), "AAA", "BBB", **stats)


def lines(game_id, player_ids):
    return [make.line(player_id, game_id, points=player_id) for player_id in player_ids]


class BucketedGamesFixture:
    """Bucketed tables for games 1-4, two player rows each. Games over six rows count as skewed."""

    def __init__(self, store, database):
        self.store = store
        self.spark = store.spark
        self.prefix = f"{database}."
        self.files = set()
        self.append(
            TEAM_GAMES, [row for n in range(1, 5) for row in make_numbered_game(n)]
        )
        self.append(
            PLAYER_GAMES, [row for n in range(1, 5) for row in lines(n, [1, 2])]
        )
        assert self.update(buckets=2) == {"team_games": "base", "player_games": "base"}

    def append(self, spec, rows):
        self.store.table(spec).append(create_df(self.spark, spec, rows))

    def update(self, buckets=None):
        """Update the tables, check them against the store and return {table: partition written}."""
        root = f"{self.store.root}/buckets"
        self.tables = update_buckets(
            self.store, self.prefix, root, buckets, max_game_rows=6
        )
        for name in TABLES[:2]:
            actual_df = getattr(self.tables, name).unionByName(
                getattr(self.tables, f"{name}_crowded")
            )
            assert_dataframes_equal(
                actual_df, getattr(self.store, name).read().drop("player_imported")
            )
        file_queries = (
            f"SELECT '{t}', part, _metadata.file_path FROM {self.prefix}{t}"
            for t in TABLES
        )
        new_files = (
            set(self.spark.sql(" UNION ALL ".join(file_queries)).collect()) - self.files
        )
        self.files |= new_files
        return {table: partition for table, partition, _ in new_files}


@pytest.fixture
def bucketed(spark, store):
    with scratch_database(spark) as database:
        yield BucketedGamesFixture(store, database)


def test_appends_skip_base_rewrite_and_join_without_shuffle(spark, store, bucketed):
    assert bucketed.update() == {}
    bucketed.append(TEAM_GAMES, make_numbered_game(5))
    bucketed.append(PLAYER_GAMES, [*lines(5, [1]), *lines(1, [3])])
    assert bucketed.update() == {"team_games": "recent", "player_games": "recent"}
    bucketed.append(PLAYER_GAMES, lines(5, [2]))
    assert bucketed.update() == {"player_games": "recent"}
    with settings(spark, autoBroadcastJoinThreshold=-1):
        recaps_df = bucketed.tables.recaps()
        assert "Exchange" not in get_physical_plan(recaps_df)
        source_dfs = (store.team_games.read(), store.player_games.read())
        assert_dataframes_equal(recaps_df, players.game_recaps(*source_dfs))

    # Incremental writes would total 2 + 3 + 4 rows, exceeding the 8-row base, so it is rebuilt.
    bucketed.append(PLAYER_GAMES, lines(5, [3]))
    assert bucketed.update() == {"player_games": "base"}


def test_upsert_or_compaction_rebuilds_only_affected_table(spark, store, bucketed):
    store.team_games.upsert(create_df(spark, TEAM_GAMES, make_numbered_game(2, fgm=77)))
    bucketed.append(PLAYER_GAMES, lines(2, [3]))
    assert bucketed.update() == {"team_games": "base", "player_games": "recent"}
    store.player_games.compact()
    assert bucketed.update() == {"player_games": "base"}
    assert bucketed.update(buckets=3) == {"team_games": "base", "player_games": "base"}


def test_newly_skewed_game_routes_existing_and_new_rows_to_skew_tables(bucketed):
    bucketed.append(PLAYER_GAMES, lines(3, [3, 4, 5]))
    assert bucketed.update() == dict.fromkeys(TABLES, "base")
    bucketed.append(PLAYER_GAMES, lines(3, [6]))
    assert bucketed.update() == {"player_games_crowded": "recent"}
    assert bucketed.tables.player_games_crowded.count() == 6
    assert bucketed.tables.team_games_crowded.count() == 2
