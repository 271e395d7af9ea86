"""Team rows and player stat lines as bucketed catalog tables, for per-game processing.

Both tables are bucketed identically by `game_id`. Pairing a game's sides, joining stat lines to
their opponents and aggregating by game then need no shuffle, here or in external SQL queries.

Each bucket is read by one task, so the few games that are too large for a task are stored in
separate `_crowded` tables and processed by skew-aware operators that can split them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hoopline.operators import matchups, players
from hoopline.operators.joins import JoinFunction, skew_join, union_all
from hoopline.session import parallelism, run_concurrently
from hoopline.sources import catalog
from hoopline.sources.scratch import materialize

# A game is treated as skewed if its team rows and stat lines together exceed this count.
MAX_GAME_ROWS = 100_000

TABLES = ("team_games", "player_games", "team_games_crowded", "player_games_crowded")

# The partition column of tables maintained by `bucket_upkeep`.
PART = "part"


@dataclass(frozen=True)
class GameBuckets:
    """The set of `TABLES` that share a table name prefix."""

    team_games: DataFrame
    player_games: DataFrame
    team_games_crowded: DataFrame
    player_games_crowded: DataFrame

    @classmethod
    def write(
        cls,
        team_games: DataFrame,
        player_games: DataFrame,
        prefix: str,
        root: str,
        buckets: int | None = None,
        max_game_rows: int = MAX_GAME_ROWS,
    ) -> GameBuckets:
        """Overwrite the tables, writing their files under `root`. This shuffles each row once.

        `buckets` defaults to the number of shuffle partitions.
        """
        spark = team_games.sparkSession
        buckets = buckets or parallelism(spark)
        skewed_games = materialize(
            find_skewed_games(team_games, player_games, max_game_rows), "crowded"
        )

        def write_table(name: str, df: DataFrame) -> None:
            for suffix, writer in build_bucket_writers(
                df, skewed_games, buckets
            ).items():
                catalog.publish_layout(spark, writer, prefix + name + suffix, root)

        tables = zip(TABLES, (team_games, player_games))
        run_concurrently(spark, [partial(write_table, name, df) for name, df in tables])
        return cls.open(spark, prefix)

    @classmethod
    def open(cls, spark: SparkSession, prefix: str) -> GameBuckets:
        return cls(*(spark.table(prefix + name).drop(PART) for name in TABLES))

    def matchups(self, season: int | None = None) -> DataFrame:
        return self.by_game(
            lambda team_games, lines, join_fn: matchups.matchups(team_games, season)
        )

    def lines_with_opponents(self) -> DataFrame:
        return self.by_game(
            lambda team_games, lines, join_fn: players.with_opponent(
                lines, team_games, join_fn
            )
        )

    def recaps(self) -> DataFrame:
        return self.by_game(players.game_recaps)

    def by_game(
        self, transform: Callable[[DataFrame, DataFrame, JoinFunction], DataFrame]
    ) -> DataFrame:
        """Apply `transform(team_games, player_games, join_fn)` to the bucketed and skewed tables.

        The results are unioned, so `transform` must process each game independently.
        """
        result_dfs = [
            transform(
                self.team_games, self.player_games, lambda df, *args: df.join(*args)
            )
        ]
        skewed_dfs = (self.team_games_crowded, self.player_games_crowded)
        if not all(df.isEmpty() for df in skewed_dfs):
            result_dfs.append(transform(*skewed_dfs, skew_join))
        return union_all(result_dfs)


def find_skewed_games(
    team_games: DataFrame, player_games: DataFrame, max_game_rows: int
) -> DataFrame:
    game_ids_df = team_games.select("game_id").union(player_games.select("game_id"))
    return (
        game_ids_df.groupBy("game_id")
        .count()
        .filter(f"count > {max_game_rows:d}")
        .select("game_id")
    )


def build_bucket_writers(
    df: DataFrame, skewed_games: DataFrame, buckets: int
) -> dict[str, DataFrameWriter]:
    """Return writers for the non-skewed and skewed games, keyed by table name suffix."""
    non_skewed_df, skewed_df = (
        skew_join(df, skewed_games, ["game_id"], how) for how in ("anti", "semi")
    )
    # Bucketing and repartitioning use the same hash, so each task writes one file.
    bucketed_writer = non_skewed_df.repartition(buckets, "game_id").write.bucketBy(
        buckets, "game_id"
    )
    return {"": bucketed_writer.sortBy("game_id"), "_crowded": skewed_df.write}
