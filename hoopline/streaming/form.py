"""Streaming jobs that incrementally update team and player form.

Each stored form row includes the recent games it was computed from. Each micro-batch is merged with
that state for the affected teams or players and re-ranked by date. Late rows are therefore ordered
correctly, duplicates have no effect, and the state per key stays bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopline.functions.sql import descending, aliased_columns
from hoopline.operators import form, players
from hoopline.operators.joins import filter_by_game_ranges
from hoopline.plans.form_table import TEAM_FORM
from hoopline.schemas import PLAYER_GAMES, TEAM_GAMES, TableSpec, to_ddl
from hoopline.session import session_defaults
from hoopline.settings import LONG_TREND_GAMES
from hoopline.sources.parquet_table import ParquetTable
from hoopline.sources.store import Store
from hoopline.streaming.runner import for_each_batch

_GAME_COLUMNS = {
    name: TEAM_GAMES.columns[name] for name in (*form.GAME_ORDER, *form.FORM_MEASURES)
}
_LINE_COLUMNS = {"game_date": "DATE"} | {
    name: sql_type
    for name, sql_type in PLAYER_GAMES.columns.items()
    if name != "player_id"
}
_PLAYER_MEANS = (
    "avg_pts_short",
    "avg_pts_long",
    "pts_change",
    "avg_pra_short",
    "avg_pra_long",
)

# The player form steps share shuffles and sorts, but skewed games must still be split. Object hash
# aggregation is disabled because it would re-sort rows that are already sorted by player.
_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.useObjectHashAggregateExec": "false",
}

LIVE_TEAM_FORM = TableSpec(
    "live_team_form",
    {**TEAM_FORM.columns, "recent": f"ARRAY<STRUCT<{to_ddl(_GAME_COLUMNS)}>>"},
    key=("team_code",),
)
LIVE_PLAYER_FORM = TableSpec(
    "live_player_form",
    {
        "player_id": "BIGINT",
        "last_game_id": "BIGINT",
        "team_code": "STRING",
        "games": "INT",
        **dict.fromkeys(_PLAYER_MEANS, "DOUBLE"),
        "recent": f"ARRAY<STRUCT<{to_ddl(_LINE_COLUMNS)}>>",
    },
    key=("player_id",),
)


def start_team_form(
    store: Store, team_games: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep `live_team_form` up to date from a stream of team rows."""
    table = store.table(LIVE_TEAM_FORM)

    def merge_batch(batch_df: DataFrame) -> None:
        combined_games = _union_with_state(
            batch_df.select("team_code", *_GAME_COLUMNS), table
        )
        games = form.get_recent_games(
            combined_games.dropDuplicates(list(TEAM_GAMES.key))
        )
        aggregates = aliased_columns(
            form.form_aggregates(), recent=_collect_state_sql(_GAME_COLUMNS)
        )
        table.upsert(games.groupBy("team_code").agg(*aggregates))

    return for_each_batch(
        team_games, store, table.spec.name, merge_batch, every, stateful=False
    )


def start_player_form(
    store: Store, player_games: DataFrame, games: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep `live_player_form` up to date from a stream of player stat lines.

    Only lines matching `games`, a static table of game IDs and dates, are included. Duplicates for
    a player and game resolve to the maximum row, regardless of arrival order.
    """
    table = store.table(LIVE_PLAYER_FORM)
    trend_exprs = players.build_trend_aggregates()

    def merge_batch(batch_df: DataFrame) -> None:
        dated_lines = players.join_game_dates(
            filter_by_game_ranges(batch_df, games), games, DataFrame.join
        )
        combined_lines = _union_with_state(
            _deduplicate_player_games(dated_lines), table
        )
        aggregates = aliased_columns(
            {name: trend_exprs[name] for name in ("team_code", *_PLAYER_MEANS)},
            last_game_id="max(game_id) FILTER (WHERE game_rank = 1)",
            games="count(*)",
            recent=_collect_state_sql(_LINE_COLUMNS),
        )
        recent_lines = players.deduplicate_lines(_filter_recent_games(combined_lines))
        table.upsert(recent_lines.groupBy("player_id").agg(*aggregates))

    with session_defaults(player_games.sparkSession, _SKEW_JOIN_SETTINGS):
        return for_each_batch(
            player_games, store, table.spec.name, merge_batch, every, stateful=False
        )


def _deduplicate_player_games(dated_lines: DataFrame) -> DataFrame:
    """Keep the maximum stat line per player and game, reusing the partitioning of the game join.

    Unlike a window, an aggregate retains its map-side step when Spark splits a skewed game.
    """
    max_line_expr = f"max(struct({', '.join(PLAYER_GAMES.value_columns)}, game_date))"
    key = PLAYER_GAMES.key
    return (
        dated_lines.groupBy(*key)
        .agg(*aliased_columns(line=max_line_expr))
        .select(*key, "line.*")
    )


def _filter_recent_games(combined_lines: DataFrame) -> DataFrame:
    """Return stat lines for each player's latest games with `game_rank`, partitioned by player.

    `combined_lines` has at most two rows per player and game: one new and one from stored state.
    """
    recent_lines = players.get_recent_lines(combined_lines, 2 * LONG_TREND_GAMES).drop(
        "game_rank"
    )
    window = f"PARTITION BY player_id ORDER BY {', '.join(descending(form.GAME_ORDER))}"
    ranked = recent_lines.selectExpr("*", f"dense_rank() OVER ({window}) AS game_rank")
    return ranked.filter(f"game_rank <= {LONG_TREND_GAMES}")


def _collect_state_sql(columns: Sequence[str]) -> str:
    return f"collect_list(struct({', '.join(columns)}))"


def _union_with_state(batch_df: DataFrame, table: ParquetTable) -> DataFrame:
    """Union the micro-batch with the recent games stored in `table` for the same keys."""
    key = table.spec.key
    return batch_df.unionByName(
        table.read(batch_df.select(*key)).selectExpr(*key, "inline(recent)")
    )
