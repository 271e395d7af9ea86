"""Team form: per-game averages and shooting percentages over a team's most recent games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.numbers import rounded_ratio
from hoopline.functions.sql import descending, aliased_columns
from hoopline.functions.times import date_literal
from hoopline.operators.history import WindowFrame, with_rolling_sums
from hoopline.operators.joins import filter_by_games, skew_join, union_all
from hoopline.operators.ranking import top_n_per_key
from hoopline.schemas import SIDES
from hoopline.settings import FORM_GAMES
from hoopline.sources.scratch import materialize

# Chronological sort key; for games on the same date, the higher id is treated as later.
GAME_ORDER = ("game_date", "game_id")

# The statistics used as model features for each side, in feature order.
FORM_STATS = (
    "tot_reb",
    "fgm",
    "fga",
    "fgp",
    "tpm",
    "tpa",
    "tpp",
    "ftm",
    "fta",
    "ftp",
    "assists",
)
FORM_COLUMNS = tuple(f"avg_{stat}" for stat in FORM_STATS)
SIDE_FORM_COLUMNS = tuple(
    f"{side}_{column}" for side in SIDES for column in FORM_COLUMNS
)

# Maps each shooting percentage to its (made, attempted) columns.
SHOOTING_PERCENTAGE_STATS = {
    "fgp": ("fgm", "fga"),
    "tpp": ("tpm", "tpa"),
    "ftp": ("ftm", "fta"),
}

# The team_games columns that are summed to compute form.
FORM_MEASURES = (
    "points",
    *(stat for stat in FORM_STATS if stat not in SHOOTING_PERCENTAGE_STATS),
)


def average(
    stat: str,
    sum_template: str = "sum({})",
    games: str = "count(*)",
    percent: bool = True,
) -> str:
    """Build the SQL for one form statistic from `sum_template` and the count expression `games`.

    Counting stats are averaged to four decimal places. Shooting stats are total made over total
    attempts, never a mean of percentages: a percentage to two decimal places if `percent`,
    otherwise an unrounded fraction.
    """
    if stat not in SHOOTING_PERCENTAGE_STATS:
        return rounded_ratio(sum_template.format(stat), games, 4)
    made, attempts = map(sum_template.format, SHOOTING_PERCENTAGE_STATS[stat])
    if percent:
        return rounded_ratio(f"100 * {made}", attempts, 2)
    return f"try_divide({made}, {attempts})"


def _build_average_exprs(
    sum_template: str, games: str, percent: bool = True
) -> dict[str, str]:
    stats = {"avg_pts": "points", **dict(zip(FORM_COLUMNS, FORM_STATS))}
    return {
        column: average(stat, sum_template, games, percent)
        for column, stat in stats.items()
    }


def form_aggregates() -> dict[str, str]:
    """Return the aggregate expressions that compute a team's form from its recent games."""
    return {
        "games": "CAST(count(*) AS INT)",
        "last_game_id": "max(game_id) FILTER (WHERE game_rank = 1)",
        "last_game_date": "max(game_date)",
        **_build_average_exprs("sum({})", "count(*)"),
    }


def get_recent_games(team_games: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Return each team's recent games over all seasons and leagues; `game_rank` 1 is the latest."""
    return top_n_per_key(
        team_games, ["team_code"], descending(GAME_ORDER), games, "game_rank"
    )


def team_form(team_games: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Compute each team's current form, with shooting stats as percentages."""
    return (
        get_recent_games(team_games, games)
        .groupBy("team_code")
        .agg(*aliased_columns(form_aggregates()))
    )


def rolling_form(
    team_games: DataFrame, games: int = FORM_GAMES, include_current: bool = True
) -> DataFrame:
    """Add the team's rolling form to each team game row, with shooting stats as fractions.

    If `include_current` is false, the window ends at the previous game, so it only uses data known
    at tip-off. `span_games` is the number of games averaged, and `game_rank` 1 is the latest game.
    """
    frames = {"span": WindowFrame.last(games, include_current)}
    return with_rolling_sums(
        team_games, "team_code", GAME_ORDER, frames, FORM_MEASURES
    ).select(
        *team_games.columns,
        *aliased_columns(
            game_rank="rows_after + 1", span_games="CAST(span_rows AS INT)"
        ),
        *aliased_columns(_build_average_exprs("span_{}", "span_rows", percent=False)),
    )


def get_games_with_lookback(team_games: DataFrame, games: DataFrame) -> DataFrame:
    """Return team rows from the earliest date of `games` onward, plus each team's lookback games.

    This subset yields the same form as the full history, both currently and at or just before
    each of `games`.
    """
    start_date = date_literal(
        filter_by_games(team_games, games).agg(F.min("game_date")).first()[0]
    )
    lookback = get_recent_games(team_games.filter(f"game_date < {start_date}")).drop(
        "game_rank"
    )
    rows = team_games.filter(f"game_date >= {start_date}").unionByName(lookback)
    return materialize(rows.drop("player_imported"), "recent-rows")


def with_current_form(matchups: DataFrame, form: DataFrame) -> DataFrame:
    """Join each side's `team_form` to `matchups` on `home_code` and `visitor_code`.

    `scorable` is true if both teams have game history.
    """
    for side in SIDES:
        side_form = form.selectExpr(
            f"team_code AS {side}_code",
            f"true AS _{side}_known",
            *(f"{column} AS {side}_{column}" for column in FORM_COLUMNS),
        )
        matchups = skew_join(matchups, side_form, [f"{side}_code"], "left")
    scorable = "(_home_known AND _visitor_known) IS TRUE AS scorable"
    return matchups.selectExpr("*", scorable).drop("_home_known", "_visitor_known")


def with_form_as_of(
    lookups: DataFrame, team_games: DataFrame, games: int = FORM_GAMES
) -> DataFrame:
    """Add point-in-time form for each row's `team_code`, using games before its `match_date`.

    Lookup keys and games are unioned into one timeline per team. Each date contributes at most one
    lookup and its last `games` games, so partition size is bounded by the number of dates however
    many games a team has.
    """
    lookup_keys = lookups.select("team_code", "match_date").dropna().distinct()
    last_games_per_day = top_n_per_key(
        team_games, ["team_code", "game_date"], ["game_id DESC"], games
    )
    timeline = union_all(
        [
            lookup_keys.selectExpr(
                "team_code", "match_date AS day", "false AS is_game"
            ),
            last_games_per_day.selectExpr("*", "game_date AS day", "true AS is_game"),
        ]
    ).repartition("team_code")

    game_window = "PARTITION BY team_code, is_game ORDER BY day, game_id"
    rolling_window = f"OVER ({game_window} ROWS {games - 1} PRECEDING)"
    sum_exprs = ", ".join(
        f"sum({measure}) {rolling_window} AS {measure}" for measure in FORM_MEASURES
    )
    # A lookup row sorts before games on the same date, so its window only covers earlier games.
    as_of_window = "OVER (PARTITION BY team_code ORDER BY day, is_game, game_id ROWS UNBOUNDED PRECEDING)"
    form_by_date = (
        timeline.selectExpr(
            "*",
            f"struct(game_date, count(*) {rolling_window} AS games, {sum_exprs}) AS sums",
        )
        .selectExpr("*", f"last(if(is_game, sums, NULL), true) {as_of_window} AS known")
        .filter("NOT is_game")
        .select(
            "team_code",
            *aliased_columns(
                match_date="day", games="known.games", last_game_date="known.game_date"
            ),
            *aliased_columns(_build_average_exprs("known.{}", "known.games")),
        )
    )
    joined = skew_join(lookups, form_by_date, ["team_code", "match_date"], "left")
    return joined.withColumn("games", F.expr("CAST(coalesce(games, 0) AS INT)"))
