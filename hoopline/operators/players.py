"""Player game logs, trends and careers. A stat line is one player's statistics in one game."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.numbers import rounded_difference, rounded_ratio
from hoopline.functions.sql import descending, aliased_columns
from hoopline.functions.times import date_literal
from hoopline.operators.form import GAME_ORDER
from hoopline.operators.history import WindowFrame, with_rolling_sums
from hoopline.operators.joins import JoinFunction, filter_by_game_ranges, skew_join
from hoopline.operators.matchups import matchups as paired_games
from hoopline.operators.parcels import ROW_BY_ROW, Transport
from hoopline.operators.ranking import first_per_key, top_n_per_key
from hoopline.schemas import PLAYER_GAMES, SIDES
from hoopline.settings import LONG_TREND_GAMES, SHORT_TREND_GAMES, TREND_MONTHS
from hoopline.sources.scratch import materialize

IDENTITY_COLUMNS = ("first_name", "last_name", "team_name", "team_code")

# Sums of points (p), rebounds (r) and assists (a).
COMBINED_STATS = {
    "pra": "CAST(points AS BIGINT) + tot_reb + assists",
    "pr": "CAST(points AS BIGINT) + tot_reb",
    "pa": "CAST(points AS BIGINT) + assists",
    "ra": "CAST(tot_reb AS BIGINT) + assists",
}

# Maps each stat's short name in reports to the column or expression to average.
BASIC_STATS = {"pts": "points", "tpm": "tpm", "reb": "tot_reb", "ast": "assists"}
TREND_STATS = {**BASIC_STATS, **COMBINED_STATS, "minutes": "minutes_played"}
HISTORY_STATS = {name: TREND_STATS[name] for name in ("pts", "reb", "ast", "minutes")}


def deduplicate_lines(player_games: DataFrame) -> DataFrame:
    """Keep one stat line per player and game: the maximum, comparing columns in schema order."""
    return first_per_key(
        player_games, PLAYER_GAMES.key, descending(PLAYER_GAMES.value_columns)
    )


def deduplicate_lines_with_counts(player_games: DataFrame) -> DataFrame:
    """Deduplicate stat lines, adding total (`copies`) and distinct (`versions`) counts per key."""
    return (
        player_games.groupBy(*PLAYER_GAMES.columns)
        .count()
        .groupBy(*PLAYER_GAMES.key)
        .agg(
            *aliased_columns(
                line=f"max(struct({', '.join(PLAYER_GAMES.value_columns)}))",
                copies="sum(count)",
                versions="count(*)",
            )
        )
        .select(*PLAYER_GAMES.key, "line.*", "copies", "versions")
    )


def with_opponent(
    lines: DataFrame, team_games: DataFrame, join_fn: JoinFunction = skew_join
) -> DataFrame:
    """Join `opp_team` and `game_date` from every team row of the same game with another code."""
    opponents_df = team_games.selectExpr(
        "game_id", "game_date", "team_code AS opp_team"
    )
    return join_fn(lines, opponents_df, ["game_id"]).filter("opp_team <> team_code")


def build_game_log(
    player_games: DataFrame,
    team_games: DataFrame,
    transport: Transport = ROW_BY_ROW,
    ordered: bool = True,
) -> DataFrame:
    """Return every stat line with its game date, opponent and combined stats.

    If `ordered`, the result is sorted by `game_id` descending.
    """
    log_df = with_opponent(player_games, team_games, transport.join).select(
        "game_id",
        "game_date",
        "team_code",
        "opp_team",
        "first_name",
        "last_name",
        "minutes_played",
        "points",
        "tpm",
        "tpp",
        "fgm",
        "fgp",
        "ftm",
        "ftp",
        "tot_reb",
        "assists",
        "steals",
        "blocks",
        *aliased_columns(
            {name: COMBINED_STATS[name] for name in ("pra", "pa", "pr", "ra")}
        ),
    )
    if not ordered:
        return log_df
    # Salt the sort key so that a skewed game is spread over several tasks.
    salted_df = log_df.selectExpr(
        "*", "hash(last_name, minutes_played, points, pra) AS _salt"
    )
    return salted_df.orderBy(F.desc("game_id"), "_salt").drop("_salt")


def game_recaps(
    team_games: DataFrame, lines: DataFrame, join_fn: JoinFunction = skew_join
) -> DataFrame:
    """Return each matchup's score and top scorer per side, breaking ties by lowest player id."""
    games_df = paired_games(team_games).select(
        "game_id",
        "game_date",
        *(f"{side}_{name}" for name in ("code", "points") for side in SIDES),
    )
    top_scorer_expr = (
        "min(struct(-bigint(points) AS rank, player_id, last_name, first_name))"
    )
    top_scorers_df = lines.groupBy("game_id", "team_code").agg(
        *aliased_columns(best=top_scorer_expr)
    )
    sql_templates = {
        "top_scorer": "concat({0}.first_name, ' ', {0}.last_name)",
        "top_points": "int(-{0}.rank)",
    }
    agg_exprs = {
        f"{side}_{name}": template.format(
            f"min(if(team_code = {side}_code, best, NULL))"
        )
        for side in SIDES
        for name, template in sql_templates.items()
    }
    return (
        join_fn(games_df, top_scorers_df, ["game_id"], "left")
        .groupBy(games_df.columns)
        .agg(*aliased_columns(agg_exprs))
    )


def trend_games(
    matchups: DataFrame, today: date, months: int = TREND_MONTHS
) -> DataFrame:
    """Return the ids and dates of the matchups strictly after `today` minus `months` months."""
    recent_df = matchups.filter(
        f"game_date > add_months({date_literal(today)}, {-months})"
    )
    return recent_df.select("game_id", "game_date")


def join_game_dates(
    lines: DataFrame, games: DataFrame, join_fn: JoinFunction = skew_join
) -> DataFrame:
    """Inner join `lines` to `games` to add `game_date`."""
    return join_fn(lines, games.select("game_id", "game_date"), ["game_id"])


def get_recent_lines(
    lines: DataFrame, games: int = LONG_TREND_GAMES, transport: Transport = ROW_BY_ROW
) -> DataFrame:
    """Return each player's latest dated stat lines across all teams (`game_rank` 1 is newest)."""
    order_by = [*GAME_ORDER, *PLAYER_GAMES.value_columns]
    return transport.greatest(lines, "player_id", order_by, games, "game_rank")


def build_trend_aggregates(short_window: int = SHORT_TREND_GAMES) -> dict[str, str]:
    """Build the SQL aggregates that compute a player's trend from their recent stat lines.

    Each `_change` column is the difference of the rounded averages, so it is consistent with the
    reported values.
    """
    short_filter = f"FILTER (WHERE game_rank <= {short_window})"
    agg_exprs = {
        name: f"max({name}) FILTER (WHERE game_rank = 1)"
        for name in ("team_name", "team_code", "first_name", "last_name")
    }
    for name, stat in TREND_STATS.items():
        short_mean = rounded_ratio(
            f"sum({stat}) {short_filter}", f"count(*) {short_filter}", 2
        )
        long_mean = rounded_ratio(f"sum({stat})", "count(*)", 2)
        agg_exprs |= {f"avg_{name}_short": short_mean, f"avg_{name}_long": long_mean}
        if name in BASIC_STATS:
            agg_exprs[f"{name}_change"] = rounded_difference(short_mean, long_mean, 2)
    return agg_exprs


def player_trends(
    player_games: DataFrame,
    matchups: DataFrame,
    today: date,
    months: int = TREND_MONTHS,
    short_window: int = SHORT_TREND_GAMES,
    long_window: int = LONG_TREND_GAMES,
    transport: Transport = ROW_BY_ROW,
) -> DataFrame:
    """Compare each player's averages over their last `short_window` and `long_window` stat lines.

    Name and team come from the player's latest stat line.
    """
    games_df = materialize(trend_games(matchups, today, months), "trend-games")
    dated_lines_df = join_game_dates(
        filter_by_game_ranges(player_games, games_df), games_df, transport.join
    )
    recent_lines_df = get_recent_lines(dated_lines_df, long_window, transport)
    return recent_lines_df.groupBy("player_id").agg(
        *aliased_columns(build_trend_aggregates(short_window))
    )


def compute_trend_history(
    player_games: DataFrame,
    matchups: DataFrame,
    short_window: int = SHORT_TREND_GAMES,
    long_window: int = LONG_TREND_GAMES,
) -> DataFrame:
    """Return deduplicated matchup stat lines with the player's short and long pregame averages."""
    measures = list(HISTORY_STATS.values())
    columns = ["player_id", "game_id", "game_date", *measures]
    lines_df = materialize(
        join_game_dates(deduplicate_lines(player_games), matchups).select(*columns),
        "lines",
    )
    frames = {
        "short": WindowFrame.last(short_window, include_current=False),
        "long": WindowFrame.last(long_window, include_current=False),
    }
    avg_exprs = {
        f"avg_{name}_{frame}": rounded_ratio(f"{frame}_{measure}", f"{frame}_rows", 2)
        for name, measure in HISTORY_STATS.items()
        for frame in frames
    }
    history_df = with_rolling_sums(lines_df, "player_id", GAME_ORDER, frames, measures)
    return history_df.select(
        *columns,
        *aliased_columns(prior_games="rows_before"),
        *aliased_columns(avg_exprs),
    )


def build_player_directory(player_games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return each player's latest name and team, game and team counts, and career date range."""
    game_dates_df = team_games.groupBy("game_id").agg(
        *aliased_columns(game_date="min(game_date)")
    )
    per_team_df = (
        skew_join(player_games, game_dates_df, ["game_id"], "left")
        .groupBy("player_id", "team_code")
        .agg(
            *aliased_columns(
                line=f"max(struct(game_date, game_id, season, {', '.join(IDENTITY_COLUMNS)}))",
                first_date="min(game_date)",
            )
        )
    )
    careers_df = per_team_df.groupBy("player_id").agg(
        *aliased_columns(
            line="max(line)", teams="count(*)", first_game_date="min(first_date)"
        )
    )
    game_counts_df = player_games.groupBy("player_id").agg(
        *aliased_columns(games="count(DISTINCT game_id)")
    )
    return careers_df.join(game_counts_df, "player_id").selectExpr(
        "player_id",
        *(f"line.{name}" for name in IDENTITY_COLUMNS),
        "games",
        "teams",
        "first_game_date",
        "line.game_date AS last_game_date",
    )


def compute_opponent_splits(player_games: DataFrame, matchups: DataFrame) -> DataFrame:
    """Compute each player's averages per opponent, plus their average `pra` over all opponents."""
    games_df = matchups.select("game_id", "game_date", "home_code", "visitor_code")
    lines_df = (
        skew_join(deduplicate_lines(player_games), games_df, ["game_id"])
        .filter("team_code IN (home_code, visitor_code)")
        .selectExpr(
            "*", "if(team_code = home_code, visitor_code, home_code) AS opp_team"
        )
    )
    stats = ("pts", "reb", "ast", "tpm", "pra")
    totals_df = lines_df.groupBy("player_id", "opp_team").agg(
        *aliased_columns(games="count(*)", last_game_date="max(game_date)"),
        *aliased_columns({name: f"sum({TREND_STATS[name]})" for name in stats}),
    )
    totals_df = materialize(totals_df, "opponents")
    overall_df = totals_df.groupBy("player_id").agg(
        *aliased_columns(avg_pra_overall=rounded_ratio("sum(pra)", "sum(games)", 2))
    )
    return skew_join(totals_df, overall_df, ["player_id"]).select(
        "player_id",
        "opp_team",
        "games",
        "last_game_date",
        *aliased_columns(
            {f"avg_{name}": rounded_ratio(name, "games", 2) for name in stats}
        ),
        "avg_pra_overall",
    )


def get_trend_leaders(
    fixtures: DataFrame, trends: DataFrame, players_per_team: int = 3
) -> DataFrame:
    """Return the players with the highest `pts_change` on both sides of each fixture.

    The join key is team code and name, because guest teams in all leagues share one code.
    """
    team_keys = ["team_code", "team_name"]
    leaders_df = top_n_per_key(
        trends,
        team_keys,
        ["pts_change DESC", "player_id"],
        players_per_team,
        "trend_rank",
    )
    stack_args = ", ".join(f"'{side}', {side}_code, {side}_name" for side in SIDES)
    sides_df = fixtures.selectExpr(
        "game_id", f"stack(2, {stack_args}) AS (side, team_code, team_name)"
    )
    return skew_join(sides_df, leaders_df, team_keys).select(
        "game_id",
        "side",
        "trend_rank",
        "team_code",
        "player_id",
        "first_name",
        "last_name",
        "avg_pts_short",
        "avg_pts_long",
        "pts_change",
    )
