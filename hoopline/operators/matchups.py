"""Matchups: a game's home and visitor rows pivoted into one row.

A game is a matchup if it has exactly one home row and one visitor row and neither team name is
empty. Its league, season and date come from the home row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.numbers import rounded_ratio
from hoopline.functions.sql import descending, aliased_columns
from hoopline.operators.form import (
    FORM_COLUMNS,
    GAME_ORDER,
    SIDE_FORM_COLUMNS,
    average,
    get_recent_games,
    rolling_form,
)
from hoopline.operators.history import WindowFrame, with_rolling_sums
from hoopline.operators.joins import bloom_prefilter, skew_join
from hoopline.operators.ranking import top_n_per_key
from hoopline.schemas import SHOOTING, SIDES, TARGETS
from hoopline.settings import FORM_GAMES, LATEST_MATCHUPS

HOME_FLAG = {"home": 1, "visitor": 0}
RESULT_COLUMNS = ("game_id", "game_date", "home_code", "visitor_code", *TARGETS)
BOX_SCORE = (*SHOOTING, "tot_reb", "assists", "steals", "turnovers", "blocks")

# Aggregate predicate, evaluated over the rows of a game.
ONE_ROW_PER_SIDE = "count_if(home = 1) = 1 AND count_if(home = 0) = 1"


def side_value_sql(column: str, side: str) -> str:
    """Return a SQL aggregate that selects `column` from the game's single row for `side`."""
    return f"any_value(if(home = {HOME_FLAG[side]}, {column}, NULL), true)"


def matchups(
    team_games: DataFrame, season: int | None = None, *carry: Sequence[str]
) -> DataFrame:
    """Return league, season and `RESULT_COLUMNS` for each matchup in `season` (all if None).

    The columns of each group in `carry` are added twice, prefixed `home_` and `visitor_`. The sides
    are paired by one aggregation instead of a self-join, so the table is scanned once and a game
    with many rows is partially aggregated before the shuffle.
    """
    agg_exprs = {
        name: side_value_sql(name, "home") for name in ("league", "season", "game_date")
    }
    passthrough_exprs = []
    for side in SIDES:
        agg_exprs[f"{side}_code"] = side_value_sql("team_code", side)
        agg_exprs |= {
            f"{side}_{name}": side_value_sql(name, side)
            for name in ("points", "plusminus")
        }
        for i, group in enumerate(carry):
            agg_exprs[f"_{side}_{i}"] = side_value_sql(
                f"struct({', '.join(group)})", side
            )
            passthrough_exprs += [
                f"_{side}_{i}.{name} AS {side}_{name}" for name in group
            ]
    is_valid_expr = f"{ONE_ROW_PER_SIDE} AND count_if(team_name = '') = 0"
    matchups_df = (
        team_games.groupBy("game_id")
        .agg(*aliased_columns(agg_exprs, _sound=is_valid_expr))
        .filter("_sound")
        .selectExpr("*", "CAST(home_points AS BIGINT) + visitor_points AS total_points")
        .selectExpr(*RESULT_COLUMNS, "league", "season", *passthrough_exprs)
    )
    return (
        matchups_df if season is None else matchups_df.filter(F.col("season") == season)
    )


def _prefilter_by_season(
    df: DataFrame, team_games: DataFrame, season: int | None
) -> DataFrame:
    """Filter `df` to the games with a home row in `season`, without shuffling it.

    Uses a Bloom filter, so a few false positives may remain.
    """
    if season is None:
        return df
    home_df = team_games.filter((F.col("home") == 1) & (F.col("season") == season))
    return bloom_prefilter(df.filter("game_id IS NOT NULL"), home_df, "game_id")


def training_matchups(
    team_games: DataFrame, season: int | None, games: int = FORM_GAMES
) -> DataFrame:
    """Build the training table: results, plus each side's box score and form including the game.

    Rolling form is computed before filtering, so other seasons and unpaired rows count towards it.
    """
    form_df = _prefilter_by_season(rolling_form(team_games, games), team_games, season)
    matchups_df = matchups(form_df, season, BOX_SCORE, FORM_COLUMNS)
    box_score_columns = (f"{side}_{column}" for side in SIDES for column in BOX_SCORE)
    return matchups_df.select(*RESULT_COLUMNS, *box_score_columns, *SIDE_FORM_COLUMNS)


def pregame_matchups(
    team_games: DataFrame,
    season: int | None = None,
    games: int = FORM_GAMES,
    results: Sequence[str] = (),
) -> DataFrame:
    """Return results with both sides' form before the game, which avoids target leakage.

    `results` lists additional `team_games` columns to include for both sides.
    """
    form_df = rolling_form(team_games, games, include_current=False)
    form_df = _prefilter_by_season(form_df, team_games, season).withColumnRenamed(
        "span_games", "prior_games"
    )
    return matchups(form_df, season, ("prior_games", *FORM_COLUMNS, *results)).select(
        *RESULT_COLUMNS,
        "league",
        "season",
        "home_prior_games",
        "visitor_prior_games",
        *SIDE_FORM_COLUMNS,
        *(f"{side}_{column}" for side in SIDES for column in results),
    )


def latest(games: DataFrame, n: int = LATEST_MATCHUPS) -> DataFrame:
    """Return the `n` most recent games, newest first."""
    return games.orderBy(F.desc("game_date"), F.desc("game_id")).limit(n)


def compute_opponent_allowed(
    team_games: DataFrame, games: int = FORM_GAMES
) -> DataFrame:
    """Compute defensive form: the average stats each team allowed in its last `games` matchups."""
    box_score_columns = ("tot_reb", "assists", "fgm", "fga", "tpm", "tpa")

    def allowed_stats_sql(side: str, opponent: str) -> str:
        fields = ", ".join(
            f"{opponent}_{name} AS {name}" for name in ("points", *box_score_columns)
        )
        return f"struct({side}_code AS team_code, {fields})"

    allowed_df = matchups(team_games, None, box_score_columns).selectExpr(
        "game_id",
        "game_date",
        f"inline(array({allowed_stats_sql('home', 'visitor')}, {allowed_stats_sql('visitor', 'home')}))",
    )
    stats = {
        "pts": "points",
        **{s: s for s in ("tot_reb", "assists", "tpm", "fgp", "tpp")},
    }
    avg_exprs = {f"allowed_{name}": average(stat) for name, stat in stats.items()}
    return (
        get_recent_games(allowed_df, games)
        .groupBy("team_code")
        .agg(
            *aliased_columns(games="CAST(count(*) AS INT)"), *aliased_columns(avg_exprs)
        )
    )


def with_rest_days(team_games: DataFrame) -> DataFrame:
    """Return matchups with `home_rest` and `visitor_rest`: days since each side's previous game."""
    with_day_df = team_games.selectExpr("*", "unix_date(game_date) AS day")
    frames = {"previous": WindowFrame.last(1, include_current=False)}
    history_df = with_rolling_sums(
        with_day_df, "team_code", GAME_ORDER, frames, ["day"]
    )
    return matchups(
        history_df.selectExpr("*", "day - previous_day AS rest"), None, ["rest"]
    )


def compute_head_to_head(
    fixtures: DataFrame, results: DataFrame, games: int = FORM_GAMES
) -> DataFrame:
    """Summarize the last `games` meetings between each fixture's two teams, at either venue.

    Meetings are aggregated per team pair before the join, so multiple fixtures for the same pair
    do not fan out its history.
    """
    pair_keys = {
        "first_code": "if(home_code <= visitor_code, home_code, visitor_code)",
        "second_code": "if(home_code <= visitor_code, visitor_code, home_code)",
    }
    margin_sign = "if(home_code = first_code, 1, -1)"
    meetings_df = results.select("*", *aliased_columns(pair_keys)).selectExpr(
        "*", f"{margin_sign} * (CAST(home_points AS BIGINT) - visitor_points) AS margin"
    )
    pair_stats_df = (
        top_n_per_key(meetings_df, list(pair_keys), descending(GAME_ORDER), games)
        .groupBy(*pair_keys)
        .agg(
            *aliased_columns(
                played="count(*)",
                won="count_if(margin > 0)",
                lost="count_if(margin < 0)",
            ),
            *aliased_columns(
                margin="sum(margin)",
                total="sum(total_points)",
                last_meeting="max(game_date)",
            ),
        )
    )
    return skew_join(
        fixtures.select("*", *aliased_columns(pair_keys)),
        pair_stats_df,
        list(pair_keys),
        "left",
    ).select(
        "game_id",
        "home_code",
        "visitor_code",
        "last_meeting",
        *aliased_columns(
            meetings="coalesce(played, 0)",
            home_wins="coalesce(if(home_code = first_code, won, lost), 0)",
            visitor_wins="coalesce(if(home_code = first_code, lost, won), 0)",
            avg_home_margin=rounded_ratio(f"{margin_sign} * margin", "played", 2),
            avg_total_points=rounded_ratio("total", "played", 2),
        ),
    )
