"""Queries for team form, matchups and ratings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoopline.models import ratings
from hoopline.models.features import UNPIVOT_TEAM_CODES
from hoopline.operators import audit, form, matchups, schedule
from hoopline.queries import SEASON, TODAY
from hoopline.sources.dataset import Dataset


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's averages and shooting percentages over its last five games."""
    form_df = form.team_form(Dataset(spark, folder).team_games)
    return form_df.select("team_code", "avg_pts", *form.FORM_COLUMNS)


def team_rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team game's recency rank and five-game rolling form, including that game."""
    return form.rolling_form(Dataset(spark, folder).team_games).select(
        "team_code",
        "game_id",
        "game_date",
        "game_rank",
        "span_games",
        *form.FORM_COLUMNS,
    )


def training_matchups(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return one row per game in `season` with both teams' results, box scores and rolling form."""
    return matchups.training_matchups(Dataset(spark, folder).team_games, season)


def latest_matchups(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return the season's latest 1,000 training rows, newest first."""
    return matchups.latest(training_matchups(spark, folder, season))


def pregame_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's result with both teams' pregame form."""
    return matchups.pregame_matchups(Dataset(spark, folder).team_games)


def form_as_of_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return both teams' form for each matchup request, using only games before the match date."""
    dataset = Dataset(spark, folder)
    sides_df = dataset.matchup_requests.selectExpr(
        "request_id", UNPIVOT_TEAM_CODES, "match_date"
    )
    return form.with_form_as_of(sides_df, dataset.team_games).select(
        *sides_df.columns, "games", "last_game_date", "avg_pts", *form.FORM_COLUMNS
    )


def opponent_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opponent stats each team allowed over its last five matchups."""
    return matchups.compute_opponent_allowed(Dataset(spark, folder).team_games)


def audit_team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Report stored games with missing, extra, blank or inconsistent rows."""
    return audit.team_game_faults(Dataset(spark, folder).team_games)


def adjusted_team_ratings(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return team ratings centered on 100, based on point margins and opponent strength."""
    return ratings.compute_adjusted_ratings(
        matchups.matchups(Dataset(spark, folder).team_games, season)
    )


def head_to_head(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Summarize the last five head-to-head meetings for each of today's games."""
    dataset = Dataset(spark, folder)
    fixtures_df = schedule.get_fixtures(dataset.schedule_feed, today)
    return matchups.compute_head_to_head(
        fixtures_df, matchups.matchups(dataset.team_games)
    )
