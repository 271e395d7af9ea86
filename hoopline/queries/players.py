"""Queries for player game logs, trends and data coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators import audit, players, schedule, sketches
from hoopline.operators.matchups import matchups
from hoopline.plans.game_buckets import GameBuckets
from hoopline.queries import SEASON, TODAY
from hoopline.sources.dataset import Dataset
from hoopline.sources.scratch import scratch_database, scratch_folder


def player_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stat line with its date, opponent and combined points, rebounds and assists."""
    data = Dataset(spark, folder)
    return players.build_game_log(data.player_games, data.team_games)


def player_trends(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Compare each player's averages over their last three games and last ten games."""
    data = Dataset(spark, folder)
    return players.player_trends(
        data.player_games, matchups(data.team_games, season), today
    )


def player_trend_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-game player stats with short and long rolling averages over prior games."""
    data = Dataset(spark, folder)
    return players.compute_trend_history(data.player_games, matchups(data.team_games))


def player_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's latest name and team, game and team counts, and game date range."""
    data = Dataset(spark, folder)
    return players.build_player_directory(data.player_games, data.team_games)


def player_vs_opponent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's averages by opponent alongside their overall average."""
    data = Dataset(spark, folder)
    return players.compute_opponent_splits(data.player_games, matchups(data.team_games))


def trend_leaders(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Return the top three players by change in scoring average for each team playing today."""
    fixtures_df = schedule.get_fixtures(Dataset(spark, folder).schedule_feed, today)
    return players.get_trend_leaders(
        fixtures_df, player_trends(spark, folder, today, season)
    )


def reconcile_player_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile summed player stats against the team box score for each team and game."""
    data = Dataset(spark, folder)
    return audit.reconcile_player_totals(data.team_games, data.player_games)


def approx_player_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of single-game player stats by season and team."""
    return sketches.estimate_player_percentiles(Dataset(spark, folder).player_games)


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct player and game counts per team, per season and overall."""
    return sketches.estimate_distinct_players(Dataset(spark, folder).player_games)


def game_recaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's score and top scorers from tables bucketed by game to avoid a shuffle."""
    data = Dataset(spark, folder)
    root = scratch_folder(spark, "buckets")
    with scratch_database(spark) as database:
        return GameBuckets.write(
            data.team_games, data.player_games, f"{database}.", root
        ).recaps()
