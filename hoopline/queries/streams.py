"""Streaming jobs, each run by replaying full tables in several batches with restarts in between."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopline.models.forecaster import Forecaster
from hoopline.operators.matchups import matchups
from hoopline.operators.players import trend_games
from hoopline.queries import SEASON, TODAY
from hoopline.schemas import PLAYER_GAMES, PREDICTIONS, TEAM_GAMES
from hoopline.sources.dataset import Dataset
from hoopline.sources.feeds import FEEDS, Feeds
from hoopline.sources.scratch import materialize
from hoopline.streaming import forecasts, form, loads, monitors
from hoopline.streaming.replay import replay


def stream_ingest_games(spark: SparkSession, folder: str) -> DataFrame:
    """Stream schedule pages and team box scores and return the inserted team rows."""
    data = Dataset(spark, folder)
    store = data.working_copy(TEAM_GAMES)
    replay(
        partial(loads.start_game_load, store), data.schedule_feed, data.team_box_feed
    )
    return store.team_games.provisional()


def stream_ingest_players(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all versions of the player box scores and return the inserted stat lines."""
    data = Dataset(spark, folder)
    store = data.working_copy(PLAYER_GAMES)
    replay(partial(loads.start_player_load, store), data.player_box_feed)
    return store.player_games.provisional()


def stream_game_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live scoreboard after processing all schedule pages."""
    data = Dataset(spark, folder)
    store = data.working_copy()
    replay(partial(monitors.start_scoreboard, store), data.schedule_feed)
    return store.table(monitors.SCOREBOARD).read()


def stream_odds_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opening, latest, lowest and highest home price per game and bookmaker."""
    data = Dataset(spark, folder)
    store = data.working_copy()
    replay(partial(monitors.start_odds_movement, store), data.odds_feed)
    return store.table(monitors.ODDS_MOVEMENT).read()


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, failed, malformed, empty and non-empty responses per feed and hour."""
    data = Dataset(spark, folder)
    store = data.working_copy()
    replay(
        lambda *streams: monitors.start_feed_health(store, Feeds(*streams)),
        *map(data.feed, FEEDS),
    )
    return store.table(monitors.FEED_HEALTH).read()


def stream_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's live five-game form after processing all team rows."""
    data = Dataset(spark, folder)
    store = data.working_copy()
    replay(partial(form.start_team_form, store), data.team_games)
    return store.table(form.LIVE_TEAM_FORM).read().drop("last_game_date", "recent")


def stream_player_form(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Return each player's live short- and long-window form after processing all stat lines."""
    data = Dataset(spark, folder)
    store = data.working_copy()
    games_df = materialize(
        trend_games(matchups(data.team_games, season), today), "trend-games"
    )
    replay(partial(form.start_player_form, store, games=games_df), data.player_games)
    return store.table(form.LIVE_PLAYER_FORM).read().drop("recent")


def stream_grade_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final grades after processing all forecasts and team rows."""
    data = Dataset(spark, folder)
    store = data.working_copy()
    replay(partial(forecasts.start_grading, store), data.predictions, data.team_games)
    return store.table(forecasts.GRADES).read()


def stream_predict_scheduled(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Return one immutable forecast for each game scheduled for today or later."""
    data = Dataset(spark, folder)
    store = data.working_copy(PREDICTIONS)
    forecaster = Forecaster.train(data.team_games, season)
    job = partial(forecasts.start_advance_forecasts, store, forecaster, first_day=today)
    replay(job, data.schedule_feed)
    return store.table(forecasts.ADVANCE_FORECASTS).read()


def stream_score_requests(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Score a stream of matchup requests with a saved and reloaded model."""
    data = Dataset(spark, folder)
    store = data.working_copy()
    model_path = f"{store.root}/model"
    Forecaster.train(data.team_games, season).save(model_path)
    job = partial(forecasts.start_answers, store, Forecaster.load(spark, model_path))
    replay(job, data.matchup_requests)
    return store.table(forecasts.ANSWERS).read()
