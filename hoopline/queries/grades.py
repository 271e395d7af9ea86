"""Queries that evaluate stored forecasts against actual results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators import betting, grading, odds, schedule, sketches
from hoopline.operators.matchups import matchups, with_rest_days
from hoopline.queries import SEASON
from hoopline.sources.dataset import Dataset
from hoopline.sources.feeds import SCHEDULE, get_usable_responses


def _load_graded_predictions(
    spark: SparkSession, folder: str, season: int | None = None
) -> DataFrame:
    dataset = Dataset(spark, folder)
    return grading.grade(dataset.predictions, matchups(dataset.team_games, season))


def prediction_validation(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Join each forecast to its result in the season, adding hit and underdog flags."""
    dataset = Dataset(spark, folder)
    return grading.validation(dataset.predictions, matchups(dataset.team_games, season))


def model_scorecard(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return four error metrics and the winner error rate for the season's last 100 graded forecasts."""
    return grading.scorecard(_load_graded_predictions(spark, folder, season))


def scorecard_by_league_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return scorecard metrics by league and month, with league subtotals and a grand total."""
    return grading.scorecard_by_league_month(_load_graded_predictions(spark, folder))


def scorecard_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each league's scorecard as of every forecast date, to monitor model drift."""
    return grading.scorecard_history(_load_graded_predictions(spark, folder))


def team_forecast_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bias in each team's predicted points, at home and away."""
    return grading.team_bias(_load_graded_predictions(spark, folder))


def pick_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly returns from a one-unit stake on every pick, with underdogs broken out."""
    return betting.compute_pick_returns(_load_graded_predictions(spark, folder))


def model_vs_market(spark: SparkSession, folder: str) -> DataFrame:
    """Compare model and bookmaker accuracy at picking winners, grouped by predicted margin."""
    return betting.model_vs_market(_load_graded_predictions(spark, folder))


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate forecast error percentiles per season and target."""
    return sketches.estimate_error_quantiles(_load_graded_predictions(spark, folder))


def ungraded_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecasts that have no matching result, with the reason for each."""
    dataset = Dataset(spark, folder)
    entries = schedule.entries(get_usable_responses(dataset.schedule_feed, SCHEDULE))
    return grading.ungraded(
        dataset.predictions, dataset.team_games, matchups(dataset.team_games), entries
    )


def rest_day_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compare teams' actual and predicted performance by days of rest."""
    dataset = Dataset(spark, folder)
    return grading.rest_day_effects(
        dataset.predictions, with_rest_days(dataset.team_games)
    )


def closing_line_value(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the market moved towards each pick between the forecast and tip-off."""
    dataset = Dataset(spark, folder)
    listings = schedule.listings(dataset.schedule_feed)
    closing_lines = odds.closing_lines(dataset.tipoff_odds_feed)
    return betting.closing_line_value(dataset.predictions, listings, closing_lines)
