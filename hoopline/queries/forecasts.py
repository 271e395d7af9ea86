"""Queries for feature engineering, model training, evaluation and forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoopline.functions.sql import aliased_columns
from hoopline.functions.times import calendar_fields
from hoopline.models import (
    features,
    league_models,
    linear,
    score_model,
    studies,
    tree_tables,
)
from hoopline.models.forecaster import Forecaster
from hoopline.models.intervals import COVERAGE, held_out_intervals
from hoopline.models.training import TrainingResult
from hoopline.operators import form, schedule
from hoopline.operators.matchups import matchups
from hoopline.plans.forecast import forecast_games
from hoopline.plans.game_load import load_games
from hoopline.plans.model_upkeep import StoredModel
from hoopline.queries import FIRST_BACKTEST_MONTH, FIRST_TEST_DAY, SEASON, TODAY
from hoopline.queries.players import player_trend_history
from hoopline.queries.teams import training_matchups
from hoopline.schemas import (
    FORECAST_COLUMNS,
    LOAD_CURSORS,
    PREDICTIONS,
    TARGETS,
    TEAM_GAMES,
)
from hoopline.session import create_summary_df
from hoopline.sources.dataset import Dataset


def _train_season_model(
    spark: SparkSession, folder: str, season: int
) -> TrainingResult:
    games = features.with_random_split(training_matchups(spark, folder, season))
    return score_model.train_score_model(games)


def _load_pregame_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.games_with_history(Dataset(spark, folder).team_games)


def train_test_split(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Assign the season's games to a random 80/20 train/test split."""
    games = matchups(Dataset(spark, folder).team_games, season)
    return features.with_random_split(games.select("game_id", "game_date"))


def team_code_encoding(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return the one-hot index of each home and visitor team code in the season."""
    return features.build_one_hot_vocabulary(
        matchups(Dataset(spark, folder).team_games, season)
    )


def feature_matrix(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Return the season's sparse one-hot feature matrix, for export to any ML library."""
    return features.build_sparse_matrix(training_matchups(spark, folder, season))


def fixture_features(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the model's input features for each of today's games."""
    dataset = Dataset(spark, folder)
    fixtures = schedule.get_fixtures(dataset.schedule_feed, today)
    calendar_exprs = {
        f"cal_{field}": expr for field, expr in calendar_fields("local_day").items()
    }
    return form.with_current_form(fixtures, form.team_form(dataset.team_games)).select(
        "game_id",
        *features.TEAM_CODE_FEATURES,
        *aliased_columns(calendar_exprs),
        *form.SIDE_FORM_COLUMNS,
        "scorable",
    )


def train_score_model(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Train the score model on 80% of the season's games and return predictions for all of them."""
    training_result = _train_season_model(spark, folder, season)
    training_result.report_error()
    return training_result.forecasts.select(
        "game_id", "split", *TARGETS, *FORECAST_COLUMNS
    )


def holdout_error(spark: SparkSession, folder: str, season: int = SEASON) -> DataFrame:
    """Compare the score model's MSE on the 20% holdout set with a baseline that predicts the mean."""
    training_result = _train_season_model(spark, folder, season)
    games = training_result.games
    errors = training_result.holdout_errors()
    row_counts = {
        "matchups": games.train_rows + games.test_rows,
        "test_rows": games.test_rows,
    }
    return create_summary_df(
        spark,
        (
            {"target": target, **row_counts, **error._asdict()}
            for target, error in errors.items()
        ),
        "target STRING, matchups BIGINT, test_rows BIGINT, mse DOUBLE, baseline_mse DOUBLE",
    )


def export_score_forest(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Fit a forest for each side's points and margin, and export its nodes for inspection."""
    games = features.with_random_split(training_matchups(spark, folder, season))
    nodes = tree_tables.forest_nodes(tree_tables.fit_target_forests(games))
    table = Dataset(spark, folder).working_copy().table(tree_tables.FOREST_NODES)
    table.replace(nodes)
    return table.read()


def predict_scheduled(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Forecast today's games and return the stored predictions with their odds."""
    dataset = Dataset(spark, folder)
    store = dataset.working_copy(PREDICTIONS)
    forecaster = Forecaster.train(dataset.team_games, season)
    return forecast_games(
        store, forecaster, dataset.schedule_feed, dataset.odds_feed, today
    )


def predict_matchups(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Forecast each requested matchup from the teams' current form."""
    dataset = Dataset(spark, folder)
    forecaster = Forecaster.train(dataset.team_games, season)
    return forecaster.score(dataset.matchup_requests, "match_date")


def matchups_after_ingest(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Ingest the game backlog, update the stored model and forecast each requested matchup."""
    dataset = Dataset(spark, folder)
    store = dataset.working_copy(TEAM_GAMES, LOAD_CURSORS)
    model = StoredModel(store, season)
    model.update()
    load_games(store, dataset.schedule_feed, dataset.team_box_feed, today)
    return model.update().score(dataset.matchup_requests, "match_date")


def forecast_box_scores(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Forecast today's scores, margins and both teams' box scores with one forest, for consistency."""
    dataset = Dataset(spark, folder)
    forecaster = Forecaster.train(
        dataset.team_games, season, report_error=True, box_scores=True
    )
    fixtures = schedule.get_fixtures(dataset.schedule_feed, today)
    matchups_df = fixtures.select("game_id", *features.TEAM_CODE_FEATURES, "local_day")
    predictions = forecaster.score(matchups_df, "local_day")
    return predictions.filter("outcome = 'scored'").drop("local_day", "outcome")


def explain_forecasts(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Return feature contributions to today's forecasts, in points relative to the average game."""
    dataset = Dataset(spark, folder)
    fixtures = schedule.get_fixtures(dataset.schedule_feed, today)
    matchups_df = fixtures.select("game_id", *features.TEAM_CODE_FEATURES, "local_day")
    contributions = Forecaster.train(dataset.team_games, season).explain(
        matchups_df, "local_day"
    )
    return contributions.drop("local_day")


def train_pregame_model(
    spark: SparkSession, folder: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on pregame form and forecast the test period to estimate the error in production."""
    games = features.with_time_split(
        _load_pregame_features(spark, folder), first_test_day
    )
    training_result = score_model.train_score_model(games)
    training_result.report_error()
    train_rows_expr = f"{training_result.games.train_rows}L AS train_rows"
    test_forecasts = training_result.test_forecasts
    return test_forecasts.selectExpr(
        "game_id", "game_date", train_rows_expr, *TARGETS, *FORECAST_COLUMNS
    )


def forecast_intervals(
    spark: SparkSession,
    folder: str,
    first_test_day: date = FIRST_TEST_DAY,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Return pregame prediction intervals for the test games and whether each covers the result."""
    games = features.with_time_split(
        _load_pregame_features(spark, folder), first_test_day
    )
    return held_out_intervals(games, coverage)


def walk_forward_backtest(
    spark: SparkSession, folder: str, first_month: date = FIRST_BACKTEST_MONTH
) -> DataFrame:
    """Return forecasts from a walk-forward backtest that retrains at the start of each month."""
    return studies.walk_forward(_load_pregame_features(spark, folder), first_month)


def upkeep_backtest(
    spark: SparkSession,
    folder: str,
    first_test_day: date = FIRST_TEST_DAY,
    days: int = 30,
) -> DataFrame:
    """Compare test-period forecasts from stale, incrementally updated and retrained forests."""
    return studies.compare_update_strategies(
        _load_pregame_features(spark, folder), first_test_day, days
    )


def tune_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate tree depth and number of trees for predicting the home margin."""
    return studies.cross_validate(_load_pregame_features(spark, folder))


def feature_importance(
    spark: SparkSession, folder: str, season: int = SEASON
) -> DataFrame:
    """Return feature importances for the points and margin forecasts."""
    return studies.compute_feature_importance(training_matchups(spark, folder, season))


def league_score_models(
    spark: SparkSession, folder: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Forecast the test games with a separate forest trained for each league."""
    games = features.with_time_split(
        _load_pregame_features(spark, folder), first_test_day
    )
    return league_models.forecast_by_league(games)


def win_probability(
    spark: SparkSession, folder: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return the predicted and odds-implied home win probabilities for the test games."""
    games = features.with_time_split(
        _load_pregame_features(spark, folder), first_test_day
    )
    return linear.predict_win_probabilities(games, Dataset(spark, folder).predictions)


def player_projection(
    spark: SparkSession, folder: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Project each player's points, rebounds and assists in the test games from their prior form."""
    history = features.with_time_split(
        player_trend_history(spark, folder), first_test_day
    )
    return linear.project_player_stats(history)
