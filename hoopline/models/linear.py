"""Linear models for home win probabilities and player projections."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.outcomes import implied_chance
from hoopline.functions.sql import aliased_columns
from hoopline.models.features import TEST, TRAIN, form_features
from hoopline.operators.players import HISTORY_STATS
from hoopline.session import run_concurrently
from hoopline.settings import SHORT_TREND_GAMES
from hoopline.sources.scratch import materialize

PROJECTED_STATS = ("points", "tot_reb", "assists")


def _assemble_features(feature_columns: Iterable[str]) -> Column:
    return array_to_vector(F.array(*feature_columns)).alias("features")


def _linear_term(
    model: LinearRegressionModel | LogisticRegressionModel,
    feature_columns: Iterable[str],
) -> str:
    """Return a fitted model's linear predictor as SQL, so scoring needs no feature vectors."""
    weights = model.coefficients.toArray().tolist()
    terms = (f"{weight!r}D * {name}" for weight, name in zip(weights, feature_columns))
    # The intercept is infinite when all labels are identical.
    return f"(double('{model.intercept!r}') + {' + '.join(terms)})"


def predict_win_probabilities(
    games: DataFrame, predictions: DataFrame, reg_param: float = 0.05
) -> DataFrame:
    """Return predicted and odds-implied home win probabilities for test games, excluding ties.

    Fits a logistic regression on both teams' form. The features are highly collinear, so L2
    regularization (`reg_param`) stabilizes the fit.
    """
    features = form_features()
    decided_games = games.filter("home_plusminus <> 0").select(
        "game_id",
        "split",
        *aliased_columns(features, home_won="CAST(home_plusminus > 0 AS INT)"),
    )
    decided_games = materialize(decided_games, "decided")
    train_df = decided_games.filter(TRAIN).select(
        _assemble_features(features), "home_won"
    )
    if train_df.isEmpty():
        test_df, log_odds = decided_games.limit(0), "0D"
    else:
        model = LogisticRegression(
            labelCol="home_won", regParam=reg_param, tol=1e-4
        ).fit(train_df)
        test_df = decided_games.filter(TEST)
        log_odds = _linear_term(model, features)
    market_df = predictions.select(
        "game_id",
        *aliased_columns(
            market_chance=implied_chance("home_ml_odds", "visitor_ml_odds")
        ),
    )
    probability_expr = f"1 / (1 + exp(-{log_odds})) AS home_win_chance"
    return test_df.selectExpr("game_id", "home_won", probability_expr).join(
        market_df, "game_id", "left"
    )


def project_player_stats(
    history: DataFrame, min_games: int = SHORT_TREND_GAMES, reg_param: float = 0.001
) -> DataFrame:
    """Project player statistics for the test rows from their pre-game averages.

    `history` is the output of `compute_trend_history` with a `split` column added. Least squares
    has a closed-form solution, so each statistic is fitted in one pass over the rows.
    """
    features = [
        f"avg_{stat}_{window}" for stat in HISTORY_STATS for window in ("short", "long")
    ]
    columns = ["player_id", "game_id", "game_date", *PROJECTED_STATS]
    player_games = history.filter(f"prior_games >= {min_games:d}").select(
        *columns, *features, "split"
    )
    player_games = materialize(player_games, "projection-lines")
    train_df = player_games.filter(TRAIN).select(
        _assemble_features(features), *PROJECTED_STATS
    )

    def fit_projection(stat: str) -> str:
        model = LinearRegression(
            labelCol=stat, regParam=reg_param, solver="normal"
        ).fit(train_df)
        return f"greatest(0D, {_linear_term(model, features)})"

    if train_df.isEmpty():
        test_df, formulas = player_games.limit(0), ["0D"] * len(PROJECTED_STATS)
    else:
        fit_tasks = [partial(fit_projection, stat) for stat in PROJECTED_STATS]
        test_df, formulas = player_games.filter(TEST), run_concurrently(
            player_games.sparkSession, fit_tasks
        )
    projection_exprs = {
        f"pred_{stat}": formula for stat, formula in zip(PROJECTED_STATS, formulas)
    }
    return test_df.select(*columns, *aliased_columns(projection_exprs)).selectExpr(
        "*", f"{' + '.join(projection_exprs)} AS pred_pra"
    )
