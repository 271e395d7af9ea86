"""Score model evaluation: backtests, hyperparameter tuning and feature importance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame

from hoopline.functions.numbers import random_bucket
from hoopline.functions.sql import aliased_columns
from hoopline.functions.times import date_literal
from hoopline.models.features import (
    FEATURE_COLUMNS,
    TEST,
    TRAIN,
    form_features,
    with_time_split,
)
from hoopline.models.forest import DEFAULT_FOREST, Forests, ForestSettings, to_examples
from hoopline.models.score_model import train_score_model
from hoopline.models.training import SplitGames
from hoopline.models.tree_tables import forest_nodes, fit_target_forests
from hoopline.operators.joins import union_all
from hoopline.schemas import FORECAST_COLUMNS, TARGETS
from hoopline.session import run_concurrently, create_summary_df
from hoopline.sources.scratch import materialize

EVALUATION_TARGETS = ("home_points", "visitor_points", "home_plusminus")


def walk_forward(
    games: DataFrame, first_month: date, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Forecast each month from `first_month` on with a model fitted on all games before it."""
    games = materialize(
        games.selectExpr("*", "trunc(game_date, 'MM') AS month_start"), "backtest"
    )
    months = sorted(
        row.month_start for row in games.select("month_start").distinct().collect()
    )

    def run_fold(start: date) -> DataFrame:
        fold_games = games.filter(f"month_start <= {date_literal(start)}")
        training = train_score_model(with_time_split(fold_games, start), settings)
        return training.test_forecasts.select(
            "game_id",
            *aliased_columns(
                fold_start=date_literal(start),
                train_rows=f"{training.games.train_rows}L",
            ),
            *EVALUATION_TARGETS,
            *(f"pred_{target}" for target in EVALUATION_TARGETS),
        )

    # With no month to test, a fold before all games yields an empty result with the right schema.
    fold_starts = [month for month in months[1:] if month >= first_month] or [date.min]
    return union_all(
        run_concurrently(
            games.sparkSession, [partial(run_fold, start) for start in fold_starts]
        )
    )


def compare_update_strategies(
    games: DataFrame,
    first_test_day: date,
    model_age_days: int,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Forecast the games from `first_test_day` on, once per model update strategy (`upkeep`).

    The 'frozen' model is trained `model_age_days` days earlier. 'absorbed' is that model
    incrementally updated with the games since, and 'regrown' is retrained on all training games.
    An untrained model's forecasts are null.
    """
    games = materialize(with_time_split(games, first_test_day), "backtest")
    train_df = games.filter(TRAIN)
    cutoff_date = first_test_day - timedelta(model_age_days)
    cutoff_split = with_time_split(train_df.drop("split"), cutoff_date)
    fit_tasks = [
        partial(train_score_model, df, settings) for df in (cutoff_split, train_df)
    ]
    frozen, retrained = (
        training.model for training in run_concurrently(games.sparkSession, fit_tasks)
    )
    new_games = SplitGames.of(
        train_df.filter(f"game_date >= {date_literal(cutoff_date)}"), TARGETS
    )
    models = {
        "frozen": frozen,
        "absorbed": frozen.absorb(new_games, settings.seed),
        "regrown": retrained,
    }
    return union_all(
        model.predict(games.filter(TEST)).selectExpr(
            "game_id", "game_date", f"'{name}' AS upkeep", *TARGETS, *FORECAST_COLUMNS
        )
        for name, model in models.items()
    )


def cross_validate(
    games: DataFrame,
    target: str = "home_plusminus",
    depths: Sequence[int] = (3, 6, 10),
    tree_counts: Sequence[int] = (20, 100),
    num_folds: int = 3,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Cross-validate every depth and tree count on the same folds and flag the best combination.

    The forests use only the two teams' form features. `baseline_rmse` is the error of predicting
    the mean of the training folds. Errors are null if fewer than two folds contain games.
    """
    spark = games.sparkSession
    features = form_features()
    fold_expr = random_bucket("game_id", num_folds, settings.seed, "validation")
    games = materialize(
        games.select("game_id", target, *aliased_columns(features, fold=fold_expr)),
        "folds",
    )
    moments = aliased_columns(
        rows="count(*)", total=f"sum({target})", variance=f"var_pop({target})"
    )
    fold_stats = games.groupBy("fold").agg(*moments).collect()
    row_count = sum(fold.rows for fold in fold_stats)
    target_sum = sum(fold.total for fold in fold_stats)
    validation_folds = fold_stats if len(fold_stats) > 1 else []

    # Each game trains the other folds' forests. Smaller forests are pruned from the largest.
    replicated = games.selectExpr(
        "*", f"explode(sequence(0, {num_folds - 1})) AS tested"
    )
    train_df = to_examples(
        replicated.filter("tested <> fold"), features, [target], forest="tested"
    )
    max_settings = replace(settings, max_depth=max(depths), trees=max(tree_counts))
    forests = Forests.grow(train_df, "game_id", max_settings)

    def compute_forest_rmse(candidate: ForestSettings) -> float | None:
        pruned = forests.pruned(candidate.trees, candidate.max_depth)
        scored = pruned.predict(to_examples(games, features, forest="fold"))
        rmse = aliased_columns(rmse=f"sqrt(avg(pow({target} - prediction[0], 2)))")
        rmse_by_fold = dict(scored.groupBy("fold").agg(*rmse).collect())
        return _mean([rmse_by_fold[fold.fold] for fold in validation_folds])

    def compute_baseline_rmse(fold) -> float:
        bias = fold.total / fold.rows - (target_sum - fold.total) / (
            row_count - fold.rows
        )
        return (fold.variance + bias**2) ** 0.5

    param_grid = [
        replace(settings, max_depth=depth, trees=count)
        for depth, count in sorted(product(depths, tree_counts))
    ]
    cv_rmse = dict(
        zip(
            param_grid,
            run_concurrently(
                spark, [partial(compute_forest_rmse, c) for c in param_grid]
            ),
        )
    )
    best = min(param_grid, key=lambda c: (cv_rmse[c] or 0, c.trees, c.max_depth))
    results = (
        {
            "max_depth": candidate.max_depth,
            "trees": candidate.trees,
            "matchups": row_count,
            "cv_rmse": cv_rmse[candidate],
            "baseline_rmse": _mean(
                [compute_baseline_rmse(fold) for fold in validation_folds]
            ),
            "chosen": candidate == best,
        }
        for candidate in param_grid
    )
    schema = "max_depth INT, trees INT, matchups BIGINT, cv_rmse DOUBLE, baseline_rmse DOUBLE"
    return create_summary_df(spark, results, f"{schema}, chosen BOOLEAN")


def compute_feature_importance(
    games: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Fit on all `games` and rank each target's features by their share of total split gain."""
    train_df = games.selectExpr("*", "'train' AS split")
    forests = fit_target_forests(train_df, settings, EVALUATION_TARGETS)
    gain_rows = (
        forest_nodes(forests).groupBy("target", "feature_name").sum("gain").collect()
    )
    gains = {(target, name): gain for target, name, gain in gain_rows}
    rows = []
    for target in EVALUATION_TARGETS:
        total_gain = sum(gains.get((target, name), 0) for name in FEATURE_COLUMNS) or 1
        importances = [
            (name, gains.get((target, name), 0) / total_gain)
            for name in FEATURE_COLUMNS
        ]
        importances.sort(key=lambda item: (-item[1], item[0]))
        rows += [
            {
                "target": target,
                "feature_name": name,
                "importance": importance,
                "importance_rank": rank,
            }
            for rank, (name, importance) in enumerate(importances, 1)
        ]
    schema = (
        "target STRING, feature_name STRING, importance DOUBLE, importance_rank INT"
    )
    return create_summary_df(games.sparkSession, rows, schema)


def _mean(values: list[float]) -> float | None:
    return fmean(values) if values else None
