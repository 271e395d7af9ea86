"""Score forecasts from a separate random forest per league."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions.sql import aliased_columns
from hoopline.models.features import TEST, TRAIN, numeric_features
from hoopline.models.forest import DEFAULT_FOREST, Forests, ForestSettings, to_examples
from hoopline.operators.joins import skew_join
from hoopline.sources.scratch import materialize

LEAGUE_TARGETS = ("home_points", "visitor_points")


def forecast_by_league(
    games: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Forecast each test game with a forest fitted on the training games of its own league.

    Forecasts are null for leagues with no training games.
    """
    examples = to_examples(
        games, numeric_features().values(), LEAGUE_TARGETS, forest="league"
    )
    columns = (
        "game_id",
        "split",
        "forest",
        "numbers",
        "slots",
        "targets",
        *LEAGUE_TARGETS,
    )
    examples = materialize(examples.select(*columns), "league-games")
    scored = Forests.grow(examples.filter(TRAIN), "game_id", settings).predict(
        examples.filter(TEST)
    )
    train_counts = examples.groupBy("forest").agg(
        *aliased_columns(train_rows=f"count_if({TRAIN})")
    )
    forecast_exprs = {
        f"pred_{target}": f"prediction[{i}]" for i, target in enumerate(LEAGUE_TARGETS)
    }
    return skew_join(scored, train_counts, ["forest"]).select(
        "game_id",
        *aliased_columns(league="forest"),
        "train_rows",
        *LEAGUE_TARGETS,
        *aliased_columns(forecast_exprs),
    )
