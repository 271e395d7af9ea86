"""Out-of-fold target encoding of team codes for forest models.

A split on a one-hot feature isolates a single team, which gains little with thousands of teams.
Instead, each category is encoded as one value per target: its training games' deviation from the
global mean. Regression trees already split categories by ordering them on that value, and the
encoding remains a DataFrame that is joined rather than collected to the driver.

Each training row is encoded using only the other folds, to prevent target leakage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopline.functions.numbers import random_bucket
from hoopline.functions.sql import aliased_columns
from hoopline.models.features import UNPIVOT_TEAM_CODES, TEAM_CODE_FEATURES, TRAIN
from hoopline.operators.joins import skew_join
from hoopline.schemas import SIDES
from hoopline.sources.scratch import materialize

_NUM_FOLDS = 5

# Sentinel fold for non-training rows, which are encoded using all training games.
_NO_FOLD = -1

# Smoothing prior: shrinks the effects of teams with few games by adding this many average games.
_PRIOR_GAMES = 5

_FOLD_EXPR = f"CAST({random_bucket('game_id', _NUM_FOLDS, 0, 'encoding')} AS INT)"
_ENCODING_KEY = ("side", "team_code", "fold")


@dataclass(frozen=True)
class TeamEncoding:
    """A target encoding. `effects` has a row per side, team code and fold, and a column per target."""

    effects: DataFrame

    @classmethod
    def learn(cls, games: DataFrame, target_means: Mapping[str, float]) -> TeamEncoding:
        """Fit the encoding, taking categories from all `games` and effects from training rows."""
        is_training = f"fold <> {_NO_FOLD}"
        folds_expr = f"if({TRAIN}, array({_FOLD_EXPR}, {_NO_FOLD}), array({_NO_FOLD}))"
        deviations = {
            target: f"sum(if({is_training}, {target} - {mean!r}D, 0D))"
            for target, mean in target_means.items()
        }
        fold_sums_df = (
            games.selectExpr("*", UNPIVOT_TEAM_CODES)
            .selectExpr(
                "side", "team_code", *target_means, f"explode({folds_expr}) AS fold"
            )
            .groupBy(*_ENCODING_KEY)
            .agg(*aliased_columns(deviations, games=f"count_if({is_training})"))
        )

        def sum_out_of_fold(column: str) -> str:
            return f"(sum({column}) OVER (PARTITION BY side, team_code) - {column})"

        smoothed_count = f"({sum_out_of_fold('games')} + {_PRIOR_GAMES})"
        effects = {
            target: f"round({sum_out_of_fold(target)} / {smoothed_count}, 6)"
            for target in target_means
        }
        return cls(
            materialize(
                fold_sums_df.select(*_ENCODING_KEY, *aliased_columns(effects)),
                "encoding",
            )
        )

    def apply(self, games: DataFrame, learned_from: bool = False) -> DataFrame:
        """Join both teams' effects for use by `inputs`. Set `learned_from` for training rows."""
        target_columns = ", ".join(
            name for name in self.effects.columns if name not in _ENCODING_KEY
        )
        effects_df = (
            self.effects if learned_from else self.effects.filter(f"fold = {_NO_FOLD}")
        )
        games = games.selectExpr(
            "*", f"{_FOLD_EXPR if learned_from else _NO_FOLD} AS _fold"
        )
        for side, code_column in zip(SIDES, TEAM_CODE_FEATURES):
            side_effects_df = effects_df.filter(f"side = '{side}'").selectExpr(
                f"team_code AS {code_column}",
                "fold AS _fold",
                f"struct({target_columns}) AS {code_column}_effect",
            )
            games = skew_join(games, side_effects_df, [code_column, "_fold"], "left")
        return games.drop("_fold")

    @staticmethod
    def inputs(target: str) -> dict[str, str]:
        """Return SQL for both team features of `target`. Unseen codes get 0, an average team."""
        return {
            code_column: f"coalesce({code_column}_effect.{target}, 0D)"
            for code_column in TEAM_CODE_FEATURES
        }
