"""Prediction intervals from the forest's out-of-bag errors (Zhang et al., 2020).

Every training game is out-of-bag for about a third of the trees. Their error on that game is
representative of the forest's error on a new game, so the quantiles of these errors give
intervals without a second fit or a holdout set.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.sql import aliased_columns
from hoopline.models.features import TRAIN
from hoopline.models.forest import DEFAULT_FOREST, ForestSettings
from hoopline.models.score_model import train_score_model
from hoopline.schemas import TARGETS

COVERAGE = 0.8

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class ErrorBands:
    """Lower and upper interval offsets from the forecast for each target; None if unknown."""

    offsets: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def of(cls, forecasts: DataFrame, coverage: float = COVERAGE) -> ErrorBands:
        """Compute equal-tailed bands that contain a `coverage` fraction of the errors.

        `forecasts` must contain each target and its `pred_<target>`. Null forecasts are ignored.
        """
        if not 0 < coverage < 1:
            raise ValueError("The coverage must lie between 0 and 1")
        quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
        errors = (F.col(target) - F.col(f"pred_{target}") for target in TARGETS)
        bands = forecasts.agg(
            *(F.percentile_approx(e, quantiles, _PERCENTILE_ACCURACY) for e in errors)
        ).first()
        return cls(
            {
                target: tuple(band or (None, None))
                for target, band in zip(TARGETS, bands)
            }
        )

    def around(self, forecasts: DataFrame) -> DataFrame:
        """Add `low_<target>` and `high_<target>` bounds for each `pred_<target>` column."""
        return forecasts.withColumns(
            {
                f"{bound}_{target}": F.col(f"pred_{target}") + F.lit(offset)
                for target, band in self.offsets.items()
                for bound, offset in zip(("low", "high"), band)
            }
        )


def held_out_intervals(
    games: DataFrame,
    coverage: float = COVERAGE,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit the model and error bands on the training split and evaluate them on the test split.

    Returns one row per test game and `target`, with the `forecast`, its `low` and `high` bounds,
    the `actual` value and a `covered` flag. The result is empty if there are no training games.
    """
    training = train_score_model(games, settings)
    oob_forecasts = training.model.out_of_bag(
        training.games.rows.filter(TRAIN), settings.seed
    )
    intervals = ErrorBands.of(oob_forecasts, coverage).around(training.test_forecasts)
    stack_args = ", ".join(
        f"'{t}', pred_{t}, low_{t}, high_{t}, bigint({t})" for t in TARGETS
    )
    unpivot_expr = (
        f"stack({len(TARGETS)}, {stack_args}) AS (target, forecast, low, high, actual)"
    )
    unpivoted = intervals.selectExpr("game_id", "game_date", unpivot_expr)
    return unpivoted.select(
        "*", *aliased_columns(covered="actual BETWEEN low AND high")
    )
