"""Training results: a fitted model, its train/test data, forecasts and holdout errors."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from statistics import fmean
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from hoopline.functions.sql import aliased_columns
from hoopline.models.features import TEAM_CODE_FEATURES, TEST, TRAIN
from hoopline.operators.form import SIDE_FORM_COLUMNS
from hoopline.sources.scratch import materialize

log = logging.getLogger(__name__)


class GameModel(Protocol):
    """A model that forecasts a game from its date, team codes and both teams' rolling form."""

    targets: Sequence[str]
    is_trained: bool

    def predict(self, games: DataFrame) -> DataFrame:
        """Add `pred_<target>` for each target, null if the model had no training data."""

    def save(self, path: str) -> None:
        """Write the model to a directory that does not already contain one."""


@dataclass(frozen=True)
class SplitGames:
    """Materialized games with their `split`, and the mean of each target over the training rows."""

    rows: DataFrame
    train_rows: int
    test_rows: int
    means: Mapping[str, float]

    @classmethod
    def of(cls, games: DataFrame, targets: Sequence[str]) -> SplitGames:
        columns = (
            "game_id",
            "game_date",
            *TEAM_CODE_FEATURES,
            *SIDE_FORM_COLUMNS,
            *targets,
            "split",
        )
        df = materialize(games.select(*columns), "games")
        summary = df.agg(
            *aliased_columns(
                {
                    name: f"coalesce(avg({name}) FILTER (WHERE {TRAIN}), 0)"
                    for name in targets
                }
            ),
            *aliased_columns(
                train_rows=f"count_if({TRAIN})", test_rows=f"count_if({TEST})"
            ),
        ).first()
        return cls(
            df, summary.train_rows, summary.test_rows, {t: summary[t] for t in targets}
        )


class HoldoutError(NamedTuple):
    """The mean squared error of the model and of a baseline that predicts the training mean.

    Both are None if the training set or the test set is empty.
    """

    mse: float | None
    baseline_mse: float | None


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its training and test games."""

    model: GameModel
    games: SplitGames

    @cached_property
    def test_forecasts(self) -> DataFrame:
        """Test games with their forecasts, materialized so that they are scored only once."""
        return materialize(self._forecast(TEST), "test-forecasts")

    @property
    def forecasts(self) -> DataFrame:
        """All games with their forecasts."""
        return self._forecast(TRAIN).unionByName(self.test_forecasts)

    def holdout_errors(self) -> dict[str, HoldoutError]:
        """Return the test set errors per target, plus their mean under the 'all' key."""
        targets = self.model.targets
        if not (self.games.train_rows and self.games.test_rows):
            return dict.fromkeys((*targets, "all"), HoldoutError(None, None))
        mse_exprs = {
            target: f"struct(avg(pow({target} - pred_{target}, 2)),"
            f" avg(pow({target} - {self.games.means[target]!r}D, 2)))"
            for target in targets
        }
        row = self.test_forecasts.agg(*aliased_columns(mse_exprs)).first()
        errors = {target: HoldoutError(*row[target]) for target in targets}
        return errors | {"all": HoldoutError(*map(fmean, zip(*errors.values())))}

    def report_error(self) -> None:
        """Log the overall holdout error and its baseline."""
        log.info(
            "Trained on %d games; mean squared error on %d held-out games is %s (baseline %s)",
            self.games.train_rows,
            self.games.test_rows,
            *self.holdout_errors()["all"],
        )

    def _forecast(self, split_filter: str) -> DataFrame:
        """Score the games matching `split_filter`; return no rows if the training set is empty."""
        games = self.games.rows.filter(
            split_filter if self.games.train_rows else "false"
        )
        return self.model.predict(games)
