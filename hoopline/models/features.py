"""What the score models may know about a game, and which games they learn from."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from hoopline.functions.numbers import random_bucket
from hoopline.functions.sql import aliased_columns
from hoopline.functions.times import CALENDAR_FIELDS, calendar_fields, date_literal
from hoopline.operators.form import SIDE_FORM_COLUMNS
from hoopline.operators.history import with_rolling_sums
from hoopline.operators.joins import skew_join
from hoopline.operators.matchups import BOX_SCORE, pregame_matchups
from hoopline.schemas import SIDES
from hoopline.settings import SEED, TEST_FRACTION
from hoopline.sources.scratch import materialize

TEAM_CODE_FEATURES = tuple(f"{side}_code" for side in SIDES)

# The model's inputs in their fixed order.
FEATURE_COLUMNS = (*CALENDAR_FIELDS, *TEAM_CODE_FEATURES, *SIDE_FORM_COLUMNS)

# Generator: a game's two codes as rows of `side` and `team_code`.
UNPIVOT_TEAM_CODES = (
    "stack(2, 'home', home_code, 'visitor', visitor_code) AS (side, team_code)"
)

TRAIN, TEST = "split = 'train'", "split = 'test'"

_SPLIT_BUCKETS = 1_000_000


def form_features() -> dict[str, str]:
    """Both sides' averages; a ratio without attempts counts as 0."""
    return {column: f"coalesce({column}, 0D)" for column in SIDE_FORM_COLUMNS}


def numeric_features(day: str = "game_date") -> dict[str, str]:
    """All inputs but the two team codes, as doubles."""
    calendar = {
        name: f"CAST({sql} AS DOUBLE)" for name, sql in calendar_fields(day).items()
    }
    return calendar | form_features()


def games_with_history(team_games: DataFrame, season: int | None = None) -> DataFrame:
    """The leak-free rows of `season`, or of all seasons, in which both sides have played before."""
    games = pregame_matchups(team_games, season, results=BOX_SCORE)
    return games.filter("home_prior_games > 0 AND visitor_prior_games > 0")


def with_random_split(
    games: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split`, drawn from the game id, so a game keeps its side as the table grows."""
    held_out = f"{random_bucket('game_id', _SPLIT_BUCKETS, seed, 'split')} < {round(test_share * _SPLIT_BUCKETS)}"
    return games.selectExpr("*", f"if({held_out}, 'test', 'train') AS split")


def with_time_split(games: DataFrame, first_test_day: date) -> DataFrame:
    """Add `split`: games before `first_test_day` train, the others test."""
    earlier = f"game_date < {date_literal(first_test_day)}"
    return games.selectExpr("*", f"if({earlier}, 'train', 'test') AS split")


def build_one_hot_vocabulary(games: DataFrame) -> DataFrame:
    """The one-hot vocabulary: a `feature_index` for every home code, then every visitor code.

    The vocabulary grows with the teams, so it is numbered as a table and never collected.
    """
    slots, _ = _build_vocabulary_with_size(games)
    return slots


def build_sparse_matrix(games: DataFrame) -> DataFrame:
    """The one-hot input matrix of training rows, as one row per game and filled slot."""
    games = materialize(
        games.select(
            "game_id", *TEAM_CODE_FEATURES, *aliased_columns(numeric_features())
        ),
        "matrix-games",
    )
    slots, codes = _build_vocabulary_with_size(games)
    cells = [(f"{i}L", f"'{name}'", name) for i, name in enumerate(CALENDAR_FIELDS)]
    for side, code in zip(SIDES, TEAM_CODE_FEATURES):
        side_slots = slots.filter(f"side = '{side}'").selectExpr(
            f"team_code AS {code}", f"feature_index AS {side}_slot"
        )
        games = skew_join(games, side_slots, [code])
        cells.append((f"{side}_slot", f"concat('{code}=', {code})", "1D"))
    averages = enumerate(SIDE_FORM_COLUMNS, len(CALENDAR_FIELDS) + codes)
    cells += [(f"{i}L", f"'{name}'", name) for i, name in averages]
    values = ", ".join(value for cell in cells for value in cell)
    return games.selectExpr(
        "game_id",
        f"stack({len(cells)}, {values}) AS (feature_index, feature_name, feature_value)",
    )


def _build_vocabulary_with_size(games: DataFrame) -> tuple[DataFrame, int]:
    """The one-hot slots and their number."""
    codes = (
        games.selectExpr(UNPIVOT_TEAM_CODES)
        .groupBy("side", "team_code")
        .agg(*aliased_columns(games="count(*)"))
    )
    codes = materialize(codes, "codes")
    home_codes, all_codes = codes.selectExpr(
        "count_if(side = 'home')", "count(*)"
    ).first()
    first_slot = f"{len(CALENDAR_FIELDS)} + if(side = 'home', 0L, {home_codes}L)"
    slots = with_rolling_sums(codes, "side", ["team_code"]).select(
        "side",
        "team_code",
        *aliased_columns(
            code_index="rows_before", feature_index=f"{first_slot} + rows_before"
        ),
        "games",
    )
    return slots, all_codes
