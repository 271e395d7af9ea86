"""Tests for the standard reports, using a season small enough to verify by hand."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest

from hoopline.operators import matchups
from hoopline.queries import grades, players, teams
from hoopline.schemas import PLAYER_GAMES, PREDICTIONS, TEAM_GAMES
from tests.builders import index_rows_by_key, create_df, line, prediction, make_team_row

# Per game: AAA's points, BBB's points, and AAA's field goals made and attempted.
GAME_STATS = [
    (100, 90, 40, 80),
    (110, 112, 42, 90),
    (120, 101, 45, 85),
    (95, 105, 35, 88),
    (105, 99, 38, 82),
    (130, 120, 50, 95),
]
# One player's points, rebounds and assists in those games.
PLAYER_STATS = [(10, 5, 2), (20, 5, 4), (30, 8, 6), (0, 0, 0), (25, 7, 3), (36, 9, 7)]


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (teams.latest_matchups, ["game_date", "game_id"]),
        (players.player_game_log, ["game_id"]),
        (grades.prediction_validation, ["pred_date", "game_id"]),
    ],
)
def test_reports_are_sorted_newest_first(spark, sample_tables, query, order):
    sort_keys = [
        [row[column] for column in order]
        for row in query(spark, sample_tables).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)
