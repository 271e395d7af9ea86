"""Test approximate query results against exact reference values."""

import math

import numpy as np
import pytest

from hoopline.models.ratings import compute_adjusted_ratings
from hoopline.operators.matchups import matchups
from hoopline.queries import common_sql, grades, grades_sql, players, teams
from hoopline.sources.dataset import Dataset
from tests.builders import index_rows_by_key
from tests.compare import connect_duckdb


@pytest.fixture(params=["sample_tables", "hostile_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, statement):
    with connect_duckdb(folder) as connection:
        return connection.sql(statement).fetchall()


def assert_near_rank(estimate, values, quantile, relative_error):
    values, n = sorted(values), len(values)
    min_rank = math.floor((quantile - relative_error) * n)
    max_rank = math.ceil((quantile + relative_error) * n) + 1
    assert values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]


def test_ratings_match_exact_linear_solution(spark, folder):
    columns = "home_code, visitor_code, CAST(home_points AS BIGINT) - visitor_points"
    games = run_exact_query(
        folder, f"SELECT {columns} FROM ({common_sql.MATCHUPS}) WHERE season = 2025"
    )
    team_index = {
        code: i
        for i, code in enumerate(sorted({code for g in games for code in g[:2]}))
    }
    matchup_counts = np.zeros((len(team_index), len(team_index)))
    margins = np.zeros(len(team_index))
    for home, visitor, margin in games:
        for team, opponent, sign in ((home, visitor, 1), (visitor, home, -1)):
            matchup_counts[team_index[team], team_index[opponent]] += 1
            margins[team_index[team]] += sign * margin
    games_played = matchup_counts.sum(axis=1)
    exact_ratings = 100 + np.linalg.solve(
        np.diag(games_played + 5) - matchup_counts, margins
    )

    ratings = index_rows_by_key(teams.adjusted_team_ratings(spark, folder), "team_code")
    assert set(ratings) == set(team_index)
    for code, i in team_index.items():
        expected = (
            games_played[i],
            margins[i],
            exact_ratings[i],
            matchup_counts[i] @ exact_ratings / games_played[i],
        )
        assert ratings[code][1:] == pytest.approx(expected, abs=1e-6, rel=0)


def test_ratings_raise_when_not_converged(spark, sample_tables):
    with pytest.raises(RuntimeError, match="converge"):
        compute_adjusted_ratings(
            matchups(Dataset(spark, sample_tables).team_games), max_passes=2
        )


def test_error_quantiles_are_within_rank_tolerance(spark, folder):
    actual_columns = {
        name: f"actual_{name}"
        for name in ("home_points", "visitor_points", "total_points")
    }
    errors = {
        (season, target): values
        for target, actual in {
            **actual_columns,
            "home_plusminus": "actual_plusminus",
        }.items()
        for season, values in run_exact_query(
            folder,
            f"SELECT season, list(abs({target} - {actual})) FROM ({grades_sql.GRADED}) GROUP BY 1",
        )
    }
    quantiles = index_rows_by_key(
        grades.approx_error_quantiles(spark, folder), "season", "target", "pct"
    )
    assert set(quantiles) == {
        (*group, pct) for group in errors for pct in (50, 80, 95, 99)
    }
    for (season, target, pct), row in quantiles.items():
        assert row.games == len(errors[season, target])
        assert_near_rank(row.abs_error, errors[season, target], pct / 100, 0.001)


def test_player_percentiles_are_within_rank_tolerance(spark, folder):
    query_template = (
        "SELECT season, team_code, list({}) FROM player_games WHERE minutes_played > 0"
    )
    stat_exprs = {
        "points": "points",
        "pra": "CAST(points AS BIGINT) + tot_reb + assists",
    }
    groups = {
        (season, code, stat): values
        for stat, expr in stat_exprs.items()
        for season, code, values in run_exact_query(
            folder, f"{query_template.format(expr)} GROUP BY ALL"
        )
    }
    rows = index_rows_by_key(
        players.approx_player_percentiles(spark, folder), "season", "team_code", "stat"
    )
    assert set(rows) == set(groups)
    for key, values in groups.items():
        row = rows[key]
        assert (row.line_count, row.lowest, row.highest) == (
            len(values),
            min(values),
            max(values),
        )
        for pct in (25, 50, 75, 90):
            assert_near_rank(row[f"p{pct}"], values, pct / 100, 0.01)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    counts_sql = (
        "count(*), count(DISTINCT player_id), count(DISTINCT game_id) FROM player_games"
    )
    exact_counts = run_exact_query(
        folder,
        f"""SELECT 'team', season, team_code, {counts_sql} GROUP BY season, team_code
        UNION ALL SELECT 'season', season, 'ALL', {counts_sql} GROUP BY season
        UNION ALL SELECT 'total', -1, 'ALL', {counts_sql} HAVING count(*) > 0""",
    )
    rows = index_rows_by_key(
        players.approx_distinct_players(spark, folder), "grain", "season", "team_code"
    )
    assert len(rows) == len(exact_counts)
    for *key, line_count, player_count, game_count in exact_counts:
        row = rows[tuple(key)]
        assert row.line_count == line_count
        assert (row.players, row.games) == pytest.approx(
            (player_count, game_count), rel=0.03, abs=1
        )
