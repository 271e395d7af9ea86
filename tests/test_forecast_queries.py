"""Test model-fitting queries for expected output rows and accuracy on held-out games."""

import math
from functools import partial

import numpy as np
import pytest

from hoopline.queries import common_sql, feeds_sql, forecasts, loads, loads_sql, streams
from hoopline.queries.players_sql import PLAYER_TREND_HISTORY
from hoopline.queries.teams_sql import PREGAME_MATCHUPS, TEAM_FORM, TRAINING_MATCHUPS
from hoopline.schemas import TARGETS
from tests.compare import assert_same_rows, connect_duckdb, run_checks_concurrently

IN_KNOWN_TEAMS_SQL = "IN (SELECT team_code FROM team_games)"
SCORABLE_PREDICATE = (
    f"home_code {IN_KNOWN_TEAMS_SQL} AND visitor_code {IN_KNOWN_TEAMS_SQL}"
)
PENDING_FORECAST_PREDICATE = (
    f"{SCORABLE_PREDICATE} AND game_id NOT IN (SELECT game_id FROM predictions)"
)
OUTCOME_SQL = f"""
CASE WHEN home_code IS NULL OR visitor_code IS NULL OR match_date IS NULL THEN 'incomplete'
     WHEN {SCORABLE_PREDICATE} THEN 'scored' ELSE 'no_history' END AS outcome"""
AFTER_CUTOFF_PREDICATE = "game_date >= DATE '2026-02-10'"
PREGAME_SQL = f"(FROM ({PREGAME_MATCHUPS}) WHERE home_prior_games > 0 AND visitor_prior_games > 0)"
TARGET_COLUMNS_SQL = ", ".join(TARGETS)
LOADED_GAMES_SQL = f"(SELECT * FROM team_games UNION ALL {loads_sql.INGEST_GAMES})"

# Maps each query to the DuckDB reference SQL for its model-independent columns.
DETERMINISTIC_COLUMNS_SQL = {
    forecasts.tune_score_model: f"""
        SELECT unnest([3, 3, 6, 6, 10, 10]) AS max_depth,
               unnest([20, 100, 20, 100, 20, 100]) AS trees, count(*) AS matchups FROM {PREGAME_SQL}""",
    forecasts.train_test_split: f"SELECT game_id, game_date FROM ({TRAINING_MATCHUPS})",
    forecasts.train_score_model: f"SELECT game_id, {TARGET_COLUMNS_SQL} FROM ({TRAINING_MATCHUPS})",
    forecasts.holdout_error: f"""
        SELECT unnest({[*TARGETS, "all"]}) AS target, count(*) AS matchups
        FROM ({TRAINING_MATCHUPS})""",
    forecasts.feature_importance: """
        SELECT unnest(['home_points', 'visitor_points', 'home_plusminus']) AS target,
               range AS importance_rank FROM range(1, 28)""",
    forecasts.predict_scheduled: f"""
        SELECT game_id, local_day AS pred_date, home_code, visitor_code,
               home_ml_odds, visitor_ml_odds
        FROM ({common_sql.TODAYS_FIXTURES})
        JOIN ({feeds_sql.FIXTURE_ODDS}) USING (game_id, local_day) WHERE {PENDING_FORECAST_PREDICATE}""",
    forecasts.forecast_box_scores: f"""
        SELECT game_id, home_code, visitor_code
        FROM ({common_sql.TODAYS_FIXTURES}) WHERE {SCORABLE_PREDICATE}""",
    forecasts.predict_matchups: f"SELECT *, {OUTCOME_SQL} FROM matchup_requests",
    forecasts.train_pregame_model: f"""
        SELECT game_id, game_date, count(*) FILTER (NOT {AFTER_CUTOFF_PREDICATE}) OVER () AS train_rows, {TARGET_COLUMNS_SQL}
        FROM {PREGAME_SQL} QUALIFY {AFTER_CUTOFF_PREDICATE}""",
    forecasts.walk_forward_backtest: f"""
        SELECT game_id, CAST(date_trunc('month', game_date) AS DATE) AS fold_start,
               rank() OVER (ORDER BY fold_start) - 1 AS train_rows, home_points, home_plusminus
        FROM {PREGAME_SQL} QUALIFY fold_start >= DATE '2026-01-01' AND train_rows > 0""",
    forecasts.league_score_models: f"""
        SELECT game_id, league, home_points, visitor_points,
               count(*) FILTER (NOT {AFTER_CUTOFF_PREDICATE}) OVER (PARTITION BY league) AS train_rows
        FROM {PREGAME_SQL} QUALIFY {AFTER_CUTOFF_PREDICATE}""",
    forecasts.win_probability: f"""
        SELECT game_id, CAST(g.home_plusminus > 0 AS INTEGER) AS home_won,
               CASE WHEN least(home_ml_odds, visitor_ml_odds) > 0
                    THEN visitor_ml_odds / (home_ml_odds + visitor_ml_odds) END AS market_chance
        FROM {PREGAME_SQL} g LEFT JOIN predictions USING (game_id)
        WHERE {AFTER_CUTOFF_PREDICATE} AND g.home_plusminus <> 0""",
    forecasts.player_projection: f"""
        SELECT player_id, game_id, game_date, points, tot_reb, assists
        FROM ({PLAYER_TREND_HISTORY}) WHERE {AFTER_CUTOFF_PREDICATE} AND prior_games >= 3""",
    streams.stream_score_requests: f"SELECT request_id, {OUTCOME_SQL} FROM matchup_requests",
    streams.stream_predict_scheduled: f"""
        SELECT game_id, local_day, home_code, visitor_code
        FROM (FROM ({common_sql.ALL_ENTRIES})
              WHERE game_status = 'Scheduled' AND local_day >= {common_sql.TODAY}
              QUALIFY row_number() OVER (
                  PARTITION BY game_id ORDER BY fetched_at, fetch_id, entry_pos) = 1)
        WHERE game_id IS NOT NULL AND {PENDING_FORECAST_PREDICATE}""",
    loads.daily_run: f"""
        WITH loaded AS {LOADED_GAMES_SQL}, boxes AS ({loads_sql.pending_boxes("loaded")})
        SELECT game_id, count(*) FILTER (step = 1) AS team_rows_added,
               count(*) FILTER (step = 2) AS player_rows_added,
               bool_or(step = 3) AS marked, bool_or(step = 4) AS predicted
        FROM (SELECT game_id, 1 AS step FROM ({loads_sql.INGEST_GAMES})
              UNION ALL SELECT game_id, 2 FROM ({loads_sql.new_player_lines("FROM boxes")})
              UNION ALL SELECT game_id, 3 FROM boxes
              UNION ALL SELECT game_id, 4 FROM ({common_sql.TODAYS_FIXTURES})
                  WHERE {PENDING_FORECAST_PREDICATE.replace("team_games", "loaded")})
        GROUP BY game_id""",
}


def run_forecast_queries(spark, folder):
    def run_query(query):
        return query(spark, folder).toArrow()

    return run_checks_concurrently(
        {query: partial(run_query, query) for query in DETERMINISTIC_COLUMNS_SQL}
    )


@pytest.fixture(scope="module")
def on_sample(spark, sample_tables):
    return run_forecast_queries(spark, sample_tables)


@pytest.fixture(scope="module")
def on_hostile(spark, hostile_tables):
    return run_forecast_queries(spark, hostile_tables)


@pytest.fixture
def result(on_sample):
    return lambda query: on_sample[query].result().to_pandas()


@pytest.fixture
def stated(sample_tables):
    with connect_duckdb(sample_tables) as connection:
        yield lambda statement: connection.sql(statement).df()


def mse(games, targets, predictions=None):
    """Return the MSE of `predictions` (default: the `pred_` columns), averaged over `targets`."""
    predictions = (
        predictions
        if predictions is not None
        else {t: games[f"pred_{t}"] for t in targets}
    )
    return np.mean([((games[t] - predictions[t]) ** 2).mean() for t in targets])


@pytest.mark.parametrize(
    "query", DETERMINISTIC_COLUMNS_SQL, ids=lambda query: query.__name__
)
@pytest.mark.parametrize("tables", ["sample", "hostile"])
def test_deterministic_columns_match_duckdb_and_forecasts_are_finite(
    request, tables, query
):
    table = request.getfixturevalue(f"on_{tables}")[query].result()
    with connect_duckdb(request.getfixturevalue(f"{tables}_tables")) as connection:
        expected = connection.sql(DETERMINISTIC_COLUMNS_SQL[query])
        rows = [row.values() for row in table.select(expected.columns).to_pylist()]
        assert_same_rows(rows, expected.fetchall())
    assert rows
    for row in table.to_pylist():
        assert all(
            math.isfinite(value) for value in row.values() if isinstance(value, float)
        )
        prefix = "pred_" if "pred_total_points" in row else ""
        points = [
            row.get(f"{prefix}{name}_points") for name in ("home", "visitor", "total")
        ]
        assert None in points or points[0] + points[1] == pytest.approx(points[2])


def test_only_fixed_size_reports_return_rows_for_empty_input(spark, empty_tables):
    futures = run_forecast_queries(spark, empty_tables)
    row_counts = {
        query.__name__: future.result().num_rows for query, future in futures.items()
    }
    nonzero_counts = {name: count for name, count in row_counts.items() if count}
    assert nonzero_counts == {
        "tune_score_model": 6,
        "holdout_error": 6,
        "feature_importance": 81,
    }


def test_split_holds_out_20_percent_per_month_and_is_used_for_training(result):
    games = result(forecasts.train_test_split)
    for _, group in [
        (None, games),
        *games.groupby(games.game_date.map(lambda day: day.month)),
    ]:
        assert abs((group.split == "test").sum() - len(group) / 5) <= 1 + 2 * math.sqrt(
            len(group)
        )
    predictions = result(forecasts.train_score_model)
    assert dict(zip(predictions.game_id, predictions.split)) == dict(
        zip(games.game_id, games.split)
    )


def test_holdout_error_matches_recomputed_mse_and_beats_mean_baseline(result):
    games = result(forecasts.train_score_model)
    holdout_games = games.query("split == 'test'")
    train_means = games.query("split == 'train'")[list(TARGETS)].mean()
    overall = result(forecasts.holdout_error).set_index("target").loc["all"]
    expected = [
        len(holdout_games),
        mse(holdout_games, TARGETS),
        mse(holdout_games, TARGETS, train_means),
    ]
    assert [overall.test_rows, overall.mse, overall.baseline_mse] == pytest.approx(
        expected
    )
    assert 0.2 < overall.mse / overall.baseline_mse < 0.7


@pytest.mark.parametrize(
    ("query", "targets"),
    [
        (forecasts.train_pregame_model, TARGETS),
        (forecasts.league_score_models, TARGETS[:2]),
    ],
)
def test_pregame_models_beat_mean_baseline_after_cutoff(result, stated, query, targets):
    games = result(query)
    train_means = stated(
        f"SELECT {TARGET_COLUMNS_SQL} FROM {PREGAME_SQL} WHERE NOT {AFTER_CUTOFF_PREDICATE}"
    ).mean()
    assert mse(games, targets) < 0.92 * mse(games, targets, train_means)


def test_backtest_beats_mean_baseline_per_monthly_fold(result, stated):
    targets = ["home_points", "visitor_points", "home_plusminus"]
    for fold_start, games in result(forecasts.walk_forward_backtest).groupby(
        "fold_start"
    ):
        train_means = stated(
            f"SELECT {TARGET_COLUMNS_SQL} FROM {PREGAME_SQL} WHERE game_date < DATE '{fold_start}'"
        ).mean()
        assert len(games) < 200 or mse(games, targets) < 0.92 * mse(
            games, targets, train_means
        )


@pytest.mark.parametrize(
    "query",
    [
        forecasts.predict_scheduled,
        forecasts.predict_matchups,
        streams.stream_predict_scheduled,
    ],
)
def test_forecast_points_correlate_with_home_team_form(result, stated, query):
    games = result(query).merge(
        stated(TEAM_FORM), left_on="home_code", right_on="team_code"
    )
    assert games.home_points.corr(games.avg_pts) > 0.6


def test_forecast_box_scores_correlate_with_form_and_match_margin(result, stated):
    games = result(forecasts.forecast_box_scores)
    games = games.merge(stated(TEAM_FORM), left_on="home_code", right_on="team_code")
    assert games.home_points.corr(games.avg_pts) > 0.6
    assert games.home_assists.corr(games.avg_assists) > 0.5
    assert (
        games.home_points - games.visitor_points - games.home_plusminus
    ).abs().median() < 1


def test_streaming_with_saved_model_matches_batch_with_retrained_model(result):
    stream_predictions = (
        result(streams.stream_score_requests).set_index("request_id").sort_index()
    )
    batch_predictions = (
        result(forecasts.predict_matchups).set_index("request_id").sort_index()
    )
    assert stream_predictions.equals(batch_predictions[stream_predictions.columns])


def test_tuning_selects_lowest_cv_rmse(result):
    grid = result(forecasts.tune_score_model)
    (best,) = grid[grid.chosen].itertuples()
    assert (
        best.cv_rmse == grid.cv_rmse.min()
        and 0.6 < best.cv_rmse / best.baseline_rmse < 0.98
    )


def test_feature_importance_for_points_favors_team_over_opponent(result):
    importances = result(forecasts.feature_importance)
    assert importances.groupby("target").importance.sum().tolist() == pytest.approx(
        [1, 1, 1]
    )
    side = importances.feature_name.str.split("_avg_").str[0]
    importance_by_side = importances.groupby(["target", side]).importance.sum()
    assert (
        importance_by_side["home_points", "home"]
        > importance_by_side["home_points", "visitor"]
    )
    assert (
        importance_by_side["visitor_points", "visitor"]
        > importance_by_side["visitor_points", "home"]
    )


def test_win_probabilities_beat_home_win_rate_baseline(result, stated):
    games = result(forecasts.win_probability)
    train_games = stated(
        f"FROM {PREGAME_SQL} WHERE NOT {AFTER_CUTOFF_PREDICATE} AND home_plusminus <> 0"
    )
    home_win_rate = (train_games.home_plusminus > 0).mean()
    assert games.home_win_chance.between(0, 1).all()
    brier_scores = [
        mse(games, ["home_won"], {"home_won": p})
        for p in (games.home_win_chance, home_win_rate)
    ]
    assert brier_scores[0] < 0.97 * brier_scores[1]


def test_player_projections_beat_three_game_rolling_mean(result, stated):
    baseline_columns = {
        "points": "avg_pts_short",
        "tot_reb": "avg_reb_short",
        "assists": "avg_ast_short",
    }
    history = stated(PLAYER_TREND_HISTORY)[
        ["player_id", "game_id", *baseline_columns.values()]
    ]
    projections = result(forecasts.player_projection).merge(history)
    for stat, baseline_column in baseline_columns.items():
        assert mse(projections, [stat]) < 0.9 * mse(
            projections, [stat], {stat: projections[baseline_column]}
        )
        assert projections[f"pred_{stat}"].min() >= 0
    assert np.allclose(
        projections.pred_pra,
        sum(projections[f"pred_{stat}"] for stat in baseline_columns),
    )
