"""Tests that the stored model is updated once per new game and retrained when required."""

from datetime import date, timedelta
from functools import partial

import pytest

from hoopline import cli
from hoopline.models.forest import ForestSettings
from hoopline.operators.form import team_form
from hoopline.queries import forecasts
from hoopline.schemas import MATCHUP_REQUESTS, TARGETS, TEAM_GAMES
from tests import builders as make
from tests.builders import create_df
from tests.compare import assert_same_rows, connect_duckdb, run_checks_concurrently
from tests.test_forecast_queries import (
    AFTER_CUTOFF_PREDICATE,
    LOADED_GAMES_SQL,
    OUTCOME_SQL,
    PREGAME_SQL,
    TARGET_COLUMNS_SQL,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=3, max_depth=3)
TEAM_CODES = ("AAA", "BBB", "CCC", "DDD")

# Maps each query to the DuckDB reference SQL for its model-independent columns.
DETERMINISTIC_COLUMNS_SQL = {
    forecasts.matchups_after_ingest: f"""
        WITH loaded AS {LOADED_GAMES_SQL}
        SELECT *, {OUTCOME_SQL.replace("team_games", "loaded")} FROM matchup_requests""",
    forecasts.upkeep_backtest: f"""
        SELECT game_id, game_date, unnest(['frozen', 'absorbed', 'regrown']) AS upkeep, {TARGET_COLUMNS_SQL}
        FROM {PREGAME_SQL} WHERE {AFTER_CUTOFF_PREDICATE}""",
}
TABLE_FIXTURES = ("sample_tables", "hostile_tables", "empty_tables")


def games(spark, game_ids):
    """Build a team games DataFrame with one game per day, in game ID order."""

    def make_game(i):
        day = date(2026, 1, 1) + timedelta(i)
        points = 80 + i * 7 % 40
        return make.make_game_rows(
            i,
            day,
            TEAM_CODES[i % 4],
            TEAM_CODES[(i + 1) % 4],
            points,
            fgm=points // 3,
            fga=90,
        )

    return create_df(spark, TEAM_GAMES, [row for i in game_ids for row in make_game(i)])


def get_root_right_sums(forecaster):
    roots_df = forecaster.model.forest.splits.where("node = 0")
    return dict(roots_df.select("tree", "right_sums").collect())


def absorbed_games(model):
    return [row.absorbed_games for row in model.editions().orderBy("edition").collect()]


def test_cli_predicts_from_stored_model_without_retraining(
    spark, store, tmp_path, monkeypatch
):
    store.team_games.create(games(spark, range(20)))
    matchup = {
        "home_code": "AAA",
        "visitor_code": "BBB",
        "match_date": date(2026, 4, 1),
    }
    requests_path = str(tmp_path / "requests")
    create_df(spark, MATCHUP_REQUESTS, [{"request_id": 1, **matchup}]).write.parquet(
        requests_path
    )

    def run_cli(output, *args):
        common_args = ("--store", store.root, "--season", "2025", "--trees", "3")
        cli.main([*args, *common_args, "--output", str(tmp_path / output)])
        return spark.read.parquet(str(tmp_path / output)).collect()

    assert [row.edition for row in run_cli("editions", "train")] == [1]
    monkeypatch.delattr("hoopline.models.forest.Forests.grow")
    latest_predictions = run_cli(
        "newest", "predict", "--requests", requests_path, "--keep-model"
    )
    assert latest_predictions == run_cli(
        "first", "predict", "--requests", requests_path, "--edition", "1"
    )
    assert latest_predictions[0].outcome == "scored"


@pytest.fixture(scope="module")
def results(request, spark):
    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    return run_checks_concurrently(
        {
            (query, name): partial(run_query, query, request.getfixturevalue(name))
            for query in DETERMINISTIC_COLUMNS_SQL
            for name in TABLE_FIXTURES
        }
    )


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
@pytest.mark.parametrize("query", DETERMINISTIC_COLUMNS_SQL)
def test_deterministic_columns_match_reference_sql(request, results, query, tables):
    with connect_duckdb(request.getfixturevalue(tables)) as connection:
        expected = connection.sql(DETERMINISTIC_COLUMNS_SQL[query])
        rows = results[query, tables].result().select(expected.columns).to_pylist()
        assert_same_rows([row.values() for row in rows], expected.fetchall())


def test_incremental_update_is_about_as_accurate_as_retraining(results):
    pdf = results[forecasts.upkeep_backtest, "sample_tables"].result().to_pandas()
    squared_errors = sum(
        (pdf[target] - pdf[f"pred_{target}"]) ** 2 for target in TARGETS
    )
    mse = squared_errors.groupby(pdf.upkeep).mean()
    assert mse["absorbed"] < mse["frozen"]
    assert mse["absorbed"] < 1.05 * mse["regrown"]
