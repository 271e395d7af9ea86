"""Test additive forecast explanations and prediction interval coverage."""

from functools import partial

import pytest

from hoopline.functions.sql import aliased_columns
from hoopline.models.features import FEATURE_COLUMNS
from hoopline.models.intervals import ErrorBands
from hoopline.queries import common_sql, forecasts
from hoopline.schemas import TARGETS
from tests.compare import assert_same_rows, connect_duckdb, run_checks_concurrently
from tests.test_forecast_queries import (
    AFTER_CUTOFF_PREDICATE,
    PREGAME_SQL,
    SCORABLE_PREDICATE,
)

# Maps each query to the DuckDB reference SQL for its model-independent columns.
DETERMINISTIC_COLUMNS_SQL = {
    forecasts.explain_forecasts: f"""
        SELECT game_id, home_code, visitor_code, unnest({["baseline", *FEATURE_COLUMNS]}) AS feature_name
        FROM ({common_sql.TODAYS_FIXTURES}) WHERE {SCORABLE_PREDICATE}""",
    forecasts.forecast_intervals: f"""
        SELECT game_id, game_date, unnest({list(TARGETS)}) AS target,
               unnest([{", ".join(TARGETS)}]) AS actual
        FROM {PREGAME_SQL} WHERE {AFTER_CUTOFF_PREDICATE}""",
}
TABLE_FIXTURES = ("sample_tables", "hostile_tables", "empty_tables")


@pytest.fixture(scope="module")
def results(request, spark):
    def run_query(query, folder):
        return query(spark, folder).toArrow()

    return run_checks_concurrently(
        {
            (query, name): partial(run_query, query, request.getfixturevalue(name))
            for query in DETERMINISTIC_COLUMNS_SQL
            for name in TABLE_FIXTURES
        }
    )


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
@pytest.mark.parametrize("query", DETERMINISTIC_COLUMNS_SQL)
def test_deterministic_columns_match_duckdb(request, results, query, tables):
    with connect_duckdb(request.getfixturevalue(tables)) as connection:
        expected = connection.sql(DETERMINISTIC_COLUMNS_SQL[query])
        rows = results[query, tables].result().select(expected.columns).to_pylist()
        assert_same_rows([row.values() for row in rows], expected.fetchall())


def test_prediction_intervals_cover_80_percent_of_holdout_results(results):
    intervals = (
        results[forecasts.forecast_intervals, "sample_tables"].result().to_pandas()
    )
    assert (
        (intervals.low < intervals.forecast) & (intervals.forecast < intervals.high)
    ).all()
    assert intervals.covered.mean() == pytest.approx(0.8, abs=0.05)
    for _, games in intervals.groupby("target"):
        baseline_width = games.actual.quantile(0.9) - games.actual.quantile(0.1)
        assert games.covered.mean() == pytest.approx(0.8, abs=0.09)
        assert (games.high - games.low).max() < 1.05 * baseline_width


def test_top_feature_for_team_points_belongs_to_same_team(results):
    explanations = (
        results[forecasts.explain_forecasts, "sample_tables"].result().to_pandas()
    )
    abs_contributions = (
        explanations.set_index("feature_name").drop("baseline")[list(TARGETS)].abs()
    )
    top_features = abs_contributions.groupby("feature_name").mean().idxmax()
    assert top_features.home_points.startswith(
        "home_"
    ) and top_features.visitor_points.startswith("visitor_")


def test_error_bands_use_residual_quantiles_and_ignore_null_forecasts(spark):
    columns = {target: "id" for target in TARGETS}
    columns |= {f"pred_{target}": "if(id <= 100, 30D, NULL)" for target in TARGETS}
    games_df = spark.range(1, 200).select(aliased_columns(columns))
    bands = ErrorBands.of(games_df, coverage=0.5)
    assert bands.offsets == dict.fromkeys(TARGETS, (-5, 45))
    bounds_df = bands.around(games_df).select("low_total_points", "high_total_points")
    assert set(bounds_df.collect()) == {(25, 75), (None, None)}
    with pytest.raises(ValueError):
        ErrorBands.of(games_df, coverage=80)
