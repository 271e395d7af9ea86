"""Tests for model properties on small synthetic seasons with a known signal."""

import logging
import random
from datetime import date, timedelta
from itertools import count, product

import pytest

from hoopline.models import features, linear, studies
from hoopline.models.encoding import TeamEncoding
from hoopline.models.forest import ForestSettings
from hoopline.models.league_models import forecast_by_league
from hoopline.models.tree_tables import (
    INSPECTED_TARGETS,
    forest_nodes,
    fit_target_forests,
)
from hoopline.schemas import (
    MATCHUP_REQUESTS,
    PREDICTIONS,
    TEAM_GAMES,
)
from hoopline.sources.feeds import ODDS, SCHEDULE
from tests.builders import index_rows_by_key, entry, create_df, make_game_rows, page

SMALL_FOREST_SETTINGS = ForestSettings(trees=10)
SHALLOW_FOREST_SETTINGS = ForestSettings(trees=10, max_depth=4)
FIRST_DAY = date(2026, 1, 1)
TEST_DAY = date(2026, 3, 1)
BASELINE_POINTS_BY_TEAM = {"AAA": 130, "BBB": 110, "aaa": 90, "": 70}
POINTS_PER_STAT = {"fgm": 3, "tpm": 9, "ftm": 6, "assists": 4, "tot_reb": 2}


def season(league="east", points_offset=0, days=range(80), first_id=0):
    """Generate three games per day, with each team's stats varying around its baseline."""
    rng = random.Random(1)
    game_ids = count(first_id)
    rows = []
    for day in days:
        for _ in range(3):
            codes = rng.sample(list(BASELINE_POINTS_BY_TEAM), 2)
            points = [
                BASELINE_POINTS_BY_TEAM[code] + points_offset + rng.randint(-5, 5)
                for code in codes
            ]
            team_rows = make_game_rows(
                next(game_ids),
                FIRST_DAY + timedelta(day),
                *codes,
                *points,
                league=league,
            )
            for row in team_rows:
                stats = {
                    name: row["points"] // divisor
                    for name, divisor in POINTS_PER_STAT.items()
                }
                rows.append(row | stats | {"fga": 90, "tpa": 35, "fta": 0})
    return rows


def split_by_time(spark, rows):
    games_df = features.games_with_history(create_df(spark, TEAM_GAMES, rows))
    return features.with_time_split(games_df, TEST_DAY)


def requests(spark, *matchups):
    rows = [
        dict(zip(MATCHUP_REQUESTS.columns, (i, *matchup)))
        for i, matchup in enumerate(matchups)
    ]
    return create_df(spark, MATCHUP_REQUESTS, rows)


def test_target_encoding_excludes_own_label_for_training_rows(spark):
    games_df = spark.sql(
        """VALUES (1, 'AAA', 'BBB', 160, 'train'), (2, 'CCC', 'BBB', 999, 'test')
        AS t(game_id, home_code, visitor_code, home_points, split)"""
    )
    encoding = TeamEncoding.learn(games_df, {"home_points": 100.0})
    effect_expr = encoding.inputs("home_points")["home_code"]
    train_df = encoding.apply(games_df.where(features.TRAIN), learned_from=True)
    assert train_df.selectExpr(effect_expr).first()[0] == 0
    scoring_df = encoding.apply(games_df).selectExpr("home_code", effect_expr)
    assert dict(scoring_df.collect()) == {"AAA": 10, "CCC": 0}


def test_backtest_skips_month_without_training_data(spark):
    games_df = features.games_with_history(
        create_df(spark, TEAM_GAMES, season(days=range(40)))
    )
    forecasts_df = studies.walk_forward(games_df, FIRST_DAY, SMALL_FOREST_SETTINGS)
    folds_df = forecasts_df.groupBy("fold_start", "train_rows").count()
    january_count = games_df.where("month(game_date) = 1").count()
    assert list(map(tuple, folds_df.collect())) == [
        (date(2026, 2, 1), january_count, 27)
    ]


def test_exported_nodes_form_trees_whose_children_aggregate_to_parents(spark):
    forests = fit_target_forests(split_by_time(spark, season()), SMALL_FOREST_SETTINGS)
    nodes = index_rows_by_key(forest_nodes(forests), "target", "tree", "node_path")
    assert {key[:2] for key in nodes if not key[2]} == set(
        product(INSPECTED_TARGETS, range(10))
    )
    assert len(nodes) == 2 * forests.splits.count() - 40
    for (target, tree, path), node in nodes.items():
        children = [nodes.get((target, tree, path + side)) for side in "LR"]
        assert (node.threshold is None) == (
            node.feature_name in (None, *features.TEAM_CODE_FEATURES)
        )
        if node.feature_name is None:
            assert children == [None, None]
        else:
            assert sum(child.samples for child in children) == node.samples
            weighted_mean = (
                sum(child.samples * child.mean_value for child in children)
                / node.samples
            )
            assert weighted_mean == pytest.approx(node.mean_value, abs=1e-9)


def test_league_forecasts_depend_only_on_own_training_games(spark):
    def forecast(rows):
        return (
            forecast_by_league(split_by_time(spark, rows), SHALLOW_FOREST_SETTINGS)
            .orderBy("game_id")
            .toPandas()
        )

    rows = (
        season()
        + season("East", 500, range(50, 70), 1000)
        + season("new", 0, [70], 2000)
    )
    rows[480:] = [
        row | {"team_code": f"other {row['team_code']}"} for row in rows[480:]
    ]
    forecasts = forecast(rows)
    counts = forecasts.groupby("league").agg(
        {"game_id": "nunique", "pred_home_points": "count"}
    )
    assert counts.T.to_dict("list") == {
        "East": [33, 33],
        "east": [63, 63],
        "new": [3, 0],
    }
    assert forecasts.query("league == 'East'").pred_home_points.between(565, 635).all()
    east_forecasts = forecasts.query("league == 'east'")
    assert (
        east_forecasts.pred_visitor_points - east_forecasts.visitor_points
    ).abs().mean() < 12

    subset_forecasts = forecast([row for row in rows[::-1] if row["game_id"] < 200])
    assert subset_forecasts.equals(east_forecasts.query("game_id < 200"))


@pytest.mark.parametrize(("home_points", "chance"), [(100, 1), (80, 0)])
def test_win_probability_stays_in_range_with_single_class_labels(
    spark, home_points, chance
):
    days = [TEST_DAY + timedelta(offset) for offset in range(-5, 1)]
    rows = [
        row
        for i, day in enumerate(days)
        for row in make_game_rows(i, day, "AAA", "BBB", home_points)
    ]
    probabilities_df = linear.predict_win_probabilities(
        split_by_time(spark, rows), create_df(spark, PREDICTIONS, [])
    )
    assert [row.home_win_chance for row in probabilities_df.collect()] == pytest.approx(
        [chance]
    )
