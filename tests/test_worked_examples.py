"""Test queries on small synthetic tables against results hand-computed from their requirements."""

from datetime import date, datetime
from functools import partial
from math import sqrt

import pytest

from hoopline.queries import feeds, grades, players, streams, teams
from tests import builders as make
from tests.builders import (
    entry,
    event,
    make_game_rows,
    line,
    make_odds_response,
    page,
    prediction,
    make_team_row,
)
from tests.compare import assert_same_rows, run_checks_concurrently

JAN_1 = date(2026, 1, 1)
JAN_2 = date(2026, 1, 2)
FEB_1 = date(2026, 2, 1)
DAY = date(2026, 3, 4)
START = "2026-03-04T23:00:00Z"
TODAY = date(2026, 3, 31)
TONIGHT = "2026-03-31T23:00:00Z"


def make_timestamp(hour, day=4):
    return datetime(2026, 3, day, hour)


def make_odds_snapshot(hour, home_team="Team AAA", **prices):
    return make_odds_response(
        DAY,
        [event(START, home_team, "Team BBB", **prices)],
        fetched_at=make_timestamp(hour),
    )


# A correct pick, an incorrect underdog pick, a pick in a tied game, and a game with no result.
GRADED_TABLES = {
    "team_games": [
        *make_game_rows(1, JAN_1, "AAA", "BBB", 100, 90),
        *make_game_rows(2, JAN_1, "AAA", "BBB", 80, 90),
        *make_game_rows(3, FEB_1, "BBB", "AAA", 95, 95),
    ],
    "predictions": [
        prediction(1, "AAA", "BBB", (103, 90), (1.5, 2.5), pred_date=JAN_1),
        prediction(2, "AAA", "BBB", (79, 74), (3, 1), pred_date=JAN_1),
        prediction(3, "BBB", "AAA", (95, 97), (2, 2), pred_date=FEB_1),
        prediction(4, "AAA", "BBB", (99, 90), (2, 3), pred_date=FEB_1),
    ],
}
# Prediction errors: home points 3, -1, 0; visitor 0, -16, 2; totals 3, -17, 2; margins 3, 15, -2.
JANUARY_METRICS = (2, sqrt(10 / 2), sqrt(256 / 2), sqrt(298 / 2), sqrt(234 / 2), 50.0)
FEBRUARY_METRICS = (1, 0.0, 2.0, 2.0, 2.0, 100.0)
OVERALL_METRICS = (
    3,
    sqrt(10 / 3),
    sqrt(260 / 3),
    sqrt(302 / 3),
    sqrt(238 / 3),
    200 / 3,
)

VALID_SHOOTING_STATS = {"fgm": 2, "tpm": 1, "ftm": 1}
IRREGULAR_NAME_EVENTS = [
    event(START, " team aaa", "Kilns"),
    event(START, "Kilns", None),
]

# Maps each query to its input tables and expected rows.
EXAMPLES = {
    grades.scorecard_history: (
        GRADED_TABLES,
        [("east", JAN_1, *JANUARY_METRICS), ("east", FEB_1, *OVERALL_METRICS)],
    ),
    grades.scorecard_by_league_month: (
        GRADED_TABLES,
        [
            ("month", "east", "2026-01", *JANUARY_METRICS),
            ("month", "east", "2026-02", *FEBRUARY_METRICS),
            ("league", "east", "ALL", *OVERALL_METRICS),
            ("total", "ALL", "ALL", *OVERALL_METRICS),
        ],
    ),
    grades.pick_returns: (
        GRADED_TABLES,
        [
            ("2026-01", 0, 1, 1, 0, 0, 1.5, 1.5),
            ("2026-01", 1, 1, 0, 0, 1, 0.0, 0.0),
            ("2026-02", 0, 1, 0, 1, 0, 1.0, 1.0),
        ],
    ),
    grades.model_vs_market: (
        GRADED_TABLES,
        [(10, 1, 1, 1, 1, 0.625), (5, 1, 0, 1, 0, 0.25)],
    ),
    grades.team_forecast_bias: (
        GRADED_TABLES,
        [
            ("AAA", "home", 2, 91.0, 90.0, 2.0, 1, 1),
            ("BBB", "visitor", 2, 82.0, 90.0, 8.0, 0, 1),
            ("BBB", "home", 1, 95.0, 95.0, 0.0, 0, 0),
            ("AAA", "visitor", 1, 97.0, 95.0, 2.0, 1, 0),
        ],
    ),
    grades.ungraded_forecasts: (
        {
            "team_games": [
                *make_game_rows(1, JAN_1, "AAA", "BBB"),
                make_team_row(2, "AAA", 1),
            ],
            "predictions": [
                prediction(i, "AAA", "BBB", pred_date=DAY) for i in range(1, 6)
            ],
            "schedule_feed": [
                page(
                    DAY,
                    [entry(3, START, "In Play"), entry(4, START)],
                    fetched_at=make_timestamp(1),
                ),
                page(
                    DAY,
                    [entry(3, START), entry(4, "TBD", "Postponed")],
                    fetched_at=make_timestamp(2),
                ),
            ],
        },
        [
            (2, DAY, None, None, 1, "faulty_result"),
            (3, DAY, "Finished", DAY, 0, "not_loaded"),
            (4, DAY, "Postponed", None, 0, "not_finished"),
            (5, DAY, None, None, 0, "unknown_game"),
        ],
    ),
    # Game 1 has no previous game, game 2 is on the same day, and game 3 is a month later.
    grades.rest_day_effects: (
        GRADED_TABLES,
        [(0, 0, 1, 0, -10.0, 5.0), (4, 4, 1, 0, 0.0, -2.0)],
    ),
    # Predictions are made at 18:00 and games start at 23:00. Game 2 has no odds snapshot in between.
    grades.closing_line_value: (
        {
            "predictions": [
                prediction(i, "", "", (90, 99), (2, 2), pred_date=DAY) for i in (1, 2)
            ],
            "schedule_feed": [
                page(DAY, [entry(1, START), entry(2, START, home="CCC")])
            ],
            "tipoff_odds_feed": [
                make_odds_snapshot(17, FanDuel=(1, 9)),
                make_odds_snapshot(19, FanDuel=(2, 3)),
                make_odds_snapshot(21, FanDuel=(4.5, 1.5)),
                make_odds_snapshot(22, FanDuel=("OFF", 1.1), Other=(5, 5)),
                make_odds_snapshot(23, FanDuel=(9, 1)),
                make_odds_snapshot(18, "Team CCC", FanDuel=(3, 1)),
                make_odds_snapshot(23, "Team CCC", FanDuel=(3, 1)),
            ],
        },
        [(1, DAY, make_timestamp(21), "visitor", 2.0, 1.5, 0.75 - 0.5)],
    ),
    feeds.best_prices: (
        {
            "odds_feed": [
                make_odds_snapshot(
                    9, Zed=(2.5, 1.5), Bet=(2.5, None), FanDuel=(1, "OFF")
                )
            ]
        },
        [
            (DAY, "east", 0, "home", "Team AAA", 3, 2.0, 2.5, "Bet", 1.0),
            (DAY, "east", 0, "away", "Team BBB", 1, 1.5, 1.5, "Zed", None),
        ],
    ),
    feeds.bookmaker_margins: (
        {
            "odds_feed": [
                make_odds_snapshot(8, Bet=(1, 1)),
                make_odds_snapshot(9, Bet=(2, 2), Zed=(2, "OFF")),
                make_odds_snapshot(9, Bet=(1.25, 2)) | {"league": "west"},
            ]
        },
        [("Bet", 2, 0.15, 0.0, 0.3)],
    ),
    feeds.unmatched_odds_names: (
        {
            "schedule_feed": [page(DAY, [entry(1, START)])],
            "odds_feed": [
                *[make_odds_response(DAY, IRREGULAR_NAME_EVENTS)] * 2,
                make_odds_response(TODAY, [event(TONIGHT, "Team BBB", "Kilns")]),
            ],
        },
        [(" team aaa", 1, DAY, DAY, "Team AAA"), ("Kilns", 3, DAY, TODAY, None)],
    ),
    # Box scores arrive 19, 43 and 46 hours after tip-off; loads run 19 and 43 hours after tip-off.
    feeds.result_delays: (
        {
            "schedule_feed": [
                page(
                    DAY,
                    [entry(i, START) for i in range(4)],
                    fetched_at=make_timestamp(2, 5),
                )
            ],
            "team_box_feed": [
                *(
                    make.box(i, [make.team_record("AAA")], fetched_at=fetched_at)
                    for i, fetched_at in enumerate(
                        [
                            make_timestamp(18, 5),
                            make_timestamp(18, 6),
                            make_timestamp(21, 6),
                        ]
                    )
                ),
                make.box(3, [], fetched_at=make_timestamp(3, 5)),
            ],
        },
        [("east", 4, 1, 1, 1, 1, 36.0, 46.0)],
    ),
    feeds.box_score_revisions: (
        {
            "team_box_feed": [
                make.box(1, [make.team_record("AAA")], fetched_at=make_timestamp(1)),
                make.box(
                    1, [make.team_record("AAA", fga=9)], fetched_at=make_timestamp(2)
                ),
                make.box(
                    1,
                    [make.team_record("AAA", fgm=41, blocks=2)],
                    fetched_at=make_timestamp(3),
                ),
                make.box(2, [make.team_record("AAA"), make.team_record("AAA", fgm=1)]),
            ]
        },
        [
            (1, "AAA", "fgm", 40.0, 41.0, make_timestamp(3)),
            (1, "AAA", "blocks", None, 2.0, make_timestamp(3)),
        ],
    ),
    teams.audit_team_games: (
        {
            "team_games": [
                *make_game_rows(1, DAY, "AAA", "BBB", 6, 6, **VALID_SHOOTING_STATS),
                *make_game_rows(2, DAY, "AAA", "BBB", 6, 3, **VALID_SHOOTING_STATS),
                *make_game_rows(3, DAY, "AAA", "BBB", 7, 9, fga=0, fta=0, tot_reb=0),
                make_team_row(
                    4, "AAA", 1, points=6, team_name="", **VALID_SHOOTING_STATS
                ),
                make_team_row(
                    5,
                    "AAA",
                    1,
                    points=6,
                    plusminus=0,
                    team_name=" ",
                    **VALID_SHOOTING_STATS
                ),
                make_team_row(
                    5, "BBB", 0, points=6, plusminus=2, **VALID_SHOOTING_STATS
                ),
            ]
        },
        [
            (2, "points_vs_shots", 1),
            (2, "quarters", 1),
            (3, "no_statistics", 2),
            (4, "sides", 1),
            (4, "blank_name", 1),
            (5, "margin", 1),
        ],
    ),
    # Six games share a date, so game_id breaks the tie: the lowest is the oldest and is excluded.
    teams.opponent_allowed: (
        {
            "team_games": [
                row
                for i in range(6)
                for row in make_game_rows(i, DAY, "AAA", "BBB", i, 10 * i, fga=3, tpa=0)
            ]
        },
        [
            ("AAA", 5, 30.0, 1.0, 1.0, 1.0, 33.33, None),
            ("BBB", 5, 3.0, 1.0, 1.0, 1.0, 33.33, None),
        ],
    ),
    teams.head_to_head: (
        {
            "team_games": [
                *GRADED_TABLES["team_games"],
                *make_game_rows(4, JAN_2, "BBB", "AAA", 70, 77),
            ],
            "schedule_feed": [
                page(
                    TODAY,
                    [
                        entry(8, TONIGHT, "Scheduled"),
                        entry(9, TONIGHT, "Scheduled", "CCC"),
                    ],
                )
            ],
        },
        [
            (8, "AAA", "BBB", FEB_1, 4, 2, 1, 1.75, 174.25),
            (9, "CCC", "BBB", None, 0, 0, 0, None, None),
        ],
    ),
    players.reconcile_player_totals: (
        {
            "team_games": [
                make_team_row(i, "AAA", 1, player_imported=imported_flag)
                for i, imported_flag in {2: 0, 3: None, 4: 1, 5: 1, 6: 1}.items()
            ],
            "player_games": [
                line(1, 1),
                line(1, 4),
                line(1, 4),
                line(1, 5, assists=0),
                line(1, 6),
            ],
        },
        [
            (1, "AAA", None, None, None, 1, 1, 1, 1, 1, "no_team_row"),
            (2, "AAA", 1, 1, 1, 0, 0, None, None, None, "pending"),
            (3, "AAA", 1, 1, 1, 0, 0, None, None, None, "no_lines"),
            (4, "AAA", 1, 1, 1, 2, 1, 2, 2, 2, "repeated_lines"),
            (5, "AAA", 1, 1, 1, 1, 1, 1, 1, 0, "mismatch"),
            (6, "AAA", 1, 1, 1, 1, 1, 1, 1, 1, "ok"),
        ],
    ),
    # Games 1 and 2 share a date, and game 9 has no date.
    players.player_directory: (
        {
            "team_games": GRADED_TABLES["team_games"],
            "player_games": [
                *[line(1, 1)] * 2,
                line(1, 2, "BBB"),
                line(1, 9, "CCC"),
                line(0, 9),
            ],
        },
        [
            (1, "Ava", "No1", "Team BBB", "BBB", 3, 3, JAN_1, JAN_1),
            (0, "Ava", "No0", "Team AAA", "AAA", 1, 1, None, None),
        ],
    ),
    players.player_vs_opponent: (
        {
            "team_games": GRADED_TABLES["team_games"],
            "player_games": [
                *(line(1, 1, points=points) for points in (3, 10)),
                line(1, 2, points=15),
                line(1, 3, "BBB", points=0),
                line(2, 3, "aaa"),
            ],
        },
        [
            (1, "BBB", 2, JAN_1, 12.5, 1.0, 1.0, 1.0, 14.5, 10.33),
            (1, "AAA", 1, FEB_1, 0.0, 1.0, 1.0, 1.0, 2.0, 10.33),
        ],
    ),
    # Every player scores 10 in each of the last three games; only their first-game points differ.
    players.trend_leaders: (
        {
            "team_games": [
                row for i in range(4) for row in make_game_rows(i, DAY, "AAA", "BBB")
            ],
            "player_games": [
                line(player_id, i, points=10 if i else first_game_points)
                for player_id, first_game_points in {1: 18, 2: 14, 3: 6, 4: 6}.items()
                for i in range(4)
            ],
            "schedule_feed": [page(TODAY, [entry(9, TONIGHT, "Scheduled")])],
        },
        [
            (9, "home", 1, "AAA", 3, "Ava", "No3", 10.0, 9.0, 1.0),
            (9, "home", 2, "AAA", 4, "Ava", "No4", 10.0, 9.0, 1.0),
            (9, "home", 3, "AAA", 2, "Ava", "No2", 10.0, 11.0, -1.0),
        ],
    ),
    # Two responses were fetched at 11:00; the one with the higher ID is treated as newer.
    streams.stream_odds_movement: (
        {
            "odds_feed": [
                *[make_odds_snapshot(9, Bet=(2, 2))] * 2,
                make_odds_snapshot(11, Bet=(3, 2)),
                make_odds_snapshot(11, Bet=(1.5, 2)),
                make_odds_snapshot(12, Bet=("OFF", 2), Zed=(4, None)),
            ]
        },
        [
            (
                DAY,
                "Team AAA",
                "Team BBB",
                "Bet",
                3,
                2.0,
                1.5,
                1.5,
                3.0,
                make_timestamp(11),
            ),
            (
                DAY,
                "Team AAA",
                "Team BBB",
                "Zed",
                1,
                4.0,
                4.0,
                4.0,
                4.0,
                make_timestamp(12),
            ),
        ],
    ),
    streams.stream_player_form: (
        {
            "team_games": [
                row for i in range(4) for row in make_game_rows(i, DAY, "AAA", "BBB")
            ],
            "player_games": [
                *(
                    line(7, i, points=points)
                    for i, points in [(0, 2), (1, 9), (1, 4), (2, 10)]
                ),
                line(7, 3, "BBB", points=10),
                line(8, 99),
            ],
        },
        [(7, 3, "BBB", 4, 9.67, 7.75, 1.92, 11.67, 9.75)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(query, input_dir):
        return query(spark, input_dir).collect()

    return run_checks_concurrently(
        {
            query: partial(
                run_query,
                query,
                make.write_tables(tmp_path_factory.mktemp("case"), **tables),
            )
            for query, (tables, _) in EXAMPLES.items()
        }
    )


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert_same_rows(results[query].result(), EXAMPLES[query][1])
