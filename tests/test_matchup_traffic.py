"""Tests for shuffle volume when building matchups for a single season."""

from datetime import date

from hoopline.operators.matchups import training_matchups
from hoopline.schemas import TEAM_GAMES
from tests.builders import create_df, make_game_rows
from tests.compare import metric, settings


def test_form_is_shuffled_once_and_only_for_requested_season(spark):
    rows = [
        row | {"season": 2024 + n % 2}
        for n in range(1, 21)
        for row in make_game_rows(n, date(2026, 1, n), "AAA", "BBB")
    ]
    with settings(spark, autoBroadcastJoinThreshold=-1):
        matchups_df = training_matchups(create_df(spark, TEAM_GAMES, rows), 2025)
        assert sorted(row.game_id for row in matchups_df.collect()) == list(
            range(1, 21, 2)
        )
    assert (
        0
        < metric(matchups_df, "Exchange", "shuffleRecordsWritten", carrying="avg_fgm")
        <= 20
    )
