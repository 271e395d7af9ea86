import json
from contextlib import suppress
from datetime import date, datetime

import pytest

from hoopline.operators import schedule
from hoopline.plans.feed_archive import (
    RESPONSE_REJECTS,
    archive_feeds,
    validate_archive,
)
from hoopline.sources import feeds
from hoopline.sources.landing import read_landed
from tests.builders import (
    box,
    index_rows_by_key,
    entry,
    event,
    create_df,
    make_odds_response,
    page,
    response,
)

DAY, NEXT_DAY = date(2026, 3, 4), date(2026, 3, 5)
EVENING_START_TIME = "2026-03-05T00:30:00Z"


def test_only_valid_json_with_expected_list_is_usable(spark):
    # The malformed response bodies are synthetic.
    expected_outcomes = {
        '{"response": []}': "usable",
        '\n{"x": "\\u00e9",\n "response": [null]}\n': "usable",
        None: "no_body",
        "": "malformed",
        '{"response": [{"team": {"id": 1}}]': "malformed",
        '{"response": []} trailing': "malformed",
        '{"response": []}}': "malformed",
        "{'response': []}": "malformed",
        '{"response": [], "x": NaN}': "malformed",
        '{"response": [{},]}': "malformed",
        '{"response": [{}]}],"x":[1': "malformed",
        '{"response": [{}]}],"closed":true} junk': "malformed",
        '{"response": [{}]},{"seal":"guess"}]} junk': "malformed",
        '1],"items":[{"response": []}': "malformed",
        '{"response": [], "x": 1e2.5}': "malformed",
        '{"response": [], "seal": {"x": 1e2}}': "usable",
        '{"errors": "quota"}': "no_list",
        '{"response": "none"}': "no_list",
        '[{"response": []}]': "no_list",
        "null": "no_list",
    }
    responses_df = create_df(
        spark, feeds.TEAM_BOX, [response(body, game_id=1) for body in expected_outcomes]
    )
    classified_df = feeds.with_outcome(responses_df, feeds.TEAM_BOX).select(
        "body", "outcome"
    )
    assert dict(classified_df.collect()) == expected_outcomes


@pytest.mark.parametrize(
    "feed", [feeds.SCHEDULE, feeds.ODDS], ids=lambda feed: feed.name
)
def test_malformed_body_detection_matches_strict_json_parser(spark, feed):
    records = (
        [entry(1, EVENING_START_TIME)]
        if feed.list_field
        else [event(EVENING_START_TIME, "É", "B", Bet=(1.5, 2))]
    )
    valid_body = json.dumps({feed.list_field: records} if feed.list_field else records)
    # Synthetic corruption at every position: truncate, delete a character or insert a stray one.
    bodies = {
        valid_body[:i] + suffix
        for i in range(len(valid_body) + 1)
        for suffix in (
            "",
            valid_body[i + 1 :],
            *(char + valid_body[i:] for char in '"\\,:]}[{x'),
        )
    }

    def is_json(body):
        with suppress(ValueError):
            json.loads(body)
            return True
        return False

    responses_df = create_df(
        spark, feed, [response(body, feed_date=DAY, league="east") for body in bodies]
    )
    outcomes = dict(
        feeds.with_outcome(responses_df, feed).select("body", "outcome").collect()
    )
    assert [
        body for body in bodies if is_json(body) == (outcomes[body] == "malformed")
    ] == []


def test_selects_latest_usable_response_even_if_empty(spark):
    rows = [
        box(1, [{}], fetched_at=datetime(2026, 3, 1)),
        box(1, [], fetched_at=datetime(2026, 3, 2)),
        box(1, [{}, {}], fetched_at=datetime(2026, 3, 3), http_status=503),
    ]
    latest_df = feeds.get_latest_responses(
        create_df(spark, feeds.TEAM_BOX, rows), feeds.TEAM_BOX
    )
    assert [row.records for row in latest_df.collect()] == [[]]


def test_local_day_includes_games_from_two_schedule_pages(spark):
    pages = [
        page(DAY, [entry(1, "2026-03-04T01:00:00Z"), entry(2, "2026-03-04T20:00:00Z")]),
        page(
            NEXT_DAY,
            [
                entry(3, EVENING_START_TIME),
                entry(4, "2026-03-05T20:00:00Z"),
                entry(5, "TBD"),
            ],
        ),
    ]
    games = index_rows_by_key(
        schedule.listings(create_df(spark, feeds.SCHEDULE, pages), DAY, DAY), "game_id"
    )
    assert {game_id: row.game_date for game_id, row in games.items()} == {
        2: DAY,
        3: NEXT_DAY,
    }


def test_archive_preserves_bodies_and_timestamps_and_quarantines_failures(
    spark, store, tmp_path
):
    end_of_day = datetime(2026, 3, 2, 23, 59, 59, 7)
    # The truncated response body is synthetic.
    malformed_response = response('{"response": ["é\r\n\u2028\\', end_of_day, game_id=1)
    box_responses = [box(1, [{}]), malformed_response, malformed_response]
    feed_dfs = [
        create_df(spark, feed, box_responses if feed is feeds.TEAM_BOX else [])
        for feed in feeds.FEEDS
    ]
    archive_dir = tmp_path / "archive"
    archive_feeds(feeds.Feeds(*feed_dfs), str(archive_dir))

    assert (archive_dir / "feed=team_box_feed" / "fetch_day=2026-03-02").is_dir()
    landed_df = read_landed(spark, feeds.TEAM_BOX, str(archive_dir)).drop("fetch_day")
    assert sorted(landed_df.collect()) == sorted(feed_dfs[1].collect())
    classified_df = validate_archive(store, str(archive_dir)).select(
        "outcome", "deliveries", "records"
    )
    assert set(map(tuple, classified_df.collect())) == {
        ("usable", 1, 1),
        ("malformed", 2, None),
    }
    assert [row.body for row in store.table(RESPONSE_REJECTS).read().collect()] == [
        malformed_response["body"]
    ]
