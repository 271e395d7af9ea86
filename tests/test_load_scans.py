"""Tests for table scan counts and handling of duplicate and null keys in batch loads."""

from datetime import date

from hoopline.operators import schedule
from hoopline.plans.due_load import load_due_requests
from hoopline.schemas import PLAYER_REJECTS
from hoopline.sources.feeds import PLAYER_BOX, SCHEDULE, TEAM_BOX, Feeds
from tests import builders as make
from tests.builders import index_rows_by_key, create_df
from tests.test_loads import populate_store

DAY, TODAY = date(2026, 3, 4), date(2026, 3, 5)
LARGE_ROW_COUNT = 5000


def count_rows_read(spark, action):
    """Return the number of rows Spark reads from files while running `action`."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def load(store, pages=(), team_boxes=(), player_boxes=()):
    responses = zip((SCHEDULE, TEAM_BOX, PLAYER_BOX), (pages, team_boxes, player_boxes))
    feeds = Feeds(
        *(create_df(store.spark, feed, rows) for feed, rows in responses), odds=None
    )
    return load_due_requests(store, feeds, feeds.schedule, TODAY)


def test_player_and_team_tables_are_scanned_once_before_import_flag_update(
    spark, store
):
    team_rows = [
        make.make_team_row(n, "AAA", 1, player_imported=min(n, 1))
        for n in range(LARGE_ROW_COUNT)
    ]
    populate_store(
        store, team_rows, [make.line(n, 0) for n in range(LARGE_ROW_COUNT)], DAY
    )
    box_scores = [
        make.box(0, [make.player_record(1), make.player_record(LARGE_ROW_COUNT)])
    ]
    assert (
        count_rows_read(spark, lambda: load(store, player_boxes=box_scores))
        // LARGE_ROW_COUNT
        == 3
    )
    assert store.player_games.read().count() == LARGE_ROW_COUNT + 1


def test_candidate_player_rows_are_scanned_once_for_game_ids(spark, store):
    populate_store(
        store,
        [make.make_team_row(1, "AAA", 1, player_imported=0)],
        [make.line(1, 1)],
        DAY,
    )
    box_scores = [
        make.box(1, [make.player_record(n) for n in (*range(LARGE_ROW_COUNT), 2)])
    ]
    assert (
        count_rows_read(spark, lambda: load(store, player_boxes=box_scores))
        // LARGE_ROW_COUNT
        <= 7
    )


def test_duplicate_and_null_keys_are_logged_once_with_one_listings_call(
    store, monkeypatch
):
    keys = [(2, "AAA", 2025), (2, "BBB", 2024), (3, None, None), (None, "AAA", 2025)]
    pending_rows = [
        make.make_team_row(n, code, 1, season=year, player_imported=0)
        for n, code, year in keys
    ]
    populate_store(
        store, pending_rows, [make.line(1, 2), make.line(1, 2), make.line(None, 2)], DAY
    )
    page = make.page(DAY, [make.entry(n, "2026-03-04T20:00:00Z") for n in (1, 1, None)])
    team_box = make.box(1, [make.team_record(code) for code in ("AAA", "BBB", "BBB")])
    records = [make.player_record(n) for n in (1, 2, 2, None)]
    player_box = make.box(2, [*records, make.player_record(3, lastname=None)])

    calls, original_listings = [], schedule.listings
    monkeypatch.setattr(
        schedule,
        "listings",
        lambda *args: calls.append(args) or original_listings(*args),
    )
    log = index_rows_by_key(
        load(store, [page] * 2, [team_box] * 2, [player_box] * 2), "feed", "request_key"
    )
    assert {
        key: (row.outcome, row.records, row.rows_added) for key, row in log.items()
    } == {
        ("schedule_feed", "2026-03-04/east"): ("ready", 3, 0),
        ("schedule_feed", "2026-03-05/east"): ("absent", None, 0),
        ("team_box_feed", "1"): ("ready", 3, 2),
        ("player_box_feed", "1"): ("absent", None, 0),
        ("player_box_feed", "2"): ("ready", 5, 2),
        ("player_box_feed", "3"): ("absent", None, 0),
        ("player_box_feed", ""): ("absent", None, 0),
    }
    assert set(
        index_rows_by_key(
            store.player_games.read().filter("season = 2024"), "player_id"
        )
    ) == {0, 2}
    assert store.table(PLAYER_REJECTS).read().count() == 1
    assert len(calls) == 1
