"""Streaming tests for late data, duplicate deliveries and failure recovery."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from hoopline.schemas import (
    PLAYER_GAMES,
    PLAYER_REJECTS,
    PREDICTIONS,
    TEAM_GAMES,
    TEAM_REJECTS,
)
from hoopline.sources import parquet_table
from hoopline.sources.feeds import FEEDS, PLAYER_BOX, SCHEDULE, TEAM_BOX, Feeds
from hoopline.sources.landing import land, read_landed
from hoopline.sources.parquet_table import ParquetTable
from hoopline.streaming import forecasts, form, loads, monitors
from tests import builders as make
from tests.builders import index_rows_by_key, create_df

DAY = date(2026, 3, 4)
START = "2026-03-04T20:00:00Z"


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, store, source):
        self.spark = store.spark
        self.spec = getattr(source, "table", source)
        self.path = f"{store.root}-inbox/{self.spec.name}"
        self.deliver()
        self.stream = self.spark.readStream.schema(self.spec.ddl).parquet(self.path)

    def deliver(self, *rows):
        create_df(self.spark, self.spec, rows).coalesce(1).write.mode("append").parquet(
            self.path
        )


def make_fetch_metadata(hour):
    return {"fetched_at": datetime(2026, 3, 5, hour)}


@pytest.mark.parametrize("max_batches", [16, 1], ids=["unfolded", "folded"])
def test_game_load_waits_for_box_score_and_keeps_earliest_valid_version(
    spark, store, monkeypatch, max_batches
):
    monkeypatch.setattr(parquet_table, "MAX_BATCHES", max_batches)
    store.team_games.create(
        create_df(spark, TEAM_GAMES, [make.make_team_row(1, "AAA", 1, points=7)])
    )
    schedule_source = FileStreamSource(store, SCHEDULE)
    box_source = FileStreamSource(store, TEAM_BOX)

    def run_load():
        loads.start_game_load(
            store, schedule_source.stream, box_source.stream
        ).awaitTermination()
        points_by_team = dict(
            store.team_games.read().select("team_code", "points").collect()
        )
        return points_by_team, [
            row.reason for row in store.table(TEAM_REJECTS).read().collect()
        ]

    scheduled_page = make.page(
        DAY, [make.entry(1, START, "Scheduled")], **make_fetch_metadata(1)
    )
    schedule_source.deliver(
        scheduled_page, make.page(DAY, [make.entry(1, START)], **make_fetch_metadata(5))
    )
    assert run_load() == ({"AAA": 7}, ["no_box"])

    box_source.deliver(
        make.box(
            1,
            [make.team_record("AAA"), make.team_record("NEW")],
            **make_fetch_metadata(6),
        )
    )
    schedule_source.deliver(
        make.page(DAY, [make.entry(1, START, points=(1, 2))], **make_fetch_metadata(9))
    )
    assert run_load() == ({"AAA": 7, "NEW": 90}, [])

    box_source.deliver(
        make.box(1, [], **make_fetch_metadata(2)),
        make.box(1, [make.team_record("OLD")], **make_fetch_metadata(3)),
    )
    assert run_load() == ({"AAA": 7, "OLD": 90}, [])


def test_newer_box_scores_insert_players_without_updating_existing_rows(spark, store):
    store.player_games.create(
        create_df(spark, PLAYER_GAMES, [make.line(9, 1, points=0)])
    )
    box_source = FileStreamSource(store, PLAYER_BOX)

    def make_box_version(hour, *player_ids):
        return make.box(
            1,
            [make.player_record(p, points=hour) for p in player_ids],
            **make_fetch_metadata(hour),
        )

    invalid_box = make.box(
        1, [make.player_record(2, min="--")], **make_fetch_metadata(1)
    )
    for batch in (
        [make_box_version(5, 1, 2, 9), invalid_box],
        [make_box_version(3, 1), make_box_version(7, 1, 2, 3), invalid_box],
    ):
        box_source.deliver(*batch)
        loads.start_player_load(store, box_source.stream).awaitTermination()
    rows_by_player = index_rows_by_key(store.player_games.read(), "player_id")
    assert {player_id: row.points for player_id, row in rows_by_player.items()} == {
        1: 3,
        2: 5,
        3: 7,
        9: 0,
    }
    assert store.table(PLAYER_REJECTS).read().count() == 1


def test_player_load_bounds_state_without_dropping_late_data(store):
    box_source = FileStreamSource(store, PLAYER_BOX)

    def make_box_version(game_id, day):
        records = [make.player_record(player_id, points=day) for player_id in range(20)]
        return make.box(game_id, records, fetched_at=datetime(2026, 3, day))

    def load_and_count_state_rows(*batch):
        box_source.deliver(*batch)
        query = loads.start_player_load(
            store, box_source.stream, remember="1 millisecond"
        )
        query.awaitTermination()
        operators = query.lastProgress.stateOperators
        assert {operator.operatorName for operator in operators} == {
            "dedupeWithinWatermark"
        }
        return max(operator.numRowsTotal for operator in operators)

    first_box = make_box_version(1, 10)
    assert load_and_count_state_rows(first_box, first_box, make_box_version(2, 10)) == 2
    assert (
        load_and_count_state_rows(make_box_version(3, 30), make_box_version(4, 30)) == 2
    )
    assert load_and_count_state_rows(first_box, make_box_version(2, 1)) == 2
    totals_df = store.player_games.read().groupBy("game_id").sum("points")
    assert dict(totals_df.collect()) == {1: 200, 2: 20, 3: 600, 4: 600}
    state_df = store.spark.read.format("statestore").load(
        store.progress_folder("player_load")
    )
    assert state_df.select("key.*", "value.*").columns == [
        "fetch_id",
        "expiresAtMicros",
    ]


@pytest.mark.parametrize("table", ["team_games", "game_winners"])
def test_game_load_recovers_from_failure_after_upsert(store, monkeypatch, table):
    schedule_source = FileStreamSource(store, SCHEDULE)
    box_source = FileStreamSource(store, TEAM_BOX)
    schedule_source.deliver(
        make.page(DAY, [make.entry(1, START), make.entry(2, START)])
    )
    box_source.deliver(make.box(1, [make.team_record("AAA")]))

    def upsert_then_fail(target, df, upsert=ParquetTable.upsert, **options):
        upsert(target, df, **options)
        if target.spec.name == table:
            raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ParquetTable, "upsert", upsert_then_fail)
        loads.start_game_load(
            store, schedule_source.stream, box_source.stream
        ).awaitTermination()
    box_source.deliver(make.box(2, [make.team_record("BBB")]))
    loads.start_game_load(
        store, schedule_source.stream, box_source.stream
    ).awaitTermination()
    assert set(index_rows_by_key(store.team_games.read(), *TEAM_GAMES.key)) == {
        (1, "AAA"),
        (2, "BBB"),
    }
    assert store.table(TEAM_REJECTS).read().isEmpty()


def test_retrying_written_but_uncommitted_batch_is_idempotent(
    spark, store, monkeypatch
):
    archive_path = f"{store.root}-archive"
    newer_page = make.page(
        DAY,
        [make.entry(1, START, "In Play"), make.entry(1, START)],
        **make_fetch_metadata(5),
    )
    older_page = make.page(
        DAY, [make.entry(1, START, "Scheduled")], **make_fetch_metadata(1)
    )

    def run_scoreboard(*pages):
        land(create_df(spark, SCHEDULE, pages), SCHEDULE, archive_path)
        stream = read_landed(spark, SCHEDULE, archive_path, stream=True)
        monitors.start_scoreboard(store, stream).awaitTermination()

    def upsert_then_fail(target, df, upsert=ParquetTable.upsert):
        upsert(target, df)
        raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ParquetTable, "upsert", upsert_then_fail)
        run_scoreboard(newer_page)
    run_scoreboard(older_page, newer_page)

    game = index_rows_by_key(store.table(monitors.SCOREBOARD).read(), "game_id")[1]
    assert (game.game_status, game.snapshots) == ("In Play", 2)
    assert game.updated_at == game.first_finished_at == newer_page["fetched_at"]


@pytest.mark.parametrize(
    ("too_late", "counted", "remembered"), [(None, 4, 4), ("5 days", 3, 2)]
)
def test_watermark_bounds_deduplication_state(store, too_late, counted, remembered):
    sources = [FileStreamSource(store, feed) for feed in FEEDS]
    pages_by_day = {
        day: make.page(DAY, [], fetched_at=datetime(2026, 3, day))
        for day in (1, 2, 18, 20)
    }
    for days in ([1, 20], [1, 2, 18, 20]):
        sources[0].deliver(*(pages_by_day[day] for day in days))
        streams = Feeds(*(source.stream for source in sources))
        query = monitors.start_feed_health(store, streams, too_late=too_late)
        query.awaitTermination()

    totals_df = (
        store.table(monitors.FEED_HEALTH)
        .read()
        .groupBy()
        .sum("deliveries", "responses")
    )
    assert totals_df.first() == (6, counted)
    operators = query.lastProgress.stateOperators
    assert (
        min(op.numRowsTotal for op in operators if op.operatorName == "dedupe")
        == remembered
    )


def test_uses_rocksdb_state_store_without_changing_session_config(spark, store):
    original_conf = spark.conf.getAll
    schedule_source = FileStreamSource(store, SCHEDULE)
    query = monitors.start_scoreboard(store, schedule_source.stream)
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    assert operators and all(
        "rocksdbPutCount" in operator.customMetrics for operator in operators
    )
    assert spark.conf.getAll == original_conf


def test_running_stream_ranks_late_rows_by_date_and_ignores_duplicates(store):
    rows_by_day = {
        d: make.make_team_row(d, "AAA", 1, date(2026, 1, d), points=d)
        for d in range(1, 9)
    }
    source = FileStreamSource(store, TEAM_GAMES)
    query = form.start_team_form(store, source.stream, every="100 milliseconds")
    try:
        for days in ([8, 2, 3, 7, 6], [8, 1, 5, 4]):
            source.deliver(*(rows_by_day[day] for day in days))
            query.processAllAvailable()
    finally:
        query.stop()
    team = index_rows_by_key(store.table(form.LIVE_TEAM_FORM).read(), "team_code")[
        "AAA"
    ]
    assert (team.games, team.last_game_id, team.avg_pts, len(team.recent)) == (
        5,
        8,
        6,
        5,
    )


def test_grade_is_retracted_by_third_team_row_but_not_by_duplicates(store):
    prediction_source = FileStreamSource(store, PREDICTIONS)
    result_source = FileStreamSource(store, TEAM_GAMES)
    game_rows = [
        *make.make_game_rows(1, DAY, "AAA", "BBB"),
        *make.make_game_rows(2, DAY, "AAA", "BBB", 80, 85),
    ]

    def run_grading():
        forecasts.start_grading(
            store, prediction_source.stream, result_source.stream
        ).awaitTermination()
        grades_df = store.table(forecasts.GRADES).read()
        return dict(grades_df.select("game_id", "correct_winner").collect())

    result_source.deliver(*game_rows)
    prediction_source.deliver(
        *(make.prediction(game_id, "AAA", "BBB") for game_id in (1, 2, 3))
    )
    assert run_grading() == {1: "HIT", 2: ""}
    result_source.deliver(*game_rows, make.make_team_row(1, "CCC", 0))
    assert run_grading() == {2: ""}
