"""Tests for batch loads: stored rows, quarantined records and failure recovery."""

import json
import uuid
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from hoopline.operators.form import team_form
from hoopline.operators.matchups import training_matchups
from hoopline.schemas import LOAD_CURSORS, PLAYER_GAMES, TEAM_GAMES
from hoopline.sources.database import Database
from hoopline.sources.feeds import PLAYER_BOX, SCHEDULE, TEAM_BOX
from hoopline.sources.store import Store
from tests import builders as make
from tests.builders import create_df

CURSOR, TODAY = date(2026, 3, 3), date(2026, 3, 6)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash partway through an operation."""


def stop(*_):
    raise SimulatedCrash


def populate_store(store, team_games=(), player_games=(), cursor=CURSOR):
    tables = (team_games, player_games, [make.cursor(cursor)])
    for spec, rows in zip((TEAM_GAMES, PLAYER_GAMES, LOAD_CURSORS), tables):
        store.table(spec).create(create_df(store.spark, spec, rows))
    return store


def make_database_store(store, connections=3):
    """Return a store with its core tables in a Derby database embedded in the Spark JVM."""
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    return Store(store.spark, store.root, Database(url, connections=connections))


@pytest.fixture(params=["parquet", "database"])
def any_store(request, store):
    return store if request.param == "parquet" else make_database_store(store)


@pytest.fixture(scope="module")
def game_feeds(spark):
    entries_by_day = {
        2: [make.entry(1, "2026-03-02T20:00:00Z")],
        3: [make.entry(2, "2026-03-03T20:00:00Z", periods=5)],
        4: [
            make.entry(3, "2026-03-04T20:00:00Z", periods=3),
            make.entry(4, "2026-03-04T20:00:00Z"),
            make.entry(5, "2026-03-04T20:00:00Z"),
            make.entry(6, "2026-03-04T20:00:00Z", "In Play"),
        ],
        6: [
            make.entry(7, "2026-03-06T01:00:00Z"),
            make.entry(8, "2026-03-06T17:00:00Z"),
        ],
    }
    pages = [
        make.page(date(2026, 3, day), entries)
        for day, entries in entries_by_day.items()
    ]
    team_records = [
        make.team_record("BBB", plusMinus="-10", fgm=None),
        make.team_record("AAA", plusMinus="+10"),
    ]
    box_scores = [make.box(game_id, team_records) for game_id in (1, 2, 3, 6, 7, 8)]
    box_scores.append(
        make.box(4, [make.team_record("AAA", fgp="47.1%"), team_records[0]])
    )
    return create_df(spark, SCHEDULE, pages), create_df(spark, TEAM_BOX, box_scores)


@pytest.fixture(scope="module")
def player_boxes(spark):
    records = [
        make.player_record(1, lastname="O'Neil", min=None),
        make.player_record(2, min="34:12"),
        make.player_record(3, lastname=None),
        make.player_record(4),
        make.player_record(None),
        make.player_record(1, points=99),
    ]
    failed_response = make.box(3, records, http_status=500)
    box_scores = [
        make.box(1, records),
        make.box(2, []),
        failed_response,
        make.box(4, records),
    ]
    return create_df(spark, PLAYER_BOX, box_scores)


def pending_games():
    import_flags = {1: 0, 2: 0, 3: 0, 4: None}
    rows = [
        make.make_team_row(i, "AAA", 1, season=2024, player_imported=import_flags[i])
        for i in import_flags
    ]
    return [*rows, make.make_team_row(1, "BBB", 0, player_imported=None)]


def test_database_reads_are_parallel_and_retried_writes_are_idempotent(
    store, monkeypatch
):
    table = make_database_store(store).player_games
    player_rows = [make.line(1, 5_000_000_000 + i) for i in (0, 0, 10, 20, 30)]

    def save_twice(writer, original_save=DataFrameWriter.save):
        original_save(writer)
        original_save(writer)

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    table.create(create_df(store.spark, PLAYER_GAMES, player_rows))
    assert [
        row.asDict() for row in table.read().orderBy("game_id").collect()
    ] == player_rows
    assert table.read().selectExpr("spark_partition_id()").distinct().count() == 3


@pytest.mark.parametrize(
    "game_id",
    [
        f"CASE id WHEN 0 THEN {-(2**63)} WHEN 1 THEN {2**63 - 1} ELSE id END",
        "id * id * id",
        "7",
        "if(id % 3 = 0, 0, id div 20)",
    ],
    ids=["far ids", "thinning ids", "one game", "hot game"],
)
def test_jdbc_partitions_are_balanced_with_skewed_ids(store, game_id):
    table = make_database_store(store, connections=6).player_games
    template_df = create_df(store.spark, PLAYER_GAMES, [make.line(0, 0)]).drop(
        *PLAYER_GAMES.key
    )
    numbered_df = template_df.selectExpr("*", "explode(sequence(0L, 1199L)) AS id")
    table.create(
        numbered_df.selectExpr("*", "id AS player_id", f"bigint({game_id}) AS game_id")
    )
    rows = (
        table.read().selectExpr("player_id", "spark_partition_id() AS part").collect()
    )
    assert sorted(row.player_id for row in rows) == list(range(1200))
    partition_sizes = Counter(row.part for row in rows)
    assert len(partition_sizes) == 6 and max(partition_sizes.values()) <= 250
