"""Tests for the streaming player load's scan count and its handling of duplicates and null keys."""

from hoopline.schemas import PLAYER_GAMES, PLAYER_REJECTS
from hoopline.sources import folders
from hoopline.sources.feeds import PLAYER_BOX
from hoopline.sources.scratch import get_checkpoint_dir
from hoopline.streaming import loads
from tests import builders as make
from tests.builders import index_rows_by_key, create_df
from tests.test_load_scans import LARGE_ROW_COUNT, count_rows_read
from tests.test_streaming import FileStreamSource, make_fetch_metadata


def test_micro_batch_scans_player_games_once_and_cleans_up_temp_files(spark, store):
    store.player_games.create(
        create_df(
            spark, PLAYER_GAMES, [make.line(n, 1) for n in range(LARGE_ROW_COUNT)]
        )
    )
    box_source = FileStreamSource(store, PLAYER_BOX)
    checkpoints_before = folders.children(spark, get_checkpoint_dir(spark))
    box_source.deliver(
        make.box(1, [make.player_record(1), make.player_record(LARGE_ROW_COUNT)])
    )

    def run_load():
        loads.start_player_load(store, box_source.stream).awaitTermination()

    assert count_rows_read(spark, run_load) // LARGE_ROW_COUNT == 1
    assert set(index_rows_by_key(store.player_games.provisional(), "player_id")) == {
        LARGE_ROW_COUNT
    }
    assert folders.children(spark, get_checkpoint_dir(spark)) == checkpoints_before


def test_winner_for_finalized_row_is_stored_separately_despite_duplicates_and_nulls(
    spark, store
):
    finalized_rows = [
        make.line(1, 1),
        make.line(1, 1),
        make.line(None, 1),
        make.line(2, None),
    ]
    store.player_games.create(create_df(spark, PLAYER_GAMES, finalized_rows))
    box_source = FileStreamSource(store, PLAYER_BOX)

    def make_box_version(game_id, hour, *player_ids):
        return make.box(
            game_id,
            [make.player_record(p, points=hour) for p in player_ids],
            **make_fetch_metadata(hour)
        )

    missing_name_box = make.box(1, [make.player_record(3, lastname=None)])
    for batch in (
        [
            make_box_version(1, 5, 1, 2, 2, None),
            make_box_version(None, 5, 2),
            make_box_version(2, 5),
            missing_name_box,
            missing_name_box,
        ],
        [make_box_version(1, 3, 1, 2), make_box_version(1, 7, None)],
    ):
        box_source.deliver(*batch)
        loads.start_player_load(store, box_source.stream).awaitTermination()

    provisional_rows = index_rows_by_key(
        store.player_games.provisional(), *PLAYER_GAMES.key
    )
    assert {key: row.points for key, row in provisional_rows.items()} == {
        (2, 1): 3,
        (0, 1): 5,
        (2, None): 5,
    }
    winners = index_rows_by_key(
        store.table(loads.LINE_WINNERS).read(), *PLAYER_GAMES.key
    )
    assert (
        set(winners) == {(1, 1), *provisional_rows}
        and winners[1, 1].winner.fetched_at.hour == 3
    )
    assert store.table(PLAYER_REJECTS).read().count() == 1
