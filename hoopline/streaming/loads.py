"""Streaming loads of team rows and player stat lines.

The earliest response takes precedence, ordered by fetch time rather than arrival time. An older
response that arrives late therefore updates rows written by the stream, but never rows written by
another job.

Streaming state holds only the IDs of recently delivered responses. The currently selected responses
are persisted in a winners table, and each micro-batch is merged with its rows for the same games.
Late rows are never dropped, and a duplicate that arrives after its ID has expired has no effect.
The winners table is written last so that a batch retried after a failure detects the same changes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopline.functions.sql import aliased_columns
from hoopline.operators import player_rows, schedule, team_rows
from hoopline.operators.joins import prefilter_by_games, find_new_rows, union_all
from hoopline.operators.ranking import first_per_key
from hoopline.plans.game_load import quarantine
from hoopline.schemas import PLAYER_GAMES, PLAYER_REJECTS, TableSpec
from hoopline.session import run_concurrently
from hoopline.settings import FINISHED
from hoopline.sources.feeds import (
    ARRIVAL_ORDER,
    PLAYER_BOX,
    SCHEDULE,
    TEAM_BOX,
    get_usable_responses,
)
from hoopline.sources.parquet_table import ParquetTable
from hoopline.sources.scratch import staged, temporary_folder
from hoopline.sources.store import Store
from hoopline.streaming.runner import (
    for_each_staged_batch,
    deduplicate_within_watermark,
)

# How long response IDs are retained in the deduplication state.
DEDUP_WINDOW = "1 hour"

_ARRIVAL_ORDER_SQL = ", ".join(ARRIVAL_ORDER)

LINE_WINNERS = TableSpec(
    "line_winners",
    {
        "player_id": "BIGINT",
        "game_id": "BIGINT",
        "winner": "STRUCT<fetched_at TIMESTAMP_NTZ, fetch_id BIGINT, record_pos INT>",
    },
    key=PLAYER_GAMES.key,
)


def start_game_load(
    store: Store,
    schedule_feed: DataFrame,
    team_box_feed: DataFrame,
    every: str | None = None,
    remember: str = DEDUP_WINDOW,
) -> StreamingQuery:
    """Load each game's team rows once its result and box score have arrived, in either order.

    Each game uses its earliest finished schedule entry and its earliest non-empty box score.
    """
    pages = get_usable_responses(
        deduplicate_within_watermark(schedule_feed, remember), SCHEDULE
    )
    finished = schedule.filter_by_status(schedule.entries(pages), FINISHED)
    results = finished.filter(
        "game_id IS NOT NULL AND local_day IS NOT NULL"
    ).selectExpr(
        "game_id",
        f"struct({_ARRIVAL_ORDER_SQL}, entry_pos, {', '.join(team_rows.ENTRY_COLUMNS)}) AS result",
    )
    box_scores = (
        get_usable_responses(
            deduplicate_within_watermark(team_box_feed, remember), TEAM_BOX
        )
        .filter("array_size(records) > 0")
        .selectExpr("game_id", f"struct({_ARRIVAL_ORDER_SQL}, records) AS box")
    )
    stream_df = union_all([results, box_scores])
    state_table = store.table(
        TableSpec("game_winners", dict(stream_df.dtypes), key=("game_id",))
    )
    return _start_merge_stream(
        stream_df, store, "game_load", partial(_merge_games, store, state_table), every
    )


def start_player_load(
    store: Store,
    player_box_feed: DataFrame,
    every: str | None = None,
    remember: str = DEDUP_WINDOW,
) -> StreamingQuery:
    """Load each player's stat line from the earliest box score in which it is valid.

    Newer box scores add missing players but do not update existing ones.
    """
    box_scores = get_usable_responses(
        deduplicate_within_watermark(player_box_feed, remember), PLAYER_BOX
    )
    records = player_rows.candidates(box_scores).filter("record_pos IS NOT NULL")
    return _start_merge_stream(
        records, store, "player_load", partial(_merge_lines, store), every
    )


def _start_merge_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    merge_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    if store.database:
        raise ValueError(
            "A streaming load revises its rows, which needs Parquet tables"
        )
    return for_each_staged_batch(stream_df, store, name, merge_batch, every)


def _merge_games(store: Store, winners: ParquetTable, batch_df: DataFrame) -> None:
    state_df = prefilter_by_games(winners.read(), batch_df).selectExpr(
        "*", "struct(result, box) AS known"
    )
    games = (
        union_all([batch_df, state_df])
        .groupBy("game_id")
        .agg(*aliased_columns(result="min(result)", box="min(box)", known="min(known)"))
        .filter("struct(result, box) IS DISTINCT FROM known")
    )

    def upsert_team_rows(candidates: DataFrame) -> None:
        table = store.team_games
        previous_rows = table.provisional(candidates.select("game_id"))
        rows = table.superseding(previous_rows, team_rows.accepted(candidates, ()))
        _upsert_provisional_rows(
            table, rows, prefilter_by_games(table.settled(), candidates)
        )

    with staged(store.spark, games.drop("known"), "winners") as changes:
        finished = changes.filter("result IS NOT NULL").select(
            "game_id", "result.*", "box.records"
        )
        with staged(
            store.spark, team_rows.candidates(finished, ()), "team-rows"
        ) as candidates:
            writes = [
                partial(upsert_team_rows, candidates),
                partial(quarantine, store, candidates),
            ]
            run_concurrently(store.spark, writes)
        winners.upsert(changes)


def _merge_lines(store: Store, candidates: DataFrame) -> None:
    table = store.player_games
    state_table = store.table(LINE_WINNERS)
    key = list(PLAYER_GAMES.key)
    valid_lines = candidates.filter("reason IS NULL").selectExpr(
        *PLAYER_GAMES.columns, f"struct({_ARRIVAL_ORDER_SQL}, record_pos) AS winner"
    )
    store.table(PLAYER_REJECTS).upsert(player_rows.rejected(candidates).distinct())
    with staged(store.spark, candidates.select("game_id").distinct(), "games") as games:
        state_df = prefilter_by_games(state_table.read(), games).withColumnRenamed(
            "winner", "known"
        )
        finalized_rows = prefilter_by_games(table.settled(), games)
        earliest_lines = first_per_key(valid_lines, key, ["winner"]).join(
            state_df, key, "left"
        )
        changes = earliest_lines.filter("known IS NULL OR winner < known")
        with staged(store.spark, changes, "winners") as lines:
            _upsert_provisional_rows(
                table, lines.select(*PLAYER_GAMES.columns), finalized_rows
            )
            state_table.upsert(lines.select(*LINE_WINNERS.columns))


def _upsert_provisional_rows(
    table: ParquetTable, rows: DataFrame, finalized_rows: DataFrame
) -> None:
    """Upsert `rows` as provisional, skipping keys in `finalized_rows`, which other jobs wrote."""
    with temporary_folder(table.spark, "stored-keys") as temp_dir:
        table.upsert(
            find_new_rows(rows, finalized_rows, table.spec.key, temp_dir),
            provisional=True,
        )
