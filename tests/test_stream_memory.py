"""Tests that per-task memory in a replayed stream stays bounded as its tables grow."""

import time

import pyarrow as pa

from hoopline.schemas import PLAYER_GAMES
from hoopline.session import parallelism
from hoopline.sources.parquet_table import ParquetTable
from hoopline.sources.store import Store
from hoopline.streaming import form, replay


def test_staging_writes_files_while_source_is_still_being_read(
    spark, tmp_path, monkeypatch
):
    def generate_batches(_):
        for _ in range(3):
            yield pa.record_batch({"open_files": pa.repeat(0, 50_000)})
        deadline = time.monotonic() + 30
        while (
            num_files := len([*tmp_path.rglob("part-*")])
        ) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pa.record_batch({"open_files": [num_files]})

    monkeypatch.setattr(replay, "scratch_folder", lambda *_: str(tmp_path))
    staging_path = replay._stage_deliveries(
        spark.range(0, 1, 1, 1).mapInArrow(generate_batches, "open_files BIGINT"),
        3,
        seed=1,
    )
    assert spark.read.parquet(staging_path).selectExpr(
        "count(*)", "max(open_files)"
    ).first() == (
        150_001,
        3,
    )


def test_player_form_upsert_is_not_limited_to_one_task_per_core(
    spark, tmp_path, monkeypatch
):
    session, task_counts = spark.newSession(), []
    session.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(
        ParquetTable,
        "upsert",
        lambda _, df: task_counts.append(parallelism(df.sparkSession)),
    )
    column_exprs = (
        f"CAST(1 AS {sql_type}) AS {name}"
        for name, sql_type in PLAYER_GAMES.columns.items()
    )
    games_df = session.sql("SELECT 1L AS game_id, DATE '2026-01-01' AS game_date")
    store = Store(session, str(tmp_path))
    player_games_df = session.range(1).selectExpr(*column_exprs)
    replay.replay(
        lambda stream: form.start_player_form(store, stream, games_df),
        player_games_df,
        deliveries=1,
    )
    assert task_counts == [parallelism(session)]
