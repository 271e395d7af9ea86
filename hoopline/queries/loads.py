"""Batch write jobs, each run against a scratch copy of the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoopline.functions.sql import aliased_columns
from hoopline.operators import player_rows
from hoopline.operators.form import FORM_COLUMNS
from hoopline.operators.joins import union_all
from hoopline.plans import (
    daily,
    form_table,
    game_load,
    game_replay,
    player_load,
    reports,
)
from hoopline.plans.bucket_upkeep import update_buckets
from hoopline.plans.due_load import load_due_requests
from hoopline.plans.feed_archive import pack_feeds
from hoopline.plans.upkeep import DAY_COLUMNS, update_reports
from hoopline.queries import SEASON, TODAY
from hoopline.schemas import (
    CORE_TABLES,
    LOAD_CURSORS,
    PLAYER_GAMES,
    PLAYER_REJECTS,
    TEAM_GAMES,
    TEAM_REJECTS,
)
from hoopline.sources.dataset import Dataset
from hoopline.sources.feeds import PLAYER_BOX, SCHEDULE, TEAM_BOX
from hoopline.sources.scratch import new_persistent_path, materialize, scratch_database
from hoopline.sources.store import read_cursor


def daily_run(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Load games, forecast today's games and load players, then return each game's run status."""
    data = Dataset(spark, folder)
    return daily.run_daily(data.feeds, data.working_copy(*CORE_TABLES), today, season)


def ingest_games(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Load games from the cursor date through yesterday and return the inserted team rows."""
    data = Dataset(spark, folder)
    store = data.working_copy(TEAM_GAMES, LOAD_CURSORS)
    return game_load.load_games(store, data.schedule_feed, data.team_box_feed, today)


def team_row_rejects(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the games and team records quarantined by the daily load, with rejection reasons."""
    data = Dataset(spark, folder)
    store = data.working_copy()
    cursor = read_cursor(data.load_cursors)
    if cursor is not None:
        yesterday = today - game_load.ONE_DAY
        game_load.screen_games(
            store, data.schedule_feed, data.team_box_feed, cursor, yesterday
        )
    return store.table(TEAM_REJECTS).read().drop("content")


def backfill_late_games(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill late-arriving results for dates before the cursor and return the new team rows."""
    data = Dataset(spark, folder)
    store = data.working_copy(TEAM_GAMES, LOAD_CURSORS)
    return game_load.backfill_games(store, data.schedule_feed, data.team_box_feed)


def merge_game_corrections(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Upsert team rows from the latest feeds and return the affected rows and changed columns."""
    data = Dataset(spark, folder)
    store = data.working_copy(TEAM_GAMES)
    return game_load.merge_corrections(
        store, data.schedule_feed, data.team_box_feed, today
    )


def replay_game_loads(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Replay each daily load since the cursor and return team rows with simulated load dates."""
    data = Dataset(spark, folder)
    store = data.working_copy(TEAM_GAMES, LOAD_CURSORS)
    return game_replay.replay_loads(
        store, data.schedule_feed, data.team_box_feed, today
    ).select(
        "game_id",
        "team_code",
        "stored_on",
        "game_date",
        "home",
        "points",
        "plusminus",
        "tot_reb",
        "assists",
    )


def team_form_after_ingest(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the form table after a load and an incremental refresh of teams with new games."""
    data = Dataset(spark, folder)
    store = data.working_copy(TEAM_GAMES, LOAD_CURSORS)
    form_table.rebuild_form(store)
    inserted_df = game_load.load_games(
        store, data.schedule_feed, data.team_box_feed, today
    )
    form_table.refresh_form(store, inserted_df)
    form_df = store.table(form_table.TEAM_FORM).read()
    return form_df.join(
        inserted_df.groupBy("team_code").count(), "team_code", "left"
    ).selectExpr(
        "team_code",
        "coalesce(count, 0) AS new_games",
        "last_game_date",
        "avg_pts",
        *FORM_COLUMNS,
    )


def pending_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the games awaiting a player load, with the reason each is still pending."""
    data = Dataset(spark, folder)
    return player_rows.backlog(data.team_games, data.player_games, data.player_box_feed)


def ingest_players(spark: SparkSession, folder: str) -> DataFrame:
    """Load player box scores for pending games and return the inserted stat lines."""
    data = Dataset(spark, folder)
    store = data.working_copy(TEAM_GAMES, PLAYER_GAMES)
    return player_load.load_players(store, data.player_box_feed).lines


def ingest_due_requests(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Archive three feeds by request, load due requests from the archive and log each outcome."""
    data = Dataset(spark, folder)
    store = data.working_copy(TEAM_GAMES, PLAYER_GAMES, LOAD_CURSORS)
    sources = [(feed, data.feed(feed)) for feed in (SCHEDULE, TEAM_BOX, PLAYER_BOX)]
    archive = pack_feeds(sources, spark, f"{store.root}/archive")
    leagues_df = archive.schedule.of_days().select("league")
    return load_due_requests(store, archive, leagues_df, today).drop("run_day")


def player_row_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records quarantined by the player load, each with its first invalid field."""
    data = Dataset(spark, folder)
    store = data.working_copy()
    player_load.screen_players(store, data.team_games, data.player_box_feed)
    return store.table(PLAYER_REJECTS).read().drop("fetch_id", "content")


def dedupe_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite and return the player table, deduplicated by player and game."""
    data = Dataset(spark, folder)
    return player_load.repair_players(data.working_copy(), data.player_games)


def publish_reports(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Publish the six standard reports as SQL tables and return their control totals."""
    data = Dataset(spark, folder)
    report_set = reports.Reports(
        data.team_games, data.player_games, data.predictions, today, season
    )
    return reports.publish_reports(report_set, new_persistent_path(spark, "reports"))


def reports_after_daily_run(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Return the published reports' control totals before and after the daily run."""
    data = Dataset(spark, folder)
    store = data.working_copy(*CORE_TABLES)
    root = new_persistent_path(spark, "reports")
    before_df = materialize(update_reports(store, today, season, root), "controls")
    daily.run_daily(data.feeds, store, today, season, reports_root=root)
    return union_all(
        totals_df.selectExpr("report", f"'{stage}' AS stage", "* EXCEPT (report)")
        for stage, totals_df in {
            "before": before_df,
            "after": reports.control_figures(spark),
        }.items()
    )


def report_days_rewritten(
    spark: SparkSession, folder: str, today: date = TODAY, season: int = SEASON
) -> DataFrame:
    """Load games and players, update the reports and flag which date partitions were rewritten.

    Downstream consumers only need to copy the rewritten partitions again.
    """
    data = Dataset(spark, folder)
    store = data.working_copy(*CORE_TABLES)
    root = f"{store.root}/reports"
    with scratch_database(spark) as database:
        update_reports(store, today, season, f"{root}/first", database)
        game_load.load_games(store, data.schedule_feed, data.team_box_feed, today)
        player_load.load_players(store, data.player_box_feed)
        update_reports(store, today, season, f"{root}/update", database)
        report_rows_df = union_all(
            spark.table(f"{database}.{report_name}").select(
                aliased_columns(
                    report=f"'{report_name}'",
                    day=date_column,
                    file="_metadata.file_path",
                )
            )
            for report_name, date_column in DAY_COLUMNS.items()
        )
        rewritten_expr = f"bool_or(contains(file, '/update/{database}.'))"
        partitions_df = report_rows_df.groupBy("report", "day").agg(
            *aliased_columns(row_count="count(*)", rewritten=rewritten_expr)
        )
        return materialize(partitions_df, "report-days")


def recaps_after_ingest(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Load games and players, then return all recaps from incrementally updated bucketed tables."""
    data = Dataset(spark, folder)
    store = data.working_copy(TEAM_GAMES, PLAYER_GAMES, LOAD_CURSORS)
    root = f"{store.root}/buckets"
    with scratch_database(spark) as database:
        update_buckets(store, f"{database}.", root)
        game_load.load_games(store, data.schedule_feed, data.team_box_feed, today)
        player_load.load_players(store, data.player_box_feed)
        return materialize(
            update_buckets(store, f"{database}.", root).recaps(), "recaps"
        )
