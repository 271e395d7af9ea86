"""Replay daily game loads from the feed archive.

A load leaves the cursor on yesterday, so each local day is read by only two runs, one and two days
later. Each page is replicated to the runs that could read it and all runs are evaluated in one
plan, so the archive is scanned once regardless of how many days are replayed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from hoopline.functions.sql import descending, aliased_columns
from hoopline.functions.times import date_literal, date_sequence
from hoopline.operators import schedule, team_rows
from hoopline.operators.joins import semi_join, bloom_prefilter, skew_join
from hoopline.operators.ranking import first_per_key
from hoopline.plans.game_load import ONE_DAY, quarantine, screen_rows, store_rows
from hoopline.settings import FINISHED, RUN_HOUR
from hoopline.sources.feeds import (
    ARRIVAL_ORDER,
    SCHEDULE,
    TEAM_BOX,
    Feed,
    get_usable_responses,
)
from hoopline.sources.scratch import materialize
from hoopline.sources.store import Store

_REPLAY_ORDER = ("stored_on", *schedule.LISTING_ORDER)


def replay_loads(
    store: Store,
    schedule_feed: DataFrame,
    team_box_feed: DataFrame,
    today: date,
    run_hour: int = RUN_HOUR,
) -> DataFrame:
    """Backfill the store by replaying each daily load from the day after the cursor through `today`.

    Each run sees only the responses fetched by `run_hour` on its run date. Returns the inserted
    rows, with the date of the run that stored them as `stored_on`.
    """
    cursor = store.cursor()
    first_day = date_literal(cursor)
    pages = _with_first_run(
        schedule_feed.filter(f"feed_date >= {first_day}"), SCHEDULE, run_hour
    )
    finished_listings = materialize(
        _get_finished_listings_per_run(pages, first_day, date_literal(today)),
        "finished",
    )
    box_versions = _with_first_run(
        bloom_prefilter(team_box_feed, finished_listings, "game_id"), TEAM_BOX, run_hour
    )
    box_scores = _get_box_scores_per_run(box_versions, finished_listings)
    joined_df = skew_join(
        finished_listings, box_scores, ["game_id", "stored_on"], "left"
    )
    validated_df = screen_rows(joined_df, _REPLAY_ORDER)
    latest_runs = validated_df.groupBy("game_id").agg(
        *aliased_columns(stored_on="max(stored_on)")
    )
    quarantine(store, semi_join(validated_df, latest_runs, latest_runs.columns))
    inserted_df = store_rows(store, validated_df, _REPLAY_ORDER)
    if cursor is not None and cursor < today - ONE_DAY:
        store.advance_cursor(today - ONE_DAY)
    return inserted_df


def _with_first_run(df: DataFrame, feed: Feed, run_hour: int) -> DataFrame:
    """Return usable responses with `seen_from`, the date of the first run that can read each one."""
    fetch_date = "CAST(fetched_at AS DATE)"
    fetched_by_cutoff = f"fetched_at <= CAST({fetch_date} AS TIMESTAMP_NTZ) + INTERVAL {run_hour:d} HOURS"
    seen_from = f"date_add({fetch_date}, if({fetched_by_cutoff}, 0, 1)) AS seen_from"
    return get_usable_responses(df, feed).selectExpr("*", seen_from)


def _get_finished_listings_per_run(
    page_versions: DataFrame, first_day: str, last_run_date: str
) -> DataFrame:
    """Return each run's finished listings, using the latest page versions as of its start time."""
    run_dates = date_sequence(
        "greatest(feed_date, seen_from)", f"least(feed_date + 2, {last_run_date})"
    )
    candidate_pages = page_versions.selectExpr(
        "*", f"explode({run_dates}) AS stored_on"
    )
    latest_pages = first_per_key(
        candidate_pages, ["stored_on", *SCHEDULE.subject], descending(ARRIVAL_ORDER)
    )
    return (
        schedule.filter_by_status(
            schedule.filter_valid_listings(schedule.entries(latest_pages)), FINISHED
        )
        .filter(
            f"local_day >= {first_day} AND datediff(stored_on, local_day) IN (1, 2)"
        )
        .select("game_id", *team_rows.ENTRY_COLUMNS, *_REPLAY_ORDER)
    )


def _get_box_scores_per_run(
    box_versions: DataFrame, finished_listings: DataFrame
) -> DataFrame:
    """Return the point-in-time team box score for each game and run in `finished_listings`.

    Versions are first deduplicated to one per game and day, which bounds the join fan-out.
    """
    daily_versions = first_per_key(
        box_versions, ["game_id", "seen_from"], descending(ARRIVAL_ORDER)
    )
    replaced_on = (
        "lead(seen_from) OVER (PARTITION BY game_id ORDER BY seen_from) AS replaced_on"
    )
    return (
        finished_listings.select("game_id", "stored_on")
        .distinct()
        .join(daily_versions.selectExpr("*", replaced_on), "game_id")
        .filter("stored_on >= seen_from AND (stored_on >= replaced_on) IS NOT TRUE")
        .select("game_id", "stored_on", "records")
    )
