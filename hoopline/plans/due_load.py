"""Incremental game and player loads for due requests, with a log of each request's outcome.

The log tells a fetcher which requests to retry: those that are 'absent' or 'failed'.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from hoopline.functions.sql import aliased_columns
from hoopline.functions.times import date_literal, date_sequence
from hoopline.operators.joins import union_all
from hoopline.plans.game_load import ONE_DAY, finished_games, load_games
from hoopline.plans.player_load import load_players, waiting_games
from hoopline.schemas import TableSpec
from hoopline.sources import archive
from hoopline.sources.feeds import (
    PLAYER_BOX,
    SCHEDULE,
    TEAM_BOX,
    Feed,
    Feeds,
    with_response_status,
    with_records,
)
from hoopline.sources.scratch import materialize
from hoopline.sources.store import Store

REQUEST_LOG = TableSpec(
    "request_log",
    {
        "run_day": "DATE",
        "feed": "STRING",
        "request_key": "STRING",
        "outcome": "STRING",
        "fetch_id": "BIGINT",
        "records": "INT",
        "rows_added": "BIGINT",
    },
    key=("run_day", "feed", "request_key"),
)


def load_due_requests(
    store: Store, feeds: Feeds, leagues: DataFrame, today: date
) -> DataFrame:
    """Load games, then players, and return the `REQUEST_LOG` rows upserted by this run.

    The due requests are the schedule pages of all `leagues` from the cursor through `today`, the
    team box scores of the games those pages list as finished, and the player box scores of the
    games pending after the game load. Only their response bodies are parsed, once each.
    """
    cursor = store.cursor()
    # The date range is empty unless there is a cursor before today.
    start_date = cursor if cursor and cursor < today else today + ONE_DAY
    feed_dates_expr = f"explode({date_sequence(date_literal(start_date), date_literal(today))}) AS feed_date"
    page_requests_df = (
        leagues.select("league").distinct().selectExpr(feed_dates_expr, "league")
    )
    pages_df = _parse_responses(
        archive.of_days(feeds.schedule, start_date, today), SCHEDULE
    )

    finished_df = finished_games(pages_df, start_date, today - ONE_DAY)
    team_boxes_df = _parse_responses(
        archive.of_games(feeds.team_boxes, finished_df), TEAM_BOX
    )
    new_team_games_df = load_games(
        store, pages_df, team_boxes_df, today, finished=finished_df
    )

    pending_df = waiting_games(store)
    player_boxes_df = _parse_responses(
        archive.of_games(feeds.player_boxes, pending_df), PLAYER_BOX
    )
    new_lines_df = load_players(store, player_boxes_df, pending_df).lines

    log_entries = [
        _build_log_entries(
            SCHEDULE, page_requests_df, pages_df, page_requests_df.limit(0)
        ),
        _build_log_entries(TEAM_BOX, finished_df, team_boxes_df, new_team_games_df),
        _build_log_entries(PLAYER_BOX, pending_df, player_boxes_df, new_lines_df),
    ]
    log_df = union_all(log_entries).selectExpr("*", f"{date_literal(today)} AS run_day")
    return store.table(REQUEST_LOG).upsert(log_df)


def _parse_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    return materialize(with_records(responses, feed).drop("body"), feed.name)


def _build_log_entries(
    feed: Feed, requests: DataFrame, responses: DataFrame, inserted_rows: DataFrame
) -> DataFrame:
    """Build one log row per distinct request. All `inserted_rows` must come from `requests`."""
    request_keys = list(feed.subject)
    combined_df = union_all(
        [
            requests.select(request_keys),
            inserted_rows.selectExpr(*request_keys, "true AS is_added"),
        ]
    )
    insert_counts_df = combined_df.groupBy(request_keys).agg(
        *aliased_columns(count="count(is_added)")
    )
    return with_response_status(insert_counts_df, responses, feed).select(
        "outcome",
        "fetch_id",
        "records",
        *aliased_columns(
            feed=f"'{feed.name}'",
            request_key=f"concat_ws('/', {', '.join(request_keys)})",
            rows_added="count",
        ),
    )
