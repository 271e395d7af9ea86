"""Live views of the feeds: the scoreboard, odds movement and feed health.

Each job deduplicates responses, so its state is unbounded by default. Long-running jobs can pass a
watermark delay as `too_late` to evict old state, at the cost of dropping rows later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopline.functions.sql import first_matching_label, aliased_columns
from hoopline.functions.times import hour_start
from hoopline.operators import odds, schedule
from hoopline.operators.joins import union_all
from hoopline.schemas import TableSpec
from hoopline.settings import FINISHED
from hoopline.sources.feeds import (
    ARRIVAL_ORDER,
    ODDS,
    SCHEDULE,
    Feeds,
    get_usable_responses,
    with_records,
)
from hoopline.sources.store import Store
from hoopline.streaming.runner import deduplicate_stream, upsert_into

_ARRIVAL_ORDER_SQL = ", ".join(ARRIVAL_ORDER)

_GAME_STATE_COLUMNS = {
    "game_status": "STRING",
    "home_code": "STRING",
    "visitor_code": "STRING",
    "local_day": "DATE",
    "home_points": "INT",
    "visitor_points": "INT",
}
SCOREBOARD = TableSpec(
    "scoreboard",
    {
        "game_id": "BIGINT",
        **_GAME_STATE_COLUMNS,
        "updated_at": "TIMESTAMP_NTZ",
        "snapshots": "BIGINT",
        "first_finished_at": "TIMESTAMP_NTZ",
    },
    key=("game_id",),
)

ODDS_MOVEMENT = TableSpec(
    "odds_movement",
    {
        "local_day": "DATE",
        "home_team": "STRING",
        "away_team": "STRING",
        "bookmaker": "STRING",
        "quotes": "BIGINT",
        **dict.fromkeys(
            ("opening_price", "latest_price", "low_price", "high_price"), "DOUBLE"
        ),
        "updated_at": "TIMESTAMP_NTZ",
    },
    key=("local_day", "home_team", "away_team", "bookmaker"),
)

# Maps feed_health count columns to predicates. A response is classified by its first match.
_RESPONSE_KINDS = {
    "http_errors": "http_status <> 200",
    "broken": "records IS NULL",
    "empty_lists": "array_size(records) = 0",
    "with_records": "true",
}
FEED_HEALTH = TableSpec(
    "feed_health",
    {
        "feed": "STRING",
        "hour_start": "TIMESTAMP_NTZ",
        **dict.fromkeys(("deliveries", "responses", *_RESPONSE_KINDS), "BIGINT"),
    },
    key=("feed", "hour_start"),
)


def start_scoreboard(
    store: Store,
    schedule_feed: DataFrame,
    every: str | None = None,
    too_late: str | None = None,
) -> StreamingQuery:
    """Track each game's latest status and score.

    Late pages are counted but do not overwrite newer data.
    """
    pages = deduplicate_stream(
        get_usable_responses(schedule_feed, SCHEDULE), ["fetch_id"], too_late
    )
    scoreboard = (
        schedule.entries(pages.selectExpr("*", "records.id AS page_ids"))
        .groupBy("game_id")
        .agg(
            *aliased_columns(
                latest=f"max(struct({_ARRIVAL_ORDER_SQL}, -entry_pos, {', '.join(_GAME_STATE_COLUMNS)}))",
                # Count each page once per game by matching only its first entry for that game.
                snapshots="count_if(array_position(page_ids, game_id) = entry_pos + 1)",
                first_finished_at=f"min(if(game_status = '{FINISHED}', fetched_at, NULL))",
            )
        )
        .filter("game_id IS NOT NULL")
        .selectExpr("*", "latest.*", "latest.fetched_at AS updated_at")
    )
    return upsert_into(scoreboard.select(*SCOREBOARD.columns), store, SCOREBOARD, every)


def start_odds_movement(
    store: Store,
    odds_feed: DataFrame,
    every: str | None = None,
    too_late: str | None = None,
) -> StreamingQuery:
    """Track the opening, latest, low and high home moneyline per game and bookmaker."""
    movement = (
        odds.home_quotes(
            deduplicate_stream(
                get_usable_responses(odds_feed, ODDS), ["fetch_id"], too_late
            )
        )
        .groupBy(*ODDS_MOVEMENT.key)
        .agg(
            *aliased_columns(
                quotes="count(*)",
                opening_price=f"min_by(price, struct({_ARRIVAL_ORDER_SQL}))",
                latest_price=f"max_by(price, struct({_ARRIVAL_ORDER_SQL}))",
                low_price="min(price)",
                high_price="max(price)",
                updated_at="max(fetched_at)",
            )
        )
    )
    return upsert_into(movement, store, ODDS_MOVEMENT, every)


def start_feed_health(
    store: Store, feeds: Feeds, every: str | None = None, too_late: str | None = None
) -> StreamingQuery:
    """Count deliveries and failed, malformed, empty and non-empty responses by feed and UTC hour."""
    deliveries, responses = [], []
    for feed, rows in feeds.each():
        key_exprs = {"feed": f"'{feed.name}'", "hour_start": hour_start("fetched_at")}
        deliveries.append(rows.select(aliased_columns(key_exprs)))
        response_columns = aliased_columns(
            key_exprs, kind=first_matching_label(_RESPONSE_KINDS)
        )
        responses.append(
            with_records(rows, feed).select(*ARRIVAL_ORDER, *response_columns)
        )

    # Delivery rows have a null `kind`; each distinct response adds another row with `kind` set.
    health = (
        union_all(
            [
                *deliveries,
                deduplicate_stream(
                    union_all(responses), ["feed", "fetch_id"], too_late
                ),
            ]
        )
        .groupBy(*FEED_HEALTH.key)
        .agg(
            *aliased_columns(
                deliveries="count_if(kind IS NULL)", responses="count(kind)"
            ),
            *aliased_columns(
                {kind: f"count_if(kind = '{kind}')" for kind in _RESPONSE_KINDS}
            ),
        )
    )
    return upsert_into(health, store, FEED_HEALTH, every)
