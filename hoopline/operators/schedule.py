"""The schedule feed: pages of games, one page per league and UTC day.

A local game day spans two UTC days, so its games are split across two pages. A listing is an entry
that has a game id and appears on the latest version of either page for its local day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.measures import measure
from hoopline.functions.sql import first_matching_label, aliased_columns
from hoopline.functions.times import (
    date_literal,
    date_sequence,
    local_day,
    utc_to_local,
    start_utc,
)
from hoopline.operators.ranking import first_per_key
from hoopline.settings import FINISHED, LOCAL_ZONE, SCHEDULED
from hoopline.sources.archive import Responses, of_days
from hoopline.sources.feeds import SCHEDULE, get_latest_responses, with_records

# Sort order for deduplication: when a game is listed several times, the first listing is kept.
LISTING_ORDER = ("local_day", "feed_date", "page_league", "entry_pos")

_FEED_SIDES = {"home": "home", "visitor": "visitors"}


def _side_columns(side: str) -> dict[str, str]:
    team_path = f"entry.teams.{_FEED_SIDES[side]}"
    scores_path = f"entry.scores.{_FEED_SIDES[side]}"
    return {
        f"{side}_id": f"{team_path}.id",
        f"{side}_name": f"{team_path}.name",
        f"{side}_code": f"{team_path}.code",
        f"{side}_scores": scores_path,
        f"{side}_points": measure(f"{scores_path}.points", "INT"),
        f"{side}_periods": f"coalesce(array_size({scores_path}.linescore), 0)",
    }


def entries(pages: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Explode the parsed `pages` into one typed row per entry.

    `game_date` is the UTC start date and `local_day` is the start date in `timezone`; they differ
    for evening games. The `_scores` columns keep each side's scores as raw text.
    """
    exploded_df = pages.selectExpr(
        "*", "posexplode(records) AS (entry_pos, entry)"
    ).selectExpr("*", f"{start_utc('entry.`date`.`start`')} AS start_utc")
    return exploded_df.select(
        "fetch_id",
        "fetched_at",
        "feed_date",
        "entry_pos",
        "start_utc",
        *aliased_columns(
            page_league="league",
            game_id="entry.id",
            league="entry.league",
            season="entry.season",
            game_status="entry.status.`long`",
            start_local=utc_to_local("start_utc", timezone),
            local_day=local_day("start_utc", timezone),
            game_date="CAST(start_utc AS DATE)",
            **_side_columns("home"),
            **_side_columns("visitor"),
        ),
        *(
            name
            for name in pages.columns
            if name not in {*SCHEDULE.table.columns, "records"}
        ),
    )


def filter_valid_listings(page_entries: DataFrame) -> DataFrame:
    """Keep entries that have a game id and are on the page for their local day or the next day."""
    return page_entries.filter(
        "game_id IS NOT NULL AND datediff(feed_date, local_day) IN (0, 1)"
    )


def listings(
    schedule_feed: Responses,
    first_day: date | None = None,
    last_day: date | None = None,
    timezone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the listings in an inclusive range of local days; a bound of None is open-ended.

    The range is pushed down to the scan on `feed_date`, so other days' pages are never parsed.
    """
    predicates = ["true"]
    if first_day:
        predicates.append(f"local_day >= {date_literal(first_day)}")
    if last_day:
        predicates.append(f"local_day <= {date_literal(last_day)}")
    pages_df = of_days(
        schedule_feed, first_day, last_day and last_day + timedelta(days=1)
    )
    latest_pages_df = get_latest_responses(pages_df, SCHEDULE)
    return filter_valid_listings(entries(latest_pages_df, timezone)).filter(
        " AND ".join(predicates)
    )


def filter_by_status(games: DataFrame, status: str) -> DataFrame:
    """Keep entries whose status is exactly `status`."""
    return games.filter(F.col("game_status") == status)


def get_fixtures(
    schedule_feed: Responses, day: date, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the first scheduled listing of each game still to be played on `day`."""
    scheduled_df = filter_by_status(
        listings(schedule_feed, day, day, timezone), SCHEDULED
    )
    return first_per_key(scheduled_df, ["game_id"], LISTING_ORDER)


def with_route(games: DataFrame) -> DataFrame:
    """Add `route`: 'ingest' (load) if finished, 'score' (predict) if scheduled, else 'skip'."""
    route_conditions = {
        "ingest": f"game_status = '{FINISHED}'",
        "score": f"game_status = '{SCHEDULED}'",
    }
    return games.selectExpr(
        "*", f"{first_matching_label(route_conditions, otherwise='skip')} AS route"
    )


def find_page_gaps(
    schedule_feed: DataFrame, cursor: date | None, today: date
) -> DataFrame:
    """Report whether both pages landed for each league and day from `cursor` through yesterday.

    `safe_to_pass` is true for the days before a league's first day with a missing page.
    """
    start_date = date_literal(cursor)
    end_date = date_literal(today)
    responses_df = with_records(
        schedule_feed.filter(f"feed_date BETWEEN {start_date} AND {end_date}"), SCHEDULE
    )
    page_status_df = responses_df.groupBy("league", "feed_date").agg(
        *aliased_columns(
            landed="max(CAST(records IS NOT NULL AS INT))",
            failed="count(DISTINCT if(records IS NULL, fetch_id, NULL))",
        )
    )
    date_spine_df = (
        schedule_feed.select("league")
        .distinct()
        .selectExpr(
            "league", f"explode({date_sequence(start_date, end_date)}) AS feed_date"
        )
    )
    league_window = "PARTITION BY league ORDER BY feed_date"
    two_day_window = f"OVER ({league_window} ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)"
    return (
        date_spine_df.join(page_status_df, ["league", "feed_date"], "left")
        .select(
            "league",
            "feed_date",
            *aliased_columns(
                pages_landed=f"CAST(coalesce(sum(landed) {two_day_window}, 0) AS INT)",
                failed_fetches=f"coalesce(sum(failed) {two_day_window}, 0)",
            ),
        )
        .filter(f"feed_date < {end_date}")
        .selectExpr(
            "league",
            "feed_date AS local_day",
            "pages_landed",
            "failed_fetches",
            f"min(pages_landed) OVER ({league_window}) = 2 AS safe_to_pass",
        )
    )
