"""Reports on the arrival latency of results and on their later revisions.

The daily load reads each day twice and keeps the first version it sees. These reports measure what
it misses as a result: data that arrives too late, and corrections made after the data is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions.sql import aliased_columns
from hoopline.operators import schedule
from hoopline.operators.ranking import first_per_key
from hoopline.schemas import TEAM_GAMES
from hoopline.settings import FINISHED, RUN_HOUR
from hoopline.sources.feeds import (
    ARRIVAL_ORDER,
    SCHEDULE,
    TEAM_BOX,
    TEAM_MEASURES,
    get_usable_responses,
)


def compute_result_delays(
    schedule_feed: DataFrame, team_box_feed: DataFrame, run_hour: int = RUN_HOUR
) -> DataFrame:
    """Summarise by league the delay from tip-off until both result and team box score were fetched.

    Games are counted as `on_time` for the next day's run, picked up by the `second_run`,
    `too_late` for both runs, or still `without_box`.
    """
    entries = schedule.entries(get_usable_responses(schedule_feed, SCHEDULE))
    finished = schedule.filter_by_status(
        schedule.filter_valid_listings(entries), FINISHED
    )
    results = first_per_key(finished, ["game_id"], [*ARRIVAL_ORDER, "entry_pos"])
    box_arrivals = (
        get_usable_responses(team_box_feed, TEAM_BOX)
        .filter("array_size(records) > 0")
        .groupBy("game_id")
        .agg(*aliased_columns(box_at="min(fetched_at)"))
    )
    first_run = (
        f"CAST(date_add(local_day, 1) AS TIMESTAMP_NTZ) + INTERVAL {run_hour:d} HOURS"
    )
    games = results.join(box_arrivals, "game_id", "left").select(
        "start_utc",
        *aliased_columns(
            league="page_league",
            ready_at="if(box_at < fetched_at, fetched_at, box_at)",
            first_run=first_run,
            last_run=f"{first_run} + INTERVAL 24 HOURS",
        ),
    )
    delay_hours = "CAST(CAST(ready_at - start_utc AS INTERVAL MINUTE) AS BIGINT) / 60"
    return games.groupBy("league").agg(
        *aliased_columns(
            games="count(*)",
            on_time="count_if(ready_at <= first_run)",
            second_run="count_if(ready_at > first_run AND ready_at <= last_run)",
            too_late="count_if(ready_at > last_run)",
            without_box="count_if(ready_at IS NULL)",
            mean_hours=f"avg({delay_hours})",
            most_hours=f"max({delay_hours})",
        )
    )


def find_box_revisions(team_records: DataFrame) -> DataFrame:
    """Return the measures that differ between a team box score's first and latest versions."""
    key = list(TEAM_GAMES.key)
    measure_values = ", ".join(f"CAST({name} AS DOUBLE)" for name in TEAM_MEASURES)
    versions = team_records.filter("team_code IS NOT NULL").selectExpr(
        *key, *ARRIVAL_ORDER, "record_pos", f"array({measure_values}) AS measures"
    )
    arrival_cols = ", ".join(ARRIVAL_ORDER)
    first_and_latest = versions.groupBy(*key).agg(
        *aliased_columns(
            oldest=f"min(struct({arrival_cols}, record_pos, measures))",
            newest=f"max(struct({arrival_cols}, -record_pos, measures))",
        )
    )
    measure_names = ", ".join(f"'{name}'" for name in TEAM_MEASURES)
    return (
        first_and_latest.filter("oldest.fetch_id <> newest.fetch_id")
        .selectExpr("*", f"posexplode(array({measure_names})) AS (i, measure)")
        .select(
            *key,
            "measure",
            *aliased_columns(
                first_value="oldest.measures[i]", newest_value="newest.measures[i]"
            ),
            *aliased_columns(revised_at="newest.fetched_at"),
        )
        .filter("first_value IS DISTINCT FROM newest_value")
    )
