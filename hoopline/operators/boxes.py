"""Parse the two box score feeds into typed rows, keeping missing values distinct from zeros."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoopline.functions.measures import measure
from hoopline.functions.sql import aliased_columns
from hoopline.operators.joins import skew_join
from hoopline.schemas import PLAYER_GAMES, TEAM_GAMES
from hoopline.sources import archive
from hoopline.sources.feeds import (
    ARRIVAL_ORDER,
    PLAYER_BOX,
    PLAYER_MEASURES,
    TEAM_BOX,
    TEAM_MEASURES,
    Feed,
    get_latest_responses,
    get_response_history,
    get_usable_responses,
)
from hoopline.sources.scratch import materialize


class RawMeasure(NamedTuple):
    """The SQL expression for a measure's raw text, and its target SQL type."""

    text: str
    sql_type: str


# A team record may contain several statistics elements; only the first is used.
TEAM_STATISTICS = "get(record.statistics, 0)"

# Map each stored column to its source field in the `record` column from `explode_box_records`.
TEAM_IDENTITY = {"team_name": "record.team.name", "team_code": "record.team.code"}
PLAYER_IDENTITY = {
    "first_name": "record.player.firstname",
    "last_name": "record.player.lastname",
    **TEAM_IDENTITY,
}
RAW_TEAM_MEASURES = {
    column: RawMeasure(f"{TEAM_STATISTICS}.`{field}`", TEAM_GAMES.columns[column])
    for column, field in TEAM_MEASURES.items()
}
RAW_PLAYER_MEASURES = {
    column: RawMeasure(f"record.`{field}`", PLAYER_GAMES.columns[column])
    for column, field in PLAYER_MEASURES.items()
}


def get_current_boxes(
    source: archive.Responses, feed: Feed, games: DataFrame
) -> DataFrame:
    """Return the latest box scores for `games`. A few others may also be parsed and returned."""
    return get_latest_responses(archive.of_games(source, games), feed)


def explode_box_records(boxes: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the parsed `boxes` into one row per record, as `record_pos` and `record`."""
    generator = "posexplode_outer" if keep_empty else "posexplode"
    return boxes.selectExpr("*", f"{generator}(records) AS (record_pos, record)").drop(
        "records"
    )


def _with_typed_measures(
    records: DataFrame, measures: Mapping[str, RawMeasure]
) -> DataFrame:
    """Parse `record` into typed measures (null if missing or invalid) and count invalid values."""
    typed = records.select(
        "*", *aliased_columns({name: measure(*raw) for name, raw in measures.items()})
    )
    invalid_flags = (
        f"if({name} IS NULL AND {raw.text} IS NOT NULL, 1, 0)"
        for name, raw in measures.items()
    )
    return typed.selectExpr("*", f"{' + '.join(invalid_flags)} AS bad_measures").drop(
        "record"
    )


def _parse_team_measures(boxes: DataFrame) -> DataFrame:
    identity_cols = aliased_columns(team_id="record.team.id", **TEAM_IDENTITY)
    return _with_typed_measures(
        explode_box_records(boxes).select("*", *identity_cols), RAW_TEAM_MEASURES
    )


def team_versions(team_box_feed: DataFrame) -> DataFrame:
    """Return typed records from every usable response, including duplicates, without a shuffle."""
    return _parse_team_measures(get_usable_responses(team_box_feed, TEAM_BOX))


def team_records(team_box_feed: DataFrame) -> DataFrame:
    """Return the records of all team box score versions; `is_current` flags the latest version."""
    boxes = materialize(get_response_history(team_box_feed, TEAM_BOX), "team-boxes")
    latest_fetches = boxes.groupBy("game_id").agg(
        *aliased_columns(newest=f"max(struct({', '.join(ARRIVAL_ORDER)}))")
    )
    return _parse_team_measures(
        skew_join(boxes, latest_fetches, ["game_id"])
    ).selectExpr(
        "fetch_id",
        "record_pos",
        "game_id",
        "fetch_id = newest.fetch_id AS is_current",
        "team_id",
        *TEAM_IDENTITY,
        *TEAM_MEASURES,
        "bad_measures",
    )


def player_records(player_box_feed: DataFrame) -> DataFrame:
    """Return all records from each game's latest player box score."""
    records = explode_box_records(
        get_latest_responses(player_box_feed, PLAYER_BOX)
    ).select(
        "record",
        "game_id",
        "record_pos",
        "fetch_id",
        "season",
        *aliased_columns(player_id="record.player.id", **PLAYER_IDENTITY),
    )
    return _with_typed_measures(records, RAW_PLAYER_MEASURES)
