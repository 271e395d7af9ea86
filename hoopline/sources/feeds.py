"""Schemas for the four JSON feeds, and parsing of raw responses into record arrays.

A feed table has one row per delivered API response: `fetch_id`, the request columns, `fetched_at`,
`http_status` and the raw `body`. Rows with the same `fetch_id` are duplicates. A response is usable
if its status is 200 and its entire body is valid JSON containing the record array.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.measures import preserve_number_literals
from hoopline.functions.sql import descending, first_matching_label, aliased_columns
from hoopline.operators.joins import deduplicate_by_id
from hoopline.operators.ranking import first_per_key
from hoopline.schemas import SHOOTING, TableSpec, to_ddl

# Orders responses from oldest to newest.
ARRIVAL_ORDER = ("fetched_at", "fetch_id")

# Sentinel for the JSON parsing envelope, randomized so it cannot collide with body content.
_JSON_SENTINEL = f"seal{uuid.uuid4().hex}"

# Maps each stored column to its source field in the feed.
TEAM_MEASURES = {
    "plusminus": "plusMinus",
    **{name: name for name in SHOOTING},
    "off_reb": "offReb",
    "def_reb": "defReb",
    "tot_reb": "totReb",
    "assists": "assists",
    "p_fouls": "pFouls",
    "steals": "steals",
    "turnovers": "turnovers",
    "blocks": "blocks",
}
PLAYER_MEASURES = {
    "minutes_played": "min",
    "points": "points",
    **{name: name for name in SHOOTING},
    "tot_reb": "totReb",
    "assists": "assists",
    "steals": "steals",
    "blocks": "blocks",
}


@dataclass(frozen=True)
class Feed:
    """A feed's request parameters and response schema."""

    name: str
    request: Mapping[str, str]
    subject: tuple[str, ...]
    """The request key columns. A newer response supersedes older ones with the same key."""
    record_type: str
    list_field: str | None = "response"
    """The body field that holds the records, or None if the body is a top-level array."""

    @property
    def table(self) -> TableSpec:
        response_columns = {
            "fetched_at": "TIMESTAMP_NTZ",
            "http_status": "INT",
            "body": "STRING",
        }
        return TableSpec(
            self.name,
            {"fetch_id": "BIGINT", **self.request, **response_columns},
            ("fetch_id",),
        )

    @property
    def body_type(self) -> str:
        array_type = f"ARRAY<{self.record_type}>"
        return (
            f"STRUCT<{self.list_field} {array_type}, seal STRING>"
            if self.list_field
            else array_type
        )

    @property
    def sealed_body(self) -> str:
        """Sentinel JSON matching `body_type`. Top-level arrays use the record's first field."""
        if self.list_field:
            return f'{{"seal":"{_JSON_SENTINEL}"}}'
        first_field = self.record_type.removeprefix("STRUCT<").split()[0]
        return f'[{{"{first_field}":"{_JSON_SENTINEL}"}}]'


def _string_fields_ddl(measures: Mapping[str, str]) -> str:
    """Build DDL that declares each measure as STRING.

    Values may be quoted or unquoted, and invalid ones must be preserved for reporting.
    """
    return to_ddl(dict.fromkeys(measures.values(), "STRING"))


_TEAM_TYPE = "STRUCT<id BIGINT, name STRING, code STRING>"
_SCORE_TYPE = "STRUCT<points STRING, linescore ARRAY<STRING>>"

SCHEDULE = Feed(
    "schedule_feed",
    request={"feed_date": "DATE", "league": "STRING"},
    subject=("feed_date", "league"),
    record_type=f"""STRUCT<
        id BIGINT, league STRING, season INT,
        `date` STRUCT<`start` STRING>, status STRUCT<`long` STRING>,
        teams STRUCT<home {_TEAM_TYPE}, visitors {_TEAM_TYPE}>,
        scores STRUCT<home {_SCORE_TYPE}, visitors {_SCORE_TYPE}>>""",
)
TEAM_BOX = Feed(
    "team_box_feed",
    request={"game_id": "BIGINT"},
    subject=("game_id",),
    record_type=f"STRUCT<team {_TEAM_TYPE}, statistics ARRAY<STRUCT<{_string_fields_ddl(TEAM_MEASURES)}>>>",
)
PLAYER_BOX = Feed(
    "player_box_feed",
    request={"game_id": "BIGINT", "season": "INT"},
    subject=("game_id",),
    record_type=f"""STRUCT<
        player STRUCT<id BIGINT, firstname STRING, lastname STRING>,
        team STRUCT<name STRING, code STRING>, {_string_fields_ddl(PLAYER_MEASURES)}>""",
)
ODDS = Feed(
    "odds_feed",
    request={"feed_date": "DATE", "league": "STRING"},
    subject=("feed_date", "league"),
    record_type="""STRUCT<
        commence_time STRING, home_team STRING, away_team STRING,
        bookmakers ARRAY<STRUCT<
            title STRING,
            markets ARRAY<STRUCT<outcomes ARRAY<STRUCT<name STRING, price STRING>>>>>>>""",
    list_field=None,
)
FEEDS = (SCHEDULE, TEAM_BOX, PLAYER_BOX, ODDS)

# Additional odds API calls made around each tip-off. The daily run does not read them.
TIPOFF_ODDS = replace(ODDS, name="tipoff_odds_feed")


@dataclass(frozen=True)
class Feeds:
    """All four feeds as batch DataFrames, streams or, for the loads, `archive` files."""

    schedule: DataFrame
    team_boxes: DataFrame
    player_boxes: DataFrame
    odds: DataFrame

    def each(self) -> list[tuple[Feed, DataFrame]]:
        return list(
            zip(FEEDS, (self.schedule, self.team_boxes, self.player_boxes, self.odds))
        )


_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _with_parsed_json(
    df: DataFrame, output_col: str, json_expr: str, sql_type: str, sentinel_json: str
) -> DataFrame:
    """Add `output_col`: `json_expr` parsed as `sql_type`, null unless it is exactly one JSON value.

    Spark ignores content after the first JSON value. To detect it, the text is wrapped in a
    two-element array whose second element, `sentinel_json`, must parse intact. The single-element
    explode blocks predicate pushdown, which would repeat the parse for each downstream filter.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_JSON_SENTINEL}":['),
            F.expr(json_expr),
            F.lit(f",{sentinel_json}]}}"),
        ),
        f"{_JSON_SENTINEL} ARRAY<{sql_type}>, fault STRING",
        _STRICT_JSON_OPTIONS,
    )
    items = f"_json.{_JSON_SENTINEL}"
    trailing_json = f"to_json(slice({items}, 2, 2), map('ignoreNullFields', 'true'))"
    is_valid = f"_json.fault IS NULL AND {trailing_json} = '[{sentinel_json}]'"
    return (
        df.withColumn("_json", F.explode(F.array(envelope)))
        .selectExpr(
            "*", f"CASE WHEN {is_valid} THEN get({items}, 0) END AS {output_col}"
        )
        .drop("_json")
    )


def with_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the body into a `records` array column, which is null for unusable responses.

    A DataFrame that already has `records` is returned unchanged and does not need `body`.
    """
    if "records" in df.columns:
        return df
    body_expr = preserve_number_literals("CASE WHEN http_status = 200 THEN body END")
    parsed_df = _with_parsed_json(
        df, "_body", body_expr, feed.body_type, feed.sealed_body
    )
    records_expr = f"_body.{feed.list_field}" if feed.list_field else "_body"
    return parsed_df.selectExpr("*", f"{records_expr} AS records").drop("_body")


def with_outcome(df: DataFrame, feed: Feed) -> DataFrame:
    """Add `records` and `outcome`: http_error, no_body, malformed, no_list or usable."""
    failed_body_expr = "CASE WHEN http_status = 200 AND records IS NULL THEN body END"
    outcome_expr = first_matching_label(
        {
            "usable": "records IS NOT NULL",
            "http_error": "http_status <> 200",
            "no_body": "body IS NULL",
            "malformed": "_wellformed IS NULL AND NOT body RLIKE r'\\A\\s*null\\s*\\z'",
        },
        otherwise="no_list",
    )
    parsed_df = with_records(df, feed)
    validated_df = _with_parsed_json(
        parsed_df, "_wellformed", failed_body_expr, "STRING", f'"{_JSON_SENTINEL}"'
    )
    return validated_df.selectExpr("*", f"{outcome_expr} AS outcome").drop(
        "_wellformed"
    )


def get_usable_responses(df: DataFrame, feed: Feed) -> DataFrame:
    """Filter a batch or stream to usable responses, replacing status and body with `records`."""
    successful_df = df.filter("http_status = 200")
    return (
        with_records(successful_df, feed)
        .filter("records IS NOT NULL")
        .drop("http_status", "body")
    )


def get_response_history(df: DataFrame, feed: Feed) -> DataFrame:
    """Return all usable responses, including superseded ones, deduplicated by `fetch_id`."""
    return get_usable_responses(
        deduplicate_by_id(df.filter("http_status = 200"), "fetch_id"), feed
    )


def get_latest_responses(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest usable response per request key, even if it has no records."""
    return first_per_key(
        get_usable_responses(df, feed), feed.subject, descending(ARRIVAL_ORDER)
    )


def with_response_status(
    requests_df: DataFrame, responses_df: DataFrame, feed: Feed
) -> DataFrame:
    """Add the `fetch_id` and record count (`records`) of each request's latest usable response.

    Also add `outcome`: 'absent' (no responses), 'failed' (none usable), 'empty' or 'ready'.
    """
    join_keys = list(feed.subject)
    summary_expr = f"if(records IS NULL, NULL, struct({', '.join(ARRIVAL_ORDER)}, size(records) AS records))"
    responses_by_key = with_records(responses_df, feed).groupBy(join_keys)
    responses_by_key = responses_by_key.agg(
        *aliased_columns(_deliveries="count(*)", _current=f"max({summary_expr})")
    )
    outcome_conditions = {
        "absent": "_deliveries IS NULL",
        "failed": "_current IS NULL",
        "empty": "_current.records = 0",
    }
    return requests_df.join(responses_by_key, join_keys, "left").select(
        *requests_df.columns,
        "_current.fetch_id",
        "_current.records",
        *aliased_columns(
            outcome=first_matching_label(outcome_conditions, otherwise="ready")
        ),
    )
