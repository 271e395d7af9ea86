"""Names, schemas and keys of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, ordered columns with their SQL types, and key columns."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns, in schema order."""
        return [name for name in self.columns if name not in self.key]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render columns as a DDL schema string, also usable as the field list of a STRUCT type."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


SIDES = ("home", "visitor")
QUARTERS = ("q1score", "q2score", "q3score", "q4score")

# Prediction targets for each game.
TARGETS = (
    "home_points",
    "visitor_points",
    "total_points",
    "home_plusminus",
    "visitor_plusminus",
)
FORECAST_COLUMNS = tuple(f"pred_{target}" for target in TARGETS)

# fg = field goals, ft = free throws, tp = three-pointers; m = made, a = attempted, p = percentage.
SHOOTING = {
    "fgm": "INT",
    "fga": "INT",
    "fgp": "DOUBLE",
    "ftm": "INT",
    "fta": "INT",
    "ftp": "DOUBLE",
    "tpm": "INT",
    "tpa": "INT",
    "tpp": "DOUBLE",
}

TEAM_GAMES = TableSpec(
    "team_games",
    {
        "game_id": "BIGINT",
        "league": "STRING",
        "season": "INT",
        "game_date": "DATE",
        "team_name": "STRING",
        "team_code": "STRING",
        "home": "INT",
        "points": "INT",
        **dict.fromkeys(QUARTERS, "INT"),
        "plusminus": "INT",
        **SHOOTING,
        "off_reb": "INT",
        "def_reb": "INT",
        "tot_reb": "INT",
        "assists": "INT",
        "p_fouls": "INT",
        "steals": "INT",
        "turnovers": "INT",
        "blocks": "INT",
        "player_imported": "INT",
    },
    key=("game_id", "team_code"),
)

# Keys of team rows whose player stats were marked as imported after the row was written.
IMPORTED_GAMES = TableSpec(
    "imported_games", {"game_id": "BIGINT", "team_code": "STRING"}, key=TEAM_GAMES.key
)

PLAYER_GAMES = TableSpec(
    "player_games",
    {
        "player_id": "BIGINT",
        "game_id": "BIGINT",
        "season": "INT",
        "first_name": "STRING",
        "last_name": "STRING",
        "team_name": "STRING",
        "team_code": "STRING",
        "minutes_played": "INT",
        "points": "INT",
        **SHOOTING,
        "tot_reb": "INT",
        "assists": "INT",
        "steals": "INT",
        "blocks": "INT",
    },
    key=("player_id", "game_id"),
)

PREDICTIONS = TableSpec(
    "predictions",
    {
        "game_id": "BIGINT",
        "pred_date": "DATE",
        "home_code": "STRING",
        "visitor_code": "STRING",
        **dict.fromkeys(TARGETS, "DOUBLE"),
        "home_ml_odds": "DOUBLE",
        "visitor_ml_odds": "DOUBLE",
    },
    key=("game_id",),
)

LOAD_CURSORS = TableSpec(
    "load_cursors",
    {"check_name": "STRING", "check_date": "DATE"},
    key=("check_name", "check_date"),
)

MATCHUP_REQUESTS = TableSpec(
    "matchup_requests",
    {
        "request_id": "BIGINT",
        "home_code": "STRING",
        "visitor_code": "STRING",
        "match_date": "DATE",
    },
    key=("request_id",),
)

# Tables maintained by the daily run.
CORE_TABLES = (TEAM_GAMES, PLAYER_GAMES, PREDICTIONS, LOAD_CURSORS)

TEAM_REJECTS = TableSpec(
    "team_rejects",
    {
        "game_id": "BIGINT",
        "record_pos": "INT",
        "reason": "STRING",
        "team_code": "STRING",
        "content": "STRING",
    },
    key=("game_id", "record_pos", "reason"),
)

PLAYER_REJECTS = TableSpec(
    "player_rejects",
    {
        "game_id": "BIGINT",
        "fetch_id": "BIGINT",
        "record_pos": "INT",
        "player_id": "BIGINT",
        "reason": "STRING",
        "field_name": "STRING",
        "raw_value": "STRING",
        "content": "STRING",
    },
    key=("fetch_id", "record_pos"),
)

FIXTURE_REJECTS = TableSpec(
    "fixture_rejects",
    {
        "game_id": "BIGINT",
        "local_day": "DATE",
        "home_code": "STRING",
        "visitor_code": "STRING",
        "reason": "STRING",
    },
    key=("game_id",),
)
