"""A materialized table of every team's current form."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.operators.form import FORM_COLUMNS, team_form
from hoopline.operators.joins import semi_join
from hoopline.schemas import TableSpec
from hoopline.sources.store import Store

TEAM_FORM = TableSpec(
    "team_form",
    {
        "team_code": "STRING",
        "games": "INT",
        "last_game_id": "BIGINT",
        "last_game_date": "DATE",
        **dict.fromkeys(("avg_pts", *FORM_COLUMNS), "DOUBLE"),
    },
    key=("team_code",),
)


def rebuild_form(store: Store) -> DataFrame:
    """Recompute form for all teams and overwrite the table."""
    return store.table(TEAM_FORM).replace(team_form(store.team_games.read()))


def refresh_form(store: Store, changed_rows: DataFrame) -> DataFrame:
    """Recompute and upsert form for only the teams in `changed_rows`, and return their new form."""
    history_df = semi_join(store.team_games.read(), changed_rows, ["team_code"])
    return store.table(TEAM_FORM).upsert(team_form(history_df))
