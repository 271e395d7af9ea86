"""Streaming jobs that generate and grade forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopline.functions.sql import aliased_columns
from hoopline.functions.times import date_literal
from hoopline.models.forecaster import Forecaster
from hoopline.operators import grading, schedule
from hoopline.operators.joins import prefilter_by_games, find_new_rows, union_all
from hoopline.operators.matchups import HOME_FLAG
from hoopline.schemas import FIXTURE_REJECTS, PREDICTIONS, SIDES, TARGETS, TableSpec
from hoopline.settings import SCHEDULED
from hoopline.sources.feeds import ARRIVAL_ORDER, SCHEDULE, get_usable_responses
from hoopline.sources.parquet_table import WITHDRAWN
from hoopline.sources.scratch import staged
from hoopline.sources.store import Store
from hoopline.streaming.runner import for_each_batch, for_each_staged_batch, upsert_into

_FIXTURE_COLUMNS = {
    "local_day": "DATE",
    "home_code": "STRING",
    "visitor_code": "STRING",
}

ADVANCE_FORECASTS = TableSpec(
    "advance_forecasts",
    {"game_id": "BIGINT", **_FIXTURE_COLUMNS, **dict.fromkeys(TARGETS, "DOUBLE")},
    key=("game_id",),
)
ANSWERS = TableSpec(
    "answers",
    {"request_id": "BIGINT", "outcome": "STRING", **dict.fromkeys(TARGETS, "DOUBLE")},
    key=("request_id",),
)
GRADES = TableSpec(
    "grades",
    {
        "game_id": "BIGINT",
        "pred_date": "DATE",
        "predicted_winner": "STRING",
        "actual_winner": "STRING",
        "correct_winner": "STRING",
        "actual_total_points": "BIGINT",
        "total_points_dif": "DOUBLE",
    },
    key=("game_id",),
)


def start_advance_forecasts(
    store: Store,
    forecaster: Forecaster,
    schedule_feed: DataFrame,
    first_day: date,
    every: str | None = None,
) -> StreamingQuery:
    """Forecast each game on or after `first_day` as soon as it appears in the schedule feed.

    The earliest schedule entry is used, and newer pages or models do not update its forecast.
    Games already in the store's predictions table are skipped.
    """
    scheduled = schedule.filter_by_status(
        schedule.entries(get_usable_responses(schedule_feed, SCHEDULE)), SCHEDULED
    )
    earliest_entries = (
        scheduled.filter(
            f"game_id IS NOT NULL AND local_day >= {date_literal(first_day)}"
        )
        .groupBy("game_id")
        .agg(
            *aliased_columns(
                oldest=f"min(struct({', '.join([*ARRIVAL_ORDER, 'entry_pos', *_FIXTURE_COLUMNS])}))"
            )
        )
        .select("game_id", *(f"oldest.{name}" for name in _FIXTURE_COLUMNS))
    )

    def forecast_batch(fixtures: DataFrame) -> None:
        table = store.table(ADVANCE_FORECASTS)
        rejects = store.table(FIXTURE_REJECTS)
        predictions = prefilter_by_games(store.predictions.read(), fixtures)
        new_fixtures = find_new_rows(fixtures, predictions, PREDICTIONS.key)
        pending = new_fixtures.join(
            table.read(fixtures.select("game_id")), fixtures.columns, "left_anti"
        )
        with staged(
            store.spark, forecaster.score(pending, "local_day"), "forecasts"
        ) as forecasts:
            # A game belongs to only one table, so each upsert deletes the keys routed to the other.
            is_scored = "outcome = 'scored'"
            reason_expr = "outcome AS reason"
            rejects.upsert(
                forecasts.selectExpr(
                    *pending.columns, reason_expr, f"{is_scored} AS {WITHDRAWN}"
                )
            )
            table.upsert(
                forecasts.selectExpr(
                    *table.spec.columns, f"NOT {is_scored} AS {WITHDRAWN}"
                )
            )

    return for_each_staged_batch(
        earliest_entries, store, ADVANCE_FORECASTS.name, forecast_batch, every
    )


def start_answers(
    store: Store, forecaster: Forecaster, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Score matchup requests and upsert one result per request ID."""

    def score_batch(batch_df: DataFrame) -> None:
        store.table(ANSWERS).upsert(
            forecaster.score(batch_df, "match_date").select(*ANSWERS.columns)
        )

    return for_each_batch(requests, store, ANSWERS.name, score_batch, every)


def start_grading(
    store: Store,
    predictions: DataFrame,
    team_games: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Grade each forecast once the forecast and both team rows for its game have arrived.

    An extra team row invalidates the matchup and deletes the grade. The aggregation tracks the
    minimum and maximum row per side, which are equal only when that side has exactly one distinct
    row, regardless of duplicate deliveries.
    """
    forecasts = predictions.selectExpr(
        "game_id", f"struct({', '.join(PREDICTIONS.value_columns)}) AS forecast"
    )
    team_struct = "struct(team_code, team_name, points, plusminus)"
    side_exprs = {
        f"{side}_row": f"if(home = {HOME_FLAG[side]}, {team_struct}, NULL)"
        for side in SIDES
    }
    results = team_games.select("game_id", *aliased_columns(side_exprs))
    games = (
        union_all([forecasts, results])
        .groupBy("game_id")
        .agg(
            *aliased_columns(
                {side: f"min({side}_row)" for side in SIDES}, forecast="min(forecast)"
            ),
            *aliased_columns({f"{side}_rival": f"max({side}_row)" for side in SIDES}),
        )
        .dropna()
    )
    is_matchup = " AND ".join(
        f"{side} = {side}_rival AND {side}.team_name <> ''" for side in SIDES
    )
    graded = grading.with_verdicts(
        games.select(
            "game_id",
            "forecast.*",
            *aliased_columns(
                {f"actual_{side}_code": f"{side}.team_code" for side in SIDES}
            ),
            *aliased_columns(
                {WITHDRAWN: f"NOT ({is_matchup})"},
                actual_plusminus="home.plusminus",
                actual_total_points="CAST(home.points AS BIGINT) + visitor.points",
            ),
        )
    )
    return upsert_into(graded.select(*GRADES.columns, WITHDRAWN), store, GRADES, every)
