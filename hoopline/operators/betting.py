"""Evaluate graded forecasts against the bookmaker's odds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions.outcomes import implied_chance
from hoopline.functions.sql import aliased_columns
from hoopline.operators.joins import skew_join
from hoopline.operators.odds import FIXTURE_KEY
from hoopline.operators.ranking import first_per_key
from hoopline.operators.schedule import LISTING_ORDER
from hoopline.settings import RUN_HOUR

_HAS_ODDS = "home_ml_odds > 0 AND visitor_ml_odds > 0"


def compute_pick_returns(graded: DataFrame) -> DataFrame:
    """Aggregate the payout of a unit stake on each pick, by month and underdog flag.

    The pick is the side with more forecast points. A win pays its odds and a tie returns the stake.
    """
    picks = graded.filter(f"{_HAS_ODDS} AND home_points <> visitor_points").select(
        "underdog_pick",
        *aliased_columns(
            pred_month="date_format(pred_date, 'yyyy-MM')",
            odds="if(home_points > visitor_points, home_ml_odds, visitor_ml_odds)",
            margin="sign(home_points - visitor_points) * actual_plusminus",
        ),
    )
    payout = "CASE WHEN margin > 0 THEN odds WHEN margin < 0 THEN 0 ELSE 1 END"
    return picks.groupBy("pred_month", "underdog_pick").agg(
        *aliased_columns(
            picks="count(*)",
            won="count_if(margin > 0)",
            pushed="count_if(margin = 0)",
            lost="count_if(margin < 0)",
            payout=f"sum({payout})",
            payout_per_pick=f"avg({payout})",
        )
    )


def model_vs_market(
    graded: DataFrame, bucket_width: int = 5, margin_cap: int = 20
) -> DataFrame:
    """Count wins by the model's pick and the bookmaker's favourite per forecast margin bucket."""
    decided_games = graded.filter(
        f"{_HAS_ODDS} AND home_ml_odds <> visitor_ml_odds"
        " AND home_plusminus <> 0 AND actual_plusminus <> 0"
    )
    capped_margin = f"floor(least(abs(home_plusminus), {margin_cap}))"
    outcomes = decided_games.select(
        aliased_columns(
            margin_from=f"CAST({capped_margin} div {bucket_width} * {bucket_width} AS INT)",
            model_home="home_plusminus > 0",
            market_home="home_ml_odds < visitor_ml_odds",
            home_won="actual_plusminus > 0",
            home_chance=implied_chance("home_ml_odds", "visitor_ml_odds"),
            visitor_chance=implied_chance("visitor_ml_odds", "home_ml_odds"),
        )
    )
    return outcomes.groupBy("margin_from").agg(
        *aliased_columns(
            games="count(*)",
            model_hits="count_if(model_home = home_won)",
            market_hits="count_if(market_home = home_won)",
            agreements="count_if(model_home = market_home)",
            mean_implied_chance="avg(if(model_home, home_chance, visitor_chance))",
        )
    )


def closing_line_value(
    predictions: DataFrame,
    listings: DataFrame,
    closing_odds: DataFrame,
    run_hour: int = RUN_HOUR,
) -> DataFrame:
    """Compare each priced pick's stored odds with its game's closing odds on the forecast day.

    `chance_gain` is the change in the pick's implied probability after the forecast. It can reveal
    an edge long before there are enough results to do so. Forecasts are assumed to be made at
    `run_hour` UTC on `pred_date`; games with no quote between then and tip-off are excluded.
    """
    games = first_per_key(listings, ["game_id", "local_day"], LISTING_ORDER)
    games_with_odds = skew_join(
        games.select("game_id", *FIXTURE_KEY), closing_odds, FIXTURE_KEY
    )
    picks = predictions.filter(f"{_HAS_ODDS} AND home_points <> visitor_points").join(
        games_with_odds.withColumnRenamed("local_day", "pred_date"),
        ["game_id", "pred_date"],
    )
    forecast_at = f"CAST(pred_date AS TIMESTAMP_NTZ) + INTERVAL {run_hour:d} HOURS"
    is_home_pick = "home_points > visitor_points"
    home_gain = (
        f"{implied_chance('home_close', 'visitor_close')}"
        f" - {implied_chance('home_ml_odds', 'visitor_ml_odds')}"
    )
    return picks.filter(f"closed_at > {forecast_at}").select(
        "game_id",
        "pred_date",
        "closed_at",
        *aliased_columns(
            pick_side=f"if({is_home_pick}, 'home', 'visitor')",
            stored_odds=f"if({is_home_pick}, home_ml_odds, visitor_ml_odds)",
            closing_odds=f"if({is_home_pick}, home_close, visitor_close)",
            chance_gain=f"if({is_home_pick}, {home_gain}, 0 - ({home_gain}))",
        ),
    )
