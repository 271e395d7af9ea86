"""DuckDB SQL for the prediction grading queries."""

from hoopline.queries import common_sql as sql
from hoopline.queries.common_sql import MATCHUPS, exact


def _winner_sql(table):
    outcomes = f"[{table}.visitor_code, 'TIE', {table}.home_code]"
    return f"{outcomes}[CAST(sign({table}.home_plusminus) AS INTEGER) + 2]"


def _join_results(join_type, season_filter="true"):
    return f"""
    SELECT p.*, r.league, r.season, r.home_code AS real_home, r.visitor_code AS real_visitor,
           r.home_points AS actual_home_points, r.visitor_points AS actual_visitor_points,
           r.total_points AS actual_total_points, r.home_plusminus AS actual_plusminus,
           {_winner_sql("p")} AS predicted_winner, {_winner_sql("r")} AS actual_winner,
           CASE WHEN predicted_winner = actual_winner THEN 'HIT' ELSE '' END AS correct_winner,
           r.total_points - p.total_points AS total_points_dif,
           strftime(pred_date, '%Y-%m') AS pred_month,
           CAST(CASE sign(p.home_points - p.visitor_points)
                WHEN 1 THEN home_ml_odds > visitor_ml_odds
                WHEN -1 THEN visitor_ml_odds > home_ml_odds
                ELSE false END AS INTEGER) AS underdog_pick
    FROM predictions p {join_type} (SELECT * FROM ({MATCHUPS}) WHERE {season_filter}) r ON r.game_id = p.game_id
    """


GRADED = _join_results("JOIN")

_ERROR_METRICS = """
sqrt(avg((home_points - actual_home_points) ** 2)) AS rmse_home_points,
sqrt(avg((visitor_points - actual_visitor_points) ** 2)) AS rmse_visitor_points,
sqrt(avg((total_points - actual_total_points) ** 2)) AS rmse_total_points,
sqrt(avg((home_plusminus - actual_plusminus) ** 2)) AS rmse_plusminus
"""
_MISSES = "100 * count(*) FILTER (correct_winner = '')"
_SCORECARD_METRICS = (
    f"count(*) AS games, {_ERROR_METRICS}, {_MISSES} / count(*) AS wrong_pct"
)

PREDICTION_VALIDATION = f"""
SELECT game_id, pred_date, home_code, visitor_code, predicted_winner, actual_winner, correct_winner,
       home_points AS predicted_home_points, actual_home_points,
       visitor_points AS predicted_visitor_points, actual_visitor_points,
       home_plusminus AS predicted_plusminus, actual_plusminus,
       total_points AS predicted_total_points, actual_total_points,
       total_points_dif, home_ml_odds, visitor_ml_odds, underdog_pick
FROM ({_join_results("LEFT JOIN", "season = 2025")}) ORDER BY pred_date DESC, game_id DESC
"""

MODEL_SCORECARD = f"""
WITH latest AS (
    SELECT * FROM ({GRADED}) WHERE season = 2025 ORDER BY pred_date DESC, game_id DESC LIMIT 100
), figures AS (
    SELECT {_ERROR_METRICS}, {exact(_MISSES, "count(*)", 2)} AS wrong_pct FROM latest
)
SELECT unnest(['RMSE homePoints', 'RMSE visitorPoints', 'RMSE TotalPoints', 'RMSE PlusMinus',
               'Winner Misclassification Rate']) AS metric,
       round(unnest([rmse_home_points, rmse_visitor_points, rmse_total_points, rmse_plusminus,
                     wrong_pct]), 2) AS metric_value
FROM figures
"""

SCORECARD_BY_LEAGUE_MONTH = f"""
WITH graded AS ({GRADED})
SELECT 'month' AS grain, league, pred_month, {_SCORECARD_METRICS} FROM graded GROUP BY league, pred_month
UNION ALL SELECT 'league', league, 'ALL', {_SCORECARD_METRICS} FROM graded GROUP BY league
UNION ALL SELECT 'total', 'ALL', 'ALL', {_SCORECARD_METRICS} FROM graded HAVING count(*) > 0
"""

SCORECARD_HISTORY = f"""
WITH graded AS ({GRADED}), covered AS (
    SELECT days.pred_date AS report_date, graded.*
    FROM (SELECT DISTINCT league, pred_date FROM graded) days
    JOIN graded ON graded.league = days.league AND graded.pred_date <= days.pred_date
    QUALIFY row_number() OVER (
        PARTITION BY days.league, days.pred_date
        ORDER BY graded.pred_date DESC, game_id DESC) <= 100
)
SELECT league, report_date AS pred_date, {_SCORECARD_METRICS} FROM covered GROUP BY league, report_date
"""

TEAM_FORECAST_BIAS = f"""
WITH graded AS ({GRADED}), cases AS (
    SELECT real_home AS team_code, 'home' AS side, home_points AS said, actual_home_points AS made
    FROM graded
    UNION ALL SELECT real_visitor, 'visitor', visitor_points, actual_visitor_points FROM graded
)
SELECT team_code, side, count(*) AS games, avg(said) AS mean_predicted, avg(made) AS mean_actual,
       avg(abs(said - made)) AS mean_abs_error,
       count(*) FILTER (said > made) AS too_high, count(*) FILTER (said < made) AS too_low
FROM cases GROUP BY team_code, side
"""

PICK_RETURNS = f"""
WITH picks AS (
    SELECT *, home_points > visitor_points AS on_home,
           CASE WHEN actual_plusminus = 0 THEN 'push'
                WHEN (actual_plusminus > 0) = on_home THEN 'win' ELSE 'loss' END AS result,
           CASE result WHEN 'push' THEN 1 WHEN 'loss' THEN 0
                ELSE if(on_home, home_ml_odds, visitor_ml_odds) END AS paid
    FROM ({GRADED}) WHERE least(home_ml_odds, visitor_ml_odds) > 0 AND home_points <> visitor_points
)
SELECT pred_month, underdog_pick, count(*) AS picks, count(*) FILTER (result = 'win') AS won,
       count(*) FILTER (result = 'push') AS pushed, count(*) FILTER (result = 'loss') AS lost,
       sum(paid) AS payout, sum(paid) / count(*) AS payout_per_pick
FROM picks GROUP BY pred_month, underdog_pick
"""

MODEL_VS_MARKET = f"""
WITH sides AS (
    SELECT list_max([edge FOR edge IN [0, 5, 10, 15, 20] IF edge <= abs(home_plusminus)])
           AS margin_from,
           sign(home_plusminus) AS model, sign(visitor_ml_odds - home_ml_odds) AS market,
           sign(actual_plusminus) AS won,
           if(model = 1, visitor_ml_odds, home_ml_odds) / (home_ml_odds + visitor_ml_odds) AS chance
    FROM ({GRADED}) WHERE least(home_ml_odds, visitor_ml_odds) > 0
)
SELECT margin_from, count(*) AS games, count(*) FILTER (model = won) AS model_hits,
       count(*) FILTER (market = won) AS market_hits,
       count(*) FILTER (model = market) AS agreements,
       avg(chance) AS mean_implied_chance
FROM sides WHERE 0 NOT IN (model, market, won) GROUP BY margin_from
"""

UNGRADED_FORECASTS = f"""
WITH newest AS (
    SELECT game_id, game_status, local_day, true AS listed FROM ({sql.ALL_ENTRIES})
    QUALIFY row_number() OVER (
        PARTITION BY game_id ORDER BY fetched_at DESC, fetch_id DESC, entry_pos) = 1
)
SELECT game_id, pred_date, game_status, local_day,
       (SELECT count(*) FROM team_games t WHERE t.game_id = predictions.game_id) AS team_rows,
       CASE WHEN game_id IN (SELECT game_id FROM team_games) THEN 'faulty_result'
            WHEN game_status = 'Finished' THEN 'not_loaded'
            WHEN listed THEN 'not_finished' ELSE 'unknown_game' END AS reason
FROM predictions LEFT JOIN newest USING (game_id)
WHERE game_id NOT IN (SELECT game_id FROM ({MATCHUPS}))
"""

REST_DAY_EFFECTS = f"""
WITH rested AS (
    SELECT game_id, home,
           game_date - lag(game_date) OVER (PARTITION BY team_code ORDER BY game_date, game_id)
           AS days
    FROM team_games QUALIFY days IS NOT NULL
)
SELECT CAST(least(h.days, 4) AS INTEGER) AS home_rest,
       CAST(least(v.days, 4) AS INTEGER) AS visitor_rest,
       count(*) AS games, count(*) FILTER (actual_plusminus > 0) AS home_wins,
       avg(actual_plusminus) AS mean_margin, avg(home_plusminus) AS mean_forecast_margin
FROM ({GRADED}) g
JOIN rested h ON h.game_id = g.game_id AND h.home = 1
JOIN rested v ON v.game_id = g.game_id AND v.home = 0
GROUP BY home_rest, visitor_rest
"""

CLOSING_LINE_VALUE = f"""
WITH {sql.moneyline_ctes(sql.usable("tipoff_odds_feed"))}, closing AS (
    SELECT local_day, fetched_at AS closed_at, home_odds, away_odds,
           {sql.normalize_team_name("home_team")} AS home_name,
           {sql.normalize_team_name("away_team")} AS visitor_name
    FROM lines
    WHERE bookmaker = 'FanDuel' AND home_odds > 0 AND away_odds > 0
      AND fetched_at < {sql.start("(event ->> 'commence_time')")}
    QUALIFY row_number() OVER (PARTITION BY local_day, home_name, visitor_name
                               ORDER BY fetched_at DESC, fetch_id DESC, event_pos) = 1
), games AS (
    SELECT game_id, local_day, home_name, visitor_name FROM ({sql.LISTINGS})
    QUALIFY row_number() OVER (PARTITION BY game_id, local_day ORDER BY {sql.LISTING_ORDER}) = 1
)
SELECT game_id, pred_date, closed_at,
       if(home_points > visitor_points, 'home', 'visitor') AS pick_side,
       if(pick_side = 'home', home_ml_odds, visitor_ml_odds) AS stored_odds,
       if(pick_side = 'home', home_odds, away_odds) AS closing_odds,
       stored_odds / (home_ml_odds + visitor_ml_odds) - closing_odds / (home_odds + away_odds)
       AS chance_gain
FROM predictions JOIN games USING (game_id) JOIN closing USING (local_day, home_name, visitor_name)
WHERE local_day = pred_date AND least(home_ml_odds, visitor_ml_odds) > 0
  AND home_points <> visitor_points AND closed_at > pred_date + INTERVAL 18 HOUR
"""
