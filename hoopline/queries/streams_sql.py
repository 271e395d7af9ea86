"""DuckDB queries for the expected final state of each streaming job after all input is processed."""

from hoopline.queries import common_sql as sql
from hoopline.queries import feeds_sql, grades_sql, loads_sql, players_sql, teams_sql

_EARLIEST_RESULTS_WITH_BOXES = f"""
SELECT games.*, boxes.records
FROM (SELECT * FROM ({sql.ALL_ENTRIES}) WHERE game_status = 'Finished' AND local_day IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY game_id ORDER BY fetched_at, fetch_id, entry_pos) = 1) games
JOIN (SELECT * FROM ({sql.usable("team_box_feed")}) WHERE len(records) > 0
      QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, fetch_id) = 1) boxes
USING (game_id)
"""
STREAM_INGEST_GAMES = loads_sql.new_team_rows(
    loads_sql.team_rows(_EARLIEST_RESULTS_WITH_BOXES)
)

STREAM_INGEST_PLAYERS = loads_sql.new_player_lines(sql.usable("player_box_feed"))

STREAM_GAME_STATUS = f"""
SELECT game_id, game_status, home_code, visitor_code, local_day, home_points, visitor_points,
       fetched_at AS updated_at, count(DISTINCT fetch_id) OVER game AS snapshots,
       min(fetched_at) FILTER (game_status = 'Finished') OVER game AS first_finished_at
FROM ({sql.ALL_ENTRIES}) WHERE game_id IS NOT NULL
WINDOW game AS (PARTITION BY game_id)
QUALIFY row_number() OVER (game ORDER BY fetched_at DESC, fetch_id DESC, entry_pos) = 1
"""

_MONEYLINE_KEY = "local_day, home_team, away_team, bookmaker"
STREAM_ODDS_MOVEMENT = f"""
WITH home_outcomes AS (
    SELECT * FROM ({sql.odds_outcomes(sql.usable("odds_feed"))})
    WHERE market_pos = 0 AND outcome_name = home_team
    QUALIFY row_number() OVER (PARTITION BY fetch_id, event_pos, book_pos ORDER BY outcome_pos) = 1
), counted AS (
    SELECT * FROM home_outcomes
    WHERE price IS NOT NULL AND local_day IS NOT NULL AND away_team IS NOT NULL
      AND bookmaker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, {_MONEYLINE_KEY} ORDER BY event_pos, book_pos) = 1
)
SELECT {_MONEYLINE_KEY}, count(*) AS quotes,
       first(price ORDER BY fetched_at, fetch_id) AS opening_price,
       last(price ORDER BY fetched_at, fetch_id) AS latest_price,
       min(price) AS low_price, max(price) AS high_price, max(fetched_at) AS updated_at
FROM counted GROUP BY {_MONEYLINE_KEY}
"""

STREAM_FEED_HEALTH = f"""
SELECT feed, date_trunc('hour', fetched_at) AS hour_start,
       CAST(sum(deliveries) AS BIGINT) AS deliveries, count(*) AS responses,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND records IS NULL) AS broken,
       count(*) FILTER (len(records) = 0) AS empty_lists,
       count(*) FILTER (len(records) > 0) AS with_records
FROM ({feeds_sql.ALL_RESPONSES}) GROUP BY feed, hour_start
"""

STREAM_TEAM_FORM = f"""
SELECT team_code, CAST(count(*) AS INTEGER) AS games, arg_min(game_id, game_rank) AS last_game_id,
       {sql.AVG_PTS}, {sql.form_columns()}
FROM ({teams_sql.last_five_games()}) GROUP BY team_code
"""

STREAM_PLAYER_FORM = f"""
SELECT player_id, arg_min(game_id, n) AS last_game_id, arg_min(team_code, n) AS team_code,
       CAST(count(*) AS INTEGER) AS games,
       {players_sql.trend_columns("pts", True)}, {players_sql.trend_columns("pra", False)}
FROM ({players_sql.last_ten_lines(f"({players_sql.DEDUPLICATED_LINES})")}) GROUP BY player_id
"""

STREAM_GRADE_PREDICTIONS = f"""
SELECT game_id, pred_date, predicted_winner, actual_winner, correct_winner, actual_total_points,
       total_points_dif
FROM ({grades_sql.GRADED})
"""
