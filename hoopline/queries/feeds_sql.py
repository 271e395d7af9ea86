"""DuckDB reference SQL for the feed queries."""

from hoopline.queries import common_sql as sql
from hoopline.queries.common_sql import (
    ALL_ENTRIES,
    CURSOR,
    LISTING_ORDER,
    LISTINGS,
    TODAY,
)

FEED_NAMES = ("schedule_feed", "team_box_feed", "player_box_feed", "odds_feed")

ALL_RESPONSES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, fetch_id, fetched_at, http_status, body, deliveries, records"
    f" FROM ({sql.responses(feed)})"
    for feed in FEED_NAMES
)

SCHEDULE_ENTRIES = f"""
SELECT fetch_id, entry_pos, game_id, game_league AS league, season, game_status, start_utc,
       {sql.utc_to_new_york("start_utc")} AS start_local, game_date,
       home_code, visitor_code, home_points, visitor_points,
       CAST(coalesce(json_array_length(entry, '$.scores.home.linescore'), 0) AS INTEGER)
       AS home_periods,
       CAST(coalesce(json_array_length(entry, '$.scores.visitors.linescore'), 0) AS INTEGER)
       AS visitor_periods
FROM ({ALL_ENTRIES})
"""

DAY_SCHEDULE = f"""
SELECT local_day, feed_date, league, entry_pos, game_id, game_status,
       CASE game_status WHEN 'Finished' THEN 'ingest' WHEN 'Scheduled' THEN 'score' ELSE 'skip' END
       AS route,
       home_name, home_code, visitor_name, visitor_code
FROM ({LISTINGS})
"""

SCHEDULE_GAPS = f"""
WITH days AS (
    SELECT league, CAST(unnest(range(first_day, {TODAY}, INTERVAL 1 DAY)) AS DATE) AS local_day
    FROM (SELECT DISTINCT league, {CURSOR} AS first_day FROM schedule_feed)
), counted AS (
    SELECT days.league, local_day,
           CAST(count(DISTINCT feed_date) FILTER (records IS NOT NULL) AS INTEGER) AS pages_landed,
           count(fetch_id) FILTER (records IS NULL) AS failed_fetches
    FROM days LEFT JOIN ({sql.responses("schedule_feed")}) pages
      ON pages.league = days.league AND feed_date BETWEEN local_day AND local_day + 1
    GROUP BY days.league, local_day
)
SELECT *, bool_and(pages_landed = 2) OVER (PARTITION BY league ORDER BY local_day) AS safe_to_pass
FROM counted
"""

TEAM_BOX_RECORDS = f"""
SELECT fetch_id, record_pos, game_id,
       fetch_id IN (SELECT fetch_id FROM ({sql.latest_responses("team_box_feed")})) AS is_current,
       CAST(record ->> '$.team.id' AS BIGINT) AS team_id, {sql.TEAM_NAMES},
       {sql.cast_measures(sql.TEAM_MEASURES)}, {sql.count_invalid_measures(sql.TEAM_MEASURES)} AS bad_measures
FROM (SELECT fetch_id, game_id, {sql.spread("records", "record")}
      FROM ({sql.usable("team_box_feed")}))
"""

PLAYER_BOX_RECORDS = f"""
SELECT game_id, record_pos, fetch_id, season,
       CAST(record ->> '$.player.id' AS BIGINT) AS player_id, {sql.PLAYER_NAMES},
       {sql.cast_measures(sql.PLAYER_MEASURES)}, {sql.count_invalid_measures(sql.PLAYER_MEASURES)} AS bad_measures
FROM (SELECT fetch_id, game_id, season, {sql.spread("records", "record")}
      FROM ({sql.latest_responses("player_box_feed")}))
"""

ODDS_PRICES = f"""
SELECT fetch_id, event_pos, book_pos, market_pos, outcome_pos, local_day, home_team, away_team,
       bookmaker, outcome_name, price
FROM ({sql.odds_outcomes(sql.usable("odds_feed"))})
"""

_CURRENT_MONEYLINE_CTES = sql.moneyline_ctes(sql.latest_responses("odds_feed"))

MONEYLINE_ODDS = f"""
WITH {_CURRENT_MONEYLINE_CTES}
SELECT feed_date, league, event_pos,
       {sql.normalize_team_name("home_team")} AS home_team, {sql.normalize_team_name("away_team")} AS away_team,
       home_odds, away_odds
FROM lines WHERE bookmaker = 'FanDuel' AND local_day = feed_date
"""

BEST_PRICES = f"""
WITH {_CURRENT_MONEYLINE_CTES}, sides AS (
    SELECT *, 'home' AS side, home_team AS team_name, home_odds AS price FROM lines
    UNION ALL SELECT *, 'away', away_team, away_odds FROM lines
)
SELECT feed_date, league, event_pos, side, team_name, count(*) AS books, avg(price) AS mean_price,
       max(price) AS best_price, first(bookmaker ORDER BY price DESC, bookmaker) AS best_book,
       max(price) FILTER (bookmaker = 'FanDuel') AS chosen_price
FROM sides WHERE price IS NOT NULL AND local_day = feed_date
GROUP BY feed_date, league, event_pos, side, team_name
"""

BOOKMAKER_MARGINS = f"""
WITH {_CURRENT_MONEYLINE_CTES}
SELECT bookmaker, count(*) AS lines, avg(margin) AS mean_margin, min(margin) AS lowest_margin,
       max(margin) AS highest_margin
FROM (SELECT *, 1 / home_odds + 1 / away_odds - 1 AS margin FROM lines)
WHERE local_day = feed_date AND home_odds > 0 AND away_odds > 0 GROUP BY bookmaker
"""

FIXTURE_ODDS = f"""
WITH games AS (
    SELECT game_id, local_day, home_name, visitor_name FROM ({LISTINGS})
    QUALIFY row_number() OVER (PARTITION BY game_id, local_day ORDER BY {LISTING_ORDER}) = 1
)
SELECT games.*, event_pos IS NOT NULL AS has_event,
       coalesce(home_odds, 0) AS home_ml_odds, coalesce(away_odds, 0) AS visitor_ml_odds
FROM games LEFT JOIN ({MONEYLINE_ODDS})
  ON feed_date = local_day AND home_team = home_name AND away_team = visitor_name
QUALIFY row_number() OVER (PARTITION BY game_id, local_day ORDER BY league, event_pos) = 1
"""

UNMATCHED_ODDS_NAMES = f"""
WITH mentioned AS (
    SELECT feed_date, {sql.normalize_team_name("team")} AS odds_name
    FROM (SELECT feed_date, unnest([home_team, away_team]) AS team
          FROM ({sql.odds_events(sql.usable("odds_feed"))}))
    WHERE team IS NOT NULL
), known AS (
    SELECT DISTINCT unnest([home_name, visitor_name]) AS team FROM ({ALL_ENTRIES})
), unmatched AS (
    SELECT odds_name, count(*) AS mentions,
           min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
    FROM mentioned ANTI JOIN known ON team = odds_name GROUP BY odds_name
)
SELECT *, (SELECT min(team) FROM known WHERE trim(lower(team), ' ') = trim(lower(odds_name), ' '))
          AS suggestion
FROM unmatched
"""

VALIDATE_FEED_FILES = f"""
SELECT feed, fetch_id, CAST(fetched_at AS DATE) AS fetch_day, deliveries,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN records IS NULL THEN 'no_list'
            ELSE 'usable' END AS outcome,
       CAST(len(records) AS INTEGER) AS records
FROM ({ALL_RESPONSES})
"""

RESULT_DELAYS = f"""
WITH results AS (
    SELECT * FROM ({ALL_ENTRIES}) WHERE game_status = 'Finished' AND {sql.IS_LISTING}
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, fetch_id, entry_pos) = 1
), boxes AS (
    SELECT game_id, min(fetched_at) AS box_at FROM ({sql.usable("team_box_feed")})
    WHERE len(records) > 0 GROUP BY game_id
), timed AS (
    SELECT league, if(box_at IS NULL, NULL, greatest(box_at, fetched_at)) AS ready_at,
           epoch(ready_at - CAST(local_day AS TIMESTAMP)) / 3600 AS hour_of_day,
           trunc(epoch(ready_at - start_utc) / 60) / 60 AS hours
    FROM results LEFT JOIN boxes USING (game_id)
)
SELECT league, count(*) AS games, count(*) FILTER (hour_of_day <= 42) AS on_time,
       count(*) FILTER (hour_of_day > 42 AND hour_of_day <= 66) AS second_run,
       count(*) FILTER (hour_of_day > 66) AS too_late, count(*) - count(ready_at) AS without_box,
       avg(hours) AS mean_hours, max(hours) AS most_hours
FROM timed GROUP BY league
"""

_CHANGES = " UNION ALL ".join(f"""
    SELECT game_id, team_code, '{measure}' AS measure, CAST(oldest.{measure} AS DOUBLE) AS first_value,
           CAST(newest.{measure} AS DOUBLE) AS newest_value, newest.fetched_at AS revised_at
    FROM oldest JOIN newest USING (game_id, team_code)
    WHERE oldest.{measure} IS DISTINCT FROM newest.{measure}
    """ for measure in sql.TEAM_MEASURES)
BOX_SCORE_REVISIONS = f"""
WITH versions AS MATERIALIZED (
    SELECT * FROM ({TEAM_BOX_RECORDS})
    JOIN (SELECT DISTINCT fetch_id, fetched_at FROM team_box_feed) USING (fetch_id)
), oldest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (
        PARTITION BY game_id, team_code ORDER BY fetched_at, fetch_id, record_pos) = 1
), newest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (
        PARTITION BY game_id, team_code ORDER BY fetched_at DESC, fetch_id DESC, record_pos) = 1
)
{_CHANGES}
"""
