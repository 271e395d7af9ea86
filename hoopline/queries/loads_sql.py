"""DuckDB SQL for the expected output of the batch write jobs."""

from hoopline.queries import common_sql as sql
from hoopline.queries import grades_sql, players_sql, teams_sql
from hoopline.queries.common_sql import CURSOR, LISTING_ORDER, LISTINGS, TODAY

_TEAM_MEASURES = {
    "points": "(scores ->> 'points')",
    **{f"q{i + 1}score": f"(scores ->> '$.linescore[{i}]')" for i in range(4)},
    **sql.TEAM_MEASURES,
}
_TEAM_COLUMNS = [
    "game_id",
    "league",
    "season",
    "game_date",
    "team_name",
    "team_code",
    "home",
]


def validated_team_records(games_with_boxes):
    """Build SQL that explodes each game's box score records and sets `reason` on invalid rows."""
    return f"""
    SELECT *, CASE WHEN game_league IS NULL OR season IS NULL OR team_name IS NULL
                     OR team_code IS NULL OR (record ->> '$.statistics[0]') IS NULL
                   THEN 'missing_field'
                   WHEN coalesce(json_array_length(scores, '$.linescore'), 0) < 4
                   THEN 'short_linescore'
                   WHEN {sql.count_invalid_measures(_TEAM_MEASURES)} > 0 THEN 'bad_number' END AS reason
    FROM (SELECT *, {sql.TEAM_NAMES},
                 if((record ->> '$.team.id') = (entry ->> '$.teams.home.id'), 1, 0) AS home,
                 json_extract(entry, if(home = 1, '$.scores.home', '$.scores.visitors')) AS scores
          FROM (SELECT * EXCLUDE (records), {sql.spread("records", "record")}
                FROM ({games_with_boxes})))
    """


def team_rows(games_with_boxes, order_by=LISTING_ORDER, extra_columns=""):
    """Build SQL for the first valid record per game and team code, in the team_games schema."""
    return f"""
    SELECT game_id, game_league AS league, season, game_date, team_name, team_code, home,
           {sql.cast_measures(_TEAM_MEASURES, missing=0)}, 0 AS player_imported{extra_columns}
    FROM (SELECT * FROM ({validated_team_records(games_with_boxes)}) WHERE reason IS NULL
          QUALIFY row_number() OVER (
              PARTITION BY game_id, team_code ORDER BY {order_by}, record_pos) = 1)
    """


def new_team_rows(query):
    return f"SELECT * FROM ({query}) ANTI JOIN team_games USING (game_id, team_code)"


def _finished_games_with_boxes(date_filter):
    return f"""
    SELECT games.*, boxes.records
    FROM ({LISTINGS}) games LEFT JOIN ({sql.latest_responses("team_box_feed")}) boxes USING (game_id)
    WHERE game_status = 'Finished' AND {date_filter}
    """


_DUE_GAMES = _finished_games_with_boxes(
    f"local_day >= {CURSOR} AND local_day < {TODAY}"
)

INGEST_GAMES = new_team_rows(team_rows(_DUE_GAMES))

BACKFILL_LATE_GAMES = new_team_rows(
    team_rows(_finished_games_with_boxes(f"local_day < {CURSOR}"))
)

TEAM_ROW_REJECTS = f"""
SELECT game_id, record_pos, reason, team_code FROM ({validated_team_records(_DUE_GAMES)}) WHERE reason IS NOT NULL
UNION SELECT game_id, -1, 'no_box', NULL FROM ({_DUE_GAMES}) WHERE coalesce(len(records), 0) = 0
"""

_DIFFERENCES = sql.each(
    "if(fresh.{0} <> kept.{0}, '{0}', NULL)", [*_TEAM_COLUMNS, *_TEAM_MEASURES]
)
MERGE_GAME_CORRECTIONS = f"""
SELECT fresh.* REPLACE (if(kept.game_id IS NULL, 0, kept.player_imported) AS player_imported),
       if(kept.game_id IS NULL, 'insert', 'update') AS change_kind,
       concat_ws(',', {_DIFFERENCES}) AS changed_columns
FROM ({team_rows(_finished_games_with_boxes(f"local_day < {TODAY}"))}) fresh
LEFT JOIN team_games kept ON kept.game_id = fresh.game_id AND kept.team_code = fresh.team_code
WHERE change_kind = 'insert' OR changed_columns <> ''
"""

_ORDER_BY_LATEST_FETCH = "ORDER BY fetched_at DESC, fetch_id DESC"
_REPLAYED_GAMES = f"""
WITH runs AS (
    SELECT stored_on, stored_on + INTERVAL 18 HOUR AS started,
           greatest(first_day, stored_on - 2) AS from_day
    FROM (SELECT first_day,
                 CAST(unnest(range(first_day, {TODAY}, INTERVAL 1 DAY)) AS DATE) + 1 AS stored_on
          FROM (SELECT {CURSOR} AS first_day))
), pages AS (
    SELECT * FROM runs JOIN ({sql.usable("schedule_feed")})
      ON fetched_at <= started AND feed_date BETWEEN from_day AND stored_on
    QUALIFY row_number() OVER (PARTITION BY stored_on, feed_date, league {_ORDER_BY_LATEST_FETCH}) = 1
), boxes AS (
    SELECT * FROM runs JOIN ({sql.usable("team_box_feed")}) ON fetched_at <= started
    QUALIFY row_number() OVER (PARTITION BY stored_on, game_id {_ORDER_BY_LATEST_FETCH}) = 1
)
SELECT games.*, boxes.records
FROM ({sql.entries("SELECT * FROM pages")}) games JOIN boxes USING (stored_on, game_id)
WHERE game_status = 'Finished' AND {sql.IS_LISTING}
  AND local_day >= games.from_day AND local_day < stored_on
"""
REPLAY_GAME_LOADS = f"""
SELECT game_id, team_code, stored_on, game_date, home, points, plusminus, tot_reb, assists
FROM ({new_team_rows(team_rows(_REPLAYED_GAMES, f"stored_on, {LISTING_ORDER}", ", stored_on"))})
"""

TEAM_FORM_AFTER_INGEST = f"""
WITH added AS ({INGEST_GAMES}), enlarged AS (SELECT * FROM team_games UNION ALL SELECT * FROM added)
SELECT team_code,
       (SELECT count(*) FROM added WHERE added.team_code = recent.team_code) AS new_games,
       max(game_date) AS last_game_date, {sql.AVG_PTS}, {sql.form_columns()}
FROM ({teams_sql.last_five_games("enlarged")}) recent GROUP BY team_code
"""

PENDING_GAMES = f"""
WITH pending AS (
    SELECT game_id, season, min(game_date) AS game_date, count(*) AS pending_rows
    FROM team_games WHERE player_imported = 0 GROUP BY game_id, season
)
SELECT pending.*,
       (SELECT count(*) FROM player_games line WHERE line.game_id = pending.game_id)
       AS stored_lines,
       CASE WHEN len(records) > 0 THEN 'ready'
            WHEN len(records) = 0 THEN 'empty'
            WHEN game_id IN (SELECT game_id FROM player_box_feed) THEN 'failed'
            ELSE 'absent' END AS box_state
FROM pending LEFT JOIN ({sql.latest_responses("player_box_feed")}) USING (game_id)
"""

_INVALID_FIELD_CASES = " ".join(
    f"WHEN {sql.is_invalid_number(expr, field in sql.PERCENTAGES)} THEN '{field}'"
    for field, expr in zip(sql.PLAYER_FIELDS, sql.PLAYER_MEASURES.values())
)


def validated_player_records(boxes_query):
    """Build SQL that explodes player box scores, with the first invalid field as `field_name`."""
    return f"""
    SELECT *, coalesce(CAST(record ->> '$.player.id' AS BIGINT), 0) AS player_id,
           {sql.PLAYER_NAMES},
           CASE WHEN first_name IS NULL THEN 'firstname' WHEN last_name IS NULL THEN 'lastname'
                WHEN team_name IS NULL THEN 'team.name' WHEN team_code IS NULL THEN 'team.code'
                {_INVALID_FIELD_CASES} END AS field_name
    FROM (SELECT * EXCLUDE (records), {sql.spread("records", "record")} FROM ({boxes_query}))
    """


def new_player_lines(boxes_query):
    """Build SQL for the earliest valid record per player and game not yet in player_games."""
    return f"""
    WITH sound AS MATERIALIZED (
        SELECT * FROM ({validated_player_records(boxes_query)}) WHERE field_name IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY player_id, game_id ORDER BY fetched_at, fetch_id, record_pos) = 1
    )
    SELECT player_id, game_id, season, first_name, last_name, team_name, team_code,
           {sql.cast_measures(sql.PLAYER_MEASURES, missing=0)}
    FROM sound ANTI JOIN player_games USING (player_id, game_id)
    """


def pending_boxes(team_table="team_games"):
    """Build SQL for each pending game's latest player box score, using the game's season."""
    return f"""
    SELECT game_id, fetch_id, fetched_at, records, min(games.season) AS season
    FROM ({sql.latest_responses("player_box_feed")}) JOIN {team_table} games USING (game_id)
    WHERE player_imported = 0 GROUP BY game_id, fetch_id, fetched_at, records
    """


INGEST_PLAYERS = new_player_lines(pending_boxes())


def _request_log(feed, requests, join_keys, request_key_expr, rows_added_expr):
    return f"""
    SELECT '{feed}' AS feed, {request_key_expr} AS request_key,
           CASE WHEN len(records) > 0 THEN 'ready' WHEN len(records) = 0 THEN 'empty'
                WHEN answered THEN 'failed' ELSE 'absent' END AS outcome,
           fetch_id, CAST(len(records) AS INTEGER) AS records, {rows_added_expr} AS rows_added
    FROM (SELECT DISTINCT {join_keys} FROM {requests}) due
    LEFT JOIN (SELECT DISTINCT {join_keys}, true AS answered FROM {feed}) USING ({join_keys})
    LEFT JOIN ({sql.latest_responses(feed)}) USING ({join_keys})
    """


def _box_request_log(feed, requests, inserted_table):
    rows_added_expr = f"(SELECT count(*) FROM {inserted_table} WHERE {inserted_table}.game_id = due.game_id)"
    return _request_log(
        feed, requests, "game_id", "CAST(game_id AS VARCHAR)", rows_added_expr
    )


INGEST_DUE_REQUESTS = f"""
WITH new_rows AS MATERIALIZED ({INGEST_GAMES}),
enlarged AS (SELECT * FROM team_games UNION ALL SELECT * FROM new_rows),
new_lines AS MATERIALIZED ({new_player_lines(pending_boxes("enlarged"))}),
due_pages AS (
    SELECT league,
           CAST(unnest(generate_series(first_day, {TODAY}, INTERVAL 1 DAY)) AS DATE) AS feed_date
    FROM (SELECT DISTINCT league, {CURSOR} AS first_day FROM schedule_feed)
    WHERE first_day < {TODAY}
)
{_request_log("schedule_feed", "due_pages", "feed_date, league", "feed_date || '/' || league", 0)}
UNION ALL {_box_request_log("team_box_feed", f"({_DUE_GAMES})", "new_rows")}
UNION ALL {_box_request_log("player_box_feed", "enlarged WHERE player_imported = 0", "new_lines")}
"""

PLAYER_ROW_REJECTS = f"""
SELECT game_id, record_pos, player_id,
       if(list_contains({sql.PLAYER_FIELDS}, field_name), 'bad_number', 'missing_field') AS reason,
       field_name,
       if(reason = 'bad_number', json_extract_string(record, field_name), NULL) AS raw_value
FROM ({validated_player_records(pending_boxes())}) WHERE field_name IS NOT NULL
"""

DEDUPE_PLAYER_GAMES = f"""
SELECT * FROM ({players_sql.DEDUPLICATED_LINES})
JOIN (SELECT player_id, game_id, count(*) AS copies, count(DISTINCT player_games) AS versions
      FROM player_games GROUP BY player_id, game_id) USING (player_id, game_id)
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{report_name}' AS report, count(*) AS row_count, count(DISTINCT {key_column}) AS key_count,
           CAST(coalesce(sum({control_column}), 0) AS DOUBLE) AS control_total
    FROM ({query})
    """
    for report_name, query, key_column, control_column in [
        ("team_form", teams_sql.TEAM_FORM, "team_code", "avg_pts"),
        ("training_matchups", teams_sql.TRAINING_MATCHUPS, "game_id", "total_points"),
        ("player_game_log", players_sql.PLAYER_GAME_LOG, "game_id", "pra"),
        ("player_trends", players_sql.PLAYER_TRENDS, "player_id", "avg_pra_long"),
        (
            "prediction_validation",
            grades_sql.PREDICTION_VALIDATION,
            "game_id",
            "actual_total_points",
        ),
        ("model_scorecard", grades_sql.MODEL_SCORECARD, "metric", "metric_value"),
    ]
)


def _report_days(report_name, query, date_column):
    """Build SQL that flags the report dates whose rows change after the loads.

    Inside `after`, CTEs shadow team_games and player_games with their post-load state.
    """
    return f"""
    FROM (
        WITH before AS MATERIALIZED ({query}), after AS MATERIALIZED (
            WITH team_games AS (FROM all_rows), player_games AS (FROM all_lines) FROM ({query})
        ), differing AS (
            (FROM after EXCEPT ALL FROM before) UNION ALL (FROM before EXCEPT ALL FROM after)
        )
        SELECT '{report_name}' AS report, {date_column} AS day, count(*) AS row_count,
               {date_column} IN (SELECT {date_column} FROM differing) AS rewritten
        FROM after GROUP BY {date_column}
    )
    """


_POST_LOAD_CTES = f"""
WITH all_rows AS MATERIALIZED (FROM team_games UNION ALL {INGEST_GAMES}),
all_lines AS MATERIALIZED (
    FROM player_games UNION ALL FROM ({new_player_lines(pending_boxes("all_rows"))})
)"""

REPORT_DAYS_REWRITTEN = f"""
{_POST_LOAD_CTES}
{_report_days("training_matchups", teams_sql.TRAINING_MATCHUPS, "game_date")}
UNION ALL {_report_days("player_game_log", players_sql.PLAYER_GAME_LOG, "game_date")}
UNION ALL {_report_days("prediction_validation", grades_sql.PREDICTION_VALIDATION, "pred_date")}
"""

RECAPS_AFTER_INGEST = f"""
{_POST_LOAD_CTES}
FROM (
    WITH team_games AS (FROM all_rows), player_games AS (FROM all_lines)
    FROM ({players_sql.GAME_RECAPS})
)
"""
