"""DuckDB SQL equivalents of the team queries."""

from hoopline.queries.common_sql import (
    AVG_PTS,
    FORM_STATS,
    MATCHUPS,
    SHOOTING,
    TODAYS_FIXTURES,
    each,
    exact,
    form_columns,
)

_RECENCY_RANK = (
    "row_number() OVER (PARTITION BY team_code ORDER BY game_date DESC, game_id DESC)"
)
_BOX_SCORE_COLUMNS = [*SHOOTING, "tot_reb", "assists", "steals", "turnovers", "blocks"]
_AVERAGES = [f"avg_{stat}" for stat in FORM_STATS]


def last_five_games(table="team_games"):
    return f"SELECT *, {_RECENCY_RANK} AS game_rank FROM {table} QUALIFY game_rank <= 5"


def _rolling_stats(window_frame):
    return f"""
    SELECT *, {_RECENCY_RANK} AS game_rank, CAST(count(*) OVER span AS INTEGER) AS span_games,
           {form_columns("OVER span", percent=False)}
    FROM team_games
    WINDOW span AS (PARTITION BY team_code ORDER BY game_date, game_id ROWS BETWEEN {window_frame})
    """


def side_prefixed_columns(columns):
    """Build a SELECT list of `columns` from aliases h and v, prefixed with home_ and visitor_."""
    return (
        f"{each('h.{0} AS home_{0}', columns)}, {each('v.{0} AS visitor_{0}', columns)}"
    )


_MATCHUP_SIDES_JOIN = f"""
({MATCHUPS}) m
JOIN rolled h ON h.game_id = m.game_id AND h.home = 1
JOIN rolled v ON v.game_id = m.game_id AND v.home = 0
"""

TEAM_FORM = f"SELECT team_code, {AVG_PTS}, {form_columns()} FROM ({last_five_games()}) GROUP BY team_code"

TEAM_ROLLING_STATS = f"""
SELECT team_code, game_id, game_date, game_rank, span_games, {each("{}", _AVERAGES)}
FROM ({_rolling_stats("4 PRECEDING AND CURRENT ROW")})
"""

TRAINING_MATCHUPS = f"""
WITH rolled AS ({_rolling_stats("4 PRECEDING AND CURRENT ROW")})
SELECT m.* EXCLUDE (league, season), {side_prefixed_columns(_BOX_SCORE_COLUMNS)}, {side_prefixed_columns(_AVERAGES)}
FROM {_MATCHUP_SIDES_JOIN} WHERE m.season = 2025
"""

LATEST_MATCHUPS = f"""
SELECT * FROM ({TRAINING_MATCHUPS}) ORDER BY game_date DESC, game_id DESC LIMIT 1000
"""

PREGAME_MATCHUPS = f"""
WITH rolled AS ({_rolling_stats("5 PRECEDING AND 1 PRECEDING")})
SELECT m.* EXCLUDE (league, season), m.league, m.season,
       h.span_games AS home_prior_games, v.span_games AS visitor_prior_games,
       {side_prefixed_columns(_AVERAGES)}
FROM {_MATCHUP_SIDES_JOIN}
"""

FORM_AS_OF_REQUEST = f"""
WITH sides AS (
    SELECT request_id, 'home' AS side, home_code AS team_code, match_date FROM matchup_requests
    UNION ALL
    SELECT request_id, 'visitor', visitor_code, match_date FROM matchup_requests
), earlier AS (
    SELECT s.*, t.* EXCLUDE (team_code)
    FROM sides s LEFT JOIN team_games t ON t.team_code = s.team_code AND game_date < match_date
    QUALIFY row_number() OVER (
        PARTITION BY request_id, side ORDER BY game_date DESC, game_id DESC) <= 5
)
SELECT request_id, side, team_code, match_date, CAST(count(game_id) AS INTEGER) AS games,
       max(game_date) AS last_game_date, {AVG_PTS}, {form_columns()}
FROM earlier GROUP BY request_id, side, team_code, match_date
"""

OPPONENT_ALLOWED = f"""
WITH conceded AS (
    SELECT own.team_code, m.game_date, other.* EXCLUDE (team_code, game_date)
    FROM ({MATCHUPS}) m
    JOIN team_games own ON own.game_id = m.game_id
    JOIN team_games other ON other.game_id = m.game_id AND other.home <> own.home
)
SELECT team_code, CAST(count(*) AS INTEGER) AS games,
       {exact("sum(points)", "count(*)", 4)} AS allowed_pts,
       {exact("sum(tot_reb)", "count(*)", 4)} AS allowed_tot_reb,
       {exact("sum(assists)", "count(*)", 4)} AS allowed_assists,
       {exact("sum(tpm)", "count(*)", 4)} AS allowed_tpm,
       {exact("100 * sum(fgm)", "sum(fga)", 2)} AS allowed_fgp,
       {exact("100 * sum(tpm)", "sum(tpa)", 2)} AS allowed_tpp
FROM ({last_five_games("conceded")}) GROUP BY team_code
"""

AUDIT_TEAM_GAMES = """
WITH checked AS (
    SELECT *, count(*) OVER game = 2 AND sum(home) OVER game = 1 AS paired,
           sum(points) OVER game - points AS other_points,
           fga = 0 AND fta = 0 AND tot_reb = 0 AS blank
    FROM team_games WINDOW game AS (PARTITION BY game_id)
), faults AS (
    SELECT game_id, 'sides' AS fault FROM checked WHERE NOT paired
    UNION ALL SELECT game_id, 'blank_name' FROM checked WHERE team_name = ''
    UNION ALL SELECT game_id, 'no_statistics' FROM checked WHERE blank
    UNION ALL SELECT game_id, 'points_vs_shots' FROM checked
        WHERE NOT blank AND points <> 2 * CAST(fgm AS BIGINT) + tpm + ftm
    UNION ALL SELECT game_id, 'quarters' FROM checked
        WHERE CAST(q1score AS BIGINT) + q2score + q3score + q4score > points
    UNION ALL SELECT game_id, 'margin' FROM checked
        WHERE paired AND plusminus <> points - other_points
)
SELECT game_id, fault, count(*) AS rows_affected FROM faults GROUP BY ALL
"""

HEAD_TO_HEAD = f"""
WITH meetings AS (
    SELECT f.game_id, f.home_code, f.visitor_code, m.game_date, total_points,
           if(m.home_code = f.home_code, 1, -1) * (CAST(m.home_points AS BIGINT) - m.visitor_points)
           AS margin
    FROM ({TODAYS_FIXTURES}) f LEFT JOIN ({MATCHUPS}) m
      ON (m.home_code = f.home_code AND m.visitor_code = f.visitor_code)
      OR (m.home_code = f.visitor_code AND m.visitor_code = f.home_code)
    QUALIFY row_number() OVER (
        PARTITION BY f.game_id ORDER BY m.game_date DESC, m.game_id DESC) <= 5
)
SELECT game_id, home_code, visitor_code, max(game_date) AS last_meeting, count(margin) AS meetings,
       count(*) FILTER (margin > 0) AS home_wins, count(*) FILTER (margin < 0) AS visitor_wins,
       {exact("sum(margin)", "count(margin)", 2)} AS avg_home_margin,
       {exact("sum(total_points)", "count(margin)", 2)} AS avg_total_points
FROM meetings GROUP BY game_id, home_code, visitor_code
"""
