"""DuckDB SQL for the player queries."""

from hoopline.queries.common_sql import (
    LINE_ORDER_DESC,
    MATCHUPS,
    TODAYS_FIXTURES,
    each,
    exact,
)

STATS = {
    "pts": "points",
    "tpm": "tpm",
    "reb": "tot_reb",
    "ast": "assists",
    "pra": "CAST(points AS BIGINT) + tot_reb + assists",
    "pr": "CAST(points AS BIGINT) + tot_reb",
    "pa": "CAST(points AS BIGINT) + assists",
    "ra": "CAST(tot_reb AS BIGINT) + assists",
    "minutes": "minutes_played",
}

DEDUPLICATED_LINES = f"""
SELECT * FROM player_games
QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY {LINE_ORDER_DESC}) = 1
"""


def _mean_sql(stat, clause=""):
    return exact(f"sum({STATS[stat]}) {clause}", f"count(*) {clause}", 2)


def last_ten_lines(source):
    """Build SQL for each player's ten latest stat lines, ranked as `n`.

    Only games from the season's last three months are included.
    """
    return f"""
    SELECT *, row_number() OVER (
        PARTITION BY player_id ORDER BY game_date DESC, game_id DESC, {LINE_ORDER_DESC}) AS n
    FROM {source}
    JOIN (SELECT game_id, game_date FROM ({MATCHUPS}) WHERE season = 2025) USING (game_id)
    WHERE game_date > DATE '2025-12-31' QUALIFY n <= 10
    """


def trend_columns(stat, include_change):
    """Build a select list of a stat's short and long averages over `last_ten_lines`.

    If `include_change` is set, also select their difference.
    """
    short_avg = _mean_sql(stat, "FILTER (n <= 3)")
    long_avg = _mean_sql(stat)
    change_column = (
        f", round({short_avg} - {long_avg}, 2) AS {stat}_change"
        if include_change
        else ""
    )
    return (
        f"{short_avg} AS avg_{stat}_short, {long_avg} AS avg_{stat}_long{change_column}"
    )


PLAYER_GAME_LOG = f"""
WITH teams AS (SELECT game_id, game_date, team_code AS opp_team FROM team_games)
SELECT game_id, game_date, team_code, opp_team, first_name, last_name, minutes_played, points,
       tpm, tpp, fgm, fgp, ftm, ftp, tot_reb, assists, steals, blocks,
       {", ".join(f"{STATS[name]} AS {name}" for name in ("pra", "pa", "pr", "ra"))}
FROM player_games JOIN teams USING (game_id) WHERE team_code <> opp_team ORDER BY game_id DESC
"""

_NAME_COLUMNS = ["team_name", "team_code", "first_name", "last_name"]
PLAYER_TRENDS = f"""
SELECT player_id, {each("arg_min({0}, n) AS {0}", _NAME_COLUMNS)},
       {", ".join(trend_columns(stat, i < 4) for i, stat in enumerate(STATS))}
FROM ({last_ten_lines("player_games")}) GROUP BY player_id
"""

_HISTORY_MEANS = ", ".join(
    f"{_mean_sql(stat, f'OVER {window}_span')} AS avg_{stat}_{window}"
    for stat in ("pts", "reb", "ast", "minutes")
    for window in ("short", "long")
)
PLAYER_TREND_HISTORY = f"""
SELECT player_id, game_id, game_date, points, tot_reb, assists, minutes_played,
       row_number() OVER career - 1 AS prior_games, {_HISTORY_MEANS}
FROM ({DEDUPLICATED_LINES}) JOIN ({MATCHUPS}) USING (game_id)
WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id),
       short_span AS (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       long_span AS (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
"""

PLAYER_DIRECTORY = f"""
WITH dated AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_id ORDER BY game_date DESC NULLS LAST, game_id DESC, {LINE_ORDER_DESC}) AS n
    FROM player_games
    LEFT JOIN (SELECT game_id, min(game_date) AS game_date FROM team_games GROUP BY 1)
    USING (game_id)
)
SELECT player_id, {each("arg_min({0}, n) AS {0}", ["first_name", "last_name", *_NAME_COLUMNS[:2]])},
       count(DISTINCT game_id) AS games, count(DISTINCT team_code) AS teams,
       min(game_date) AS first_game_date, max(game_date) AS last_game_date
FROM dated GROUP BY player_id
"""

PLAYER_VS_OPPONENT = f"""
WITH used AS (
    SELECT *, CASE team_code WHEN home_code THEN visitor_code ELSE home_code END AS opp_team
    FROM ({DEDUPLICATED_LINES}) JOIN ({MATCHUPS}) USING (game_id)
    WHERE team_code = home_code OR team_code = visitor_code
), overall AS (
    SELECT player_id, {_mean_sql("pra")} AS avg_pra_overall FROM used GROUP BY player_id
)
SELECT player_id, opp_team, count(*) AS games, max(game_date) AS last_game_date,
       {", ".join(f"{_mean_sql(stat)} AS avg_{stat}" for stat in ("pts", "reb", "ast", "tpm", "pra"))},
       avg_pra_overall
FROM used JOIN overall USING (player_id) GROUP BY player_id, opp_team, avg_pra_overall
"""

TREND_LEADERS = f"""
WITH fixtures AS ({TODAYS_FIXTURES}), sides AS (
    SELECT game_id, 'home' AS side, home_code AS team_code, home_name AS team_name FROM fixtures
    UNION ALL SELECT game_id, 'visitor', visitor_code, visitor_name FROM fixtures
)
SELECT game_id, side,
       CAST(row_number() OVER (PARTITION BY game_id, side ORDER BY pts_change DESC, player_id)
            AS INTEGER) AS trend_rank,
       team_code, player_id, first_name, last_name, avg_pts_short, avg_pts_long, pts_change
FROM sides JOIN ({PLAYER_TRENDS}) USING (team_code, team_name) QUALIFY trend_rank <= 3
"""

_TOTAL_COLUMNS = ["points", "tot_reb", "assists"]
RECONCILE_PLAYER_TOTALS = f"""
WITH lines AS (
    SELECT game_id, team_code, count(*) AS n, count(DISTINCT player_id) AS people,
           {each("CAST(sum({0}) AS BIGINT) AS player_{0}", _TOTAL_COLUMNS)}
    FROM player_games GROUP BY game_id, team_code
)
SELECT game_id, team_code, {each("{0} AS team_{0}", _TOTAL_COLUMNS)},
       coalesce(n, 0) AS line_count, coalesce(people, 0) AS players, {each("player_{}", _TOTAL_COLUMNS)},
       CASE WHEN home IS NULL THEN 'no_team_row'
            WHEN player_imported = 0 THEN 'pending'
            WHEN n IS NULL THEN 'no_lines'
            WHEN n > people THEN 'repeated_lines'
            WHEN [{each("{}", _TOTAL_COLUMNS)}] <> [{each("player_{}", _TOTAL_COLUMNS)}] THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM team_games FULL JOIN lines USING (game_id, team_code)
"""

GAME_RECAPS = f"""
WITH scorers AS (
    SELECT game_id, team_code, first_name || ' ' || last_name AS name, points FROM player_games
    QUALIFY row_number() OVER (
        PARTITION BY game_id, team_code ORDER BY points DESC, player_id, last_name, first_name) = 1
)
SELECT g.game_id, game_date, home_code, visitor_code, home_points, visitor_points,
       h.name AS home_top_scorer, h.points AS home_top_points,
       v.name AS visitor_top_scorer, v.points AS visitor_top_points
FROM ({MATCHUPS}) g
LEFT JOIN scorers h ON h.game_id = g.game_id AND h.team_code = home_code
LEFT JOIN scorers v ON v.game_id = g.game_id AND v.team_code = visitor_code
"""
