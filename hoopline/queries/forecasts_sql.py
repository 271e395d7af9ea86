"""DuckDB reference SQL for the model features. Fitted model outputs have no SQL equivalent."""

from hoopline.queries.common_sql import FORM_STATS, MATCHUPS, TODAYS_FIXTURES, each
from hoopline.queries.teams_sql import (
    TEAM_FORM,
    TRAINING_MATCHUPS,
    side_prefixed_columns,
)

_AVERAGES = [
    f"{side}_avg_{stat}" for side in ("home", "visitor") for stat in FORM_STATS
]

FIXTURE_FEATURES = f"""
WITH form AS ({TEAM_FORM})
SELECT game_id, home_code, visitor_code, 2026 AS cal_year, 3 AS cal_month, 31 AS cal_day,
       {side_prefixed_columns([f"avg_{stat}" for stat in FORM_STATS])},
       h.team_code IS NOT NULL AND v.team_code IS NOT NULL AS scorable
FROM ({TODAYS_FIXTURES})
LEFT JOIN form h ON h.team_code = home_code LEFT JOIN form v ON v.team_code = visitor_code
"""

TEAM_CODE_ENCODING = f"""
WITH season AS (SELECT * FROM ({MATCHUPS}) WHERE season = 2025), codes AS (
    SELECT 'home' AS side, home_code AS team_code FROM season
    UNION ALL SELECT 'visitor', visitor_code FROM season
)
SELECT side, team_code, row_number() OVER (PARTITION BY side ORDER BY team_code) - 1 AS code_index,
       row_number() OVER (ORDER BY side, team_code) + 2 AS feature_index, count(*) AS games
FROM codes GROUP BY side, team_code
"""

FEATURE_MATRIX = f"""
WITH slots AS (
    SELECT unnest(names) AS feature_name, generate_subscripts(names, 1) - 1 AS feature_index
    FROM (SELECT ['year', 'month', 'day']
                 || list(side || '_code=' || team_code ORDER BY feature_index)
                 || {_AVERAGES} AS names
          FROM ({TEAM_CODE_ENCODING}))
), cells AS (
    SELECT game_id,
           unnest(['year', 'month', 'day',
                   'home_code=' || home_code, 'visitor_code=' || visitor_code]
                  || {_AVERAGES}) AS feature_name,
           unnest([year(game_date), month(game_date), day(game_date), 1, 1,
                   {each("coalesce({}, 0)", _AVERAGES)}]) AS feature_value
    FROM ({TRAINING_MATCHUPS})
)
SELECT game_id, feature_index, feature_name, feature_value
FROM cells JOIN slots USING (feature_name)
"""
