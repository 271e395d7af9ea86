"""Pieces that the DuckDB statements share.

The statements say what each query returns in the plainest way, with self-joins and whole-table
windows. They share no code with the operators, so that comparing the two means something.
"""

TODAY = "DATE '2026-03-31'"
CURSOR = "(SELECT max(check_date) FROM load_cursors WHERE check_name = 'LastDateCheck')"

SHOOTING = "fgm fga fgp ftm fta ftp tpm tpa tpp".split()
FORM_STATS = "tot_reb fgm fga fgp tpm tpa tpp ftm fta ftp assists".split()
PERCENTAGES = ("fgp", "ftp", "tpp")
LINE_COLUMNS = [
    *"season first_name last_name team_name team_code minutes_played points".split(),
    *SHOOTING,
    *"tot_reb assists steals blocks".split(),
]
LINE_ORDER_DESC = ", ".join(f"{column} DESC" for column in LINE_COLUMNS)


def each(template, names):
    """`template` filled in with each of `names`, as a select list."""
    return ", ".join(template.format(name) for name in names)


def exact(numerator, denominator, places):
    """An integer quotient to `places` decimals, halves away from zero."""
    a = f"CAST({numerator} AS HUGEINT)"
    b = f"nullif(CAST({denominator} AS HUGEINT), 0)"
    units = f"sign({a}) * sign({b}) * ((2 * {10**places} * abs({a}) + abs({b})) // (2 * abs({b})))"
    return f"CAST({units} AS DOUBLE) / {10**places}"


def form_columns(over="", percent=True):
    """The eleven avg_ columns, as aggregates or over the window `over`."""

    def figure(stat):
        if stat not in PERCENTAGES:
            return exact(f"sum({stat}) {over}", f"count({stat}) {over}", 4)
        made = f"sum({stat[:2]}m) {over}"
        attempts = f"sum({stat[:2]}a) {over}"
        return (
            exact(f"100 * {made}", attempts, 2)
            if percent
            else f"{made} / nullif({attempts}, 0)"
        )

    return ", ".join(f"{figure(stat)} AS avg_{stat}" for stat in FORM_STATS)


AVG_PTS = f"{exact('sum(points)', 'count(points)', 4)} AS avg_pts"

MATCHUPS = """
SELECT h.game_id, h.league, h.season, h.game_date,
       h.team_code AS home_code, v.team_code AS visitor_code,
       h.points AS home_points, v.points AS visitor_points,
       CAST(h.points AS BIGINT) + v.points AS total_points,
       h.plusminus AS home_plusminus, v.plusminus AS visitor_plusminus
FROM team_games h JOIN team_games v ON h.game_id = v.game_id AND h.home = 1 AND v.home = 0
WHERE '' NOT IN (h.team_name, v.team_name)
  AND h.game_id IN (SELECT game_id FROM team_games GROUP BY game_id HAVING count(*) = 2)
"""


def is_valid_number(text, decimal=False):
    """Whether a measure's text is a number."""
    fraction = "([.][0-9]+)?" if decimal else ""
    return f"regexp_full_match({text}, '[+-]?[0-9]{{1,9}}{fraction}')"


def is_invalid_number(text, decimal=False):
    return f"coalesce(NOT {is_valid_number(text, decimal)}, false)"


def number(text, decimal=False):
    """A measure's value, null if missing or bad."""
    sql_type = "DOUBLE" if decimal else "INTEGER"
    return f"CASE WHEN {is_valid_number(text, decimal)} THEN TRY_CAST({text} AS {sql_type}) END"


def start(text):
    """A start's clock time."""
    clock = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    valid = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d({clock})?')"
    return f"CASE WHEN {valid} THEN TRY_CAST(left({text}, 19) AS TIMESTAMP) END"


def utc_to_new_york(clock_time):
    return f"timezone('America/New_York', timezone('UTC', {clock_time}))"


def spread(items, name):
    """Select list: each element of a JSON list as `name`, with its position as `<name>_pos`."""
    position = f"CAST(generate_subscripts({items}, 1) - 1 AS INTEGER)"
    return f"unnest({items}) AS {name}, {position} AS {name}_pos"


def responses(feed):
    """Each response of a feed once, with `records`, which is null unless it is usable."""
    path = "$" if feed.endswith("odds_feed") else "$.response"
    return f"""
    SELECT * EXCLUDE (doc),
           CASE WHEN json_type(doc, '{path}') = 'ARRAY' THEN json_extract(doc, '{path}[*]') END
           AS records
    FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc
          FROM (SELECT *, count(*) AS deliveries FROM {feed} GROUP BY ALL))
    """


def usable(feed):
    return f"SELECT * EXCLUDE (body) FROM ({responses(feed)}) WHERE records IS NOT NULL"


def latest_responses(feed):
    """The newest usable response per request."""
    request = "game_id" if "box" in feed else "feed_date, league"
    newest = f"row_number() OVER (PARTITION BY {request} ORDER BY fetched_at DESC, fetch_id DESC)"
    return f"SELECT * FROM ({usable(feed)}) QUALIFY {newest} = 1"


def entries(pages):
    """The entries of schedule pages, with their common fields and the JSON as `entry`."""
    return f"""
    SELECT *, CAST(entry ->> 'id' AS BIGINT) AS game_id,
           entry ->> 'league' AS game_league, CAST(entry ->> 'season' AS INTEGER) AS season,
           entry ->> '$.status.long' AS game_status,
           CAST(start_utc AS DATE) AS game_date, CAST({utc_to_new_york("start_utc")} AS DATE) AS local_day,
           entry ->> '$.teams.home.name' AS home_name, entry ->> '$.teams.home.code' AS home_code,
           entry ->> '$.teams.visitors.name' AS visitor_name,
           entry ->> '$.teams.visitors.code' AS visitor_code,
           {number("(entry ->> '$.scores.home.points')")} AS home_points,
           {number("(entry ->> '$.scores.visitors.points')")} AS visitor_points
    FROM (SELECT *, {start("(entry ->> '$.date.start')")} AS start_utc
          FROM (SELECT * EXCLUDE (records), {spread("records", "entry")} FROM ({pages})))
    """


ALL_ENTRIES = entries(usable("schedule_feed"))
IS_LISTING = "game_id IS NOT NULL AND feed_date IN (local_day, local_day + 1)"
LISTINGS = (
    f"SELECT * FROM ({entries(latest_responses('schedule_feed'))}) WHERE {IS_LISTING}"
)
LISTING_ORDER = "local_day, feed_date, league, entry_pos"

TODAYS_FIXTURES = f"""
SELECT * FROM ({LISTINGS}) WHERE game_status = 'Scheduled' AND local_day = {TODAY}
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY {LISTING_ORDER}) = 1
"""

# Stored column: its text in a box `record`.
TEAM_MEASURES = {
    column: f"(record ->> '$.statistics[0].{field}')"
    for column, field in zip(
        ["plusminus", *SHOOTING, "off_reb", "def_reb", "tot_reb", "assists", "p_fouls"],
        ["plusMinus", *SHOOTING, "offReb", "defReb", "totReb", "assists", "pFouls"],
    )
} | {
    name: f"(record ->> '$.statistics[0].{name}')"
    for name in ("steals", "turnovers", "blocks")
}
PLAYER_FIELDS = ["min", "points", *SHOOTING, "totReb", "assists", "steals", "blocks"]
PLAYER_MEASURES = {
    column: f"(record ->> '{field}')"
    for column, field in zip(LINE_COLUMNS[5:], PLAYER_FIELDS)
}

TEAM_NAMES = (
    "record ->> '$.team.name' AS team_name, record ->> '$.team.code' AS team_code"
)
PLAYER_NAMES = f"""
record ->> '$.player.firstname' AS first_name, record ->> '$.player.lastname' AS last_name,
{TEAM_NAMES}
"""


def cast_measures(measures, missing="NULL"):
    """Select list: each measure as a number, `missing` where it has none."""
    return ", ".join(
        f"coalesce({number(text, name in PERCENTAGES)}, {missing}) AS {name}"
        for name, text in measures.items()
    )


def count_invalid_measures(measures):
    return " + ".join(
        f"CAST({is_invalid_number(text, name in PERCENTAGES)} AS INTEGER)"
        for name, text in measures.items()
    )


def odds_events(answers):
    """The events of odds responses, with the JSON as `event`."""
    day = utc_to_new_york(start("(event ->> 'commence_time')"))
    return f"""
    SELECT *, CAST({day} AS DATE) AS local_day,
           event ->> 'home_team' AS home_team, event ->> 'away_team' AS away_team
    FROM (SELECT * EXCLUDE (records), {spread("records", "event")} FROM ({answers}))
    """


def odds_bookmakers(answers):
    """The bookmakers of every event, with the JSON as `book`."""
    books = spread("json_extract(event, '$.bookmakers[*]')", "book")
    return f"""
    SELECT *, book ->> 'title' AS bookmaker FROM (SELECT *, {books} FROM ({odds_events(answers)}))
    """


def odds_outcomes(answers):
    """Every outcome of every market of every bookmaker."""
    markets = spread("json_extract(book, '$.markets[*]')", "market")
    outcomes = spread("json_extract(market, '$.outcomes[*]')", "outcome")
    return f"""
    SELECT *, outcome ->> 'name' AS outcome_name, {number("(outcome ->> 'price')", True)} AS price
    FROM (SELECT *, {outcomes}
          FROM (SELECT * EXCLUDE (event), {markets} FROM ({odds_bookmakers(answers)})))
    """


def moneyline_ctes(answers):
    """WITH clause ending in `lines`: each event's first bookmaker of a title, with both prices."""
    book_key = "[fetch_id, event_pos, book_pos]"
    return f"""
    books AS (
        SELECT * FROM ({odds_bookmakers(answers)}) WHERE bookmaker IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY fetch_id, event_pos, bookmaker ORDER BY book_pos) = 1
    ), prices AS (
        SELECT {book_key} AS book_key, outcome_name, price
        FROM ({odds_outcomes(answers)}) WHERE market_pos = 0
        QUALIFY row_number() OVER (PARTITION BY book_key, outcome_name ORDER BY outcome_pos) = 1
    ), lines AS (
        SELECT books.*, h.price AS home_odds, a.price AS away_odds FROM books
        LEFT JOIN prices h ON h.book_key = {book_key} AND h.outcome_name = home_team
        LEFT JOIN prices a ON a.book_key = {book_key} AND a.outcome_name = away_team
    )
    """


def normalize_team_name(name):
    return f"CASE {name} WHEN 'Los Angeles Clippers' THEN 'LA Clippers' ELSE {name} END"
