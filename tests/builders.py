"""Builders for small test datasets. All teams, players and prices are fictional."""

import json
from datetime import date, datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from hoopline import schemas
from hoopline.sources import feeds

_FEED_SPECS = [feed.table for feed in (*feeds.FEEDS, feeds.TIPOFF_ODDS)]
SPECS = (*schemas.CORE_TABLES, schemas.MATCHUP_REQUESTS, *_FEED_SPECS)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_fetch_ids = count(1)


def _to_arrow_table(spec, rows):
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in spec.columns.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, spec, rows):
    """Create a DataFrame from `rows` using the schema of the table or feed `spec`."""
    spec = getattr(spec, "table", spec)
    return spark.createDataFrame(_to_arrow_table(spec, rows), spec.ddl)


def write_tables(data_dir, **tables):
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are empty."""
    for spec in SPECS:
        pq.write_table(
            _to_arrow_table(spec, tables.pop(spec.name, [])),
            data_dir / f"{spec.name}.parquet",
        )
    assert not tables
    return str(data_dir)


def index_rows_by_key(rows, *key_columns):
    """Collect a DataFrame into a dict keyed by `key_columns`, asserting that keys are unique."""
    rows = rows.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _default_numeric_values(spec):
    return {
        name: 1
        for name, sql_type in spec.columns.items()
        if sql_type in ("INT", "DOUBLE")
    }


def make_team_row(game_id, team_code, home, game_date=date(2026, 1, 15), **values):
    defaults = {
        "league": "east",
        "season": 2025,
        "team_name": f"Team {team_code}",
        "home": home,
    }
    key = {"game_id": game_id, "team_code": team_code, "game_date": game_date}
    return _default_numeric_values(schemas.TEAM_GAMES) | defaults | key | values


def make_game_rows(
    game_id, game_date, home, visitor, home_points=100, visitor_points=90, **values
):
    """Build the home and visitor team rows for a game."""
    margin = home_points - visitor_points
    shared_values = {"game_date": game_date, **values}
    return [
        make_team_row(
            game_id, home, 1, points=home_points, plusminus=margin, **shared_values
        ),
        make_team_row(
            game_id,
            visitor,
            0,
            points=visitor_points,
            plusminus=-margin,
            **shared_values,
        ),
    ]


def line(player_id, game_id, team_code="AAA", **values):
    names = {
        "first_name": "Ava",
        "last_name": f"No{player_id}",
        "team_name": f"Team {team_code}",
    }
    key = {
        "player_id": player_id,
        "game_id": game_id,
        "season": 2025,
        "team_code": team_code,
    }
    return _default_numeric_values(schemas.PLAYER_GAMES) | names | key | values


def prediction(game_id, home, visitor, points=(100, 90), odds=(0, 0), **values):
    margin = points[0] - points[1]
    numeric_values = (*points, sum(points), margin, -margin, *odds)
    row = (game_id, date(2026, 1, 15), home, visitor, *numeric_values)
    return dict(zip(schemas.PREDICTIONS.columns, row)) | values


def cursor(check_date):
    return {"check_name": "LastDateCheck", "check_date": check_date}


def response(body, fetched_at=datetime(2026, 3, 1), http_status=200, **request):
    """Build a feed row with a unique fetch id, JSON-encoding `body` unless it is a str or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    response_fields = {
        "fetched_at": fetched_at,
        "http_status": http_status,
        "body": body_text,
    }
    return {"fetch_id": next(_fetch_ids), **request, **response_fields}


def team(code):
    return {"id": sum(map(ord, code or "")), "name": f"Team {code}", "code": code}


def entry(game_id, start, status="Finished", home="AAA", points=(100, 90), periods=4):
    scores = [{"points": total, "linescore": ["20"] * periods} for total in points]
    return {
        "id": game_id,
        "league": "east",
        "season": 2025,
        "date": {"start": start},
        "status": {"long": status},
        "teams": {"home": team(home), "visitors": team("BBB")},
        "scores": dict(zip(("home", "visitors"), scores)),
    }


def page(feed_date, entries, league="east", **response_fields):
    return response(
        {"response": entries}, feed_date=feed_date, league=league, **response_fields
    )


def team_record(code, **statistics):
    return {"team": team(code), "statistics": [{"fgm": 40, "fga": "80", **statistics}]}


def player_record(player_id, code="AAA", lastname="Stone", **measures):
    player = {"id": player_id, "firstname": "Ava", "lastname": lastname}
    return {"player": player, "team": team(code), "min": "34", "points": 10, **measures}


def box(game_id, records, **response_fields):
    """Build a row for the team or player box score feed."""
    return response(
        {"response": records}, game_id=game_id, season=2025, **response_fields
    )


def event(start, home, away, **prices):
    """Build an odds event. Each keyword argument maps a bookmaker to its (home, away) prices."""

    def make_market(price_pair):
        return {
            "outcomes": [
                {"name": name, "price": p} for name, p in zip((home, away), price_pair)
            ]
        }

    bookmakers = [
        {"title": title, "markets": [make_market(price_pair)]}
        for title, price_pair in prices.items()
    ]
    return {
        "commence_time": start,
        "home_team": home,
        "away_team": away,
        "bookmakers": bookmakers,
    }


def make_odds_response(feed_date, events, league="east", **response_fields):
    return response(events, feed_date=feed_date, league=league, **response_fields)
