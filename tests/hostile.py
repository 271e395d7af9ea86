"""Generate small random tables with data as dirty as the schemas allow.

All data is synthetic, including the deliberately malformed JSON. Ids, names and dates have low
cardinality to produce key collisions, date ties and conflicting record versions.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from hoopline import schemas
from hoopline.sources.feeds import PLAYER_MEASURES, TEAM_MEASURES
from tests import builders

TEAM_CODES = [
    "AAA",
    "aaa",
    "AAA ",
    "BBB",
    "CCC",
    "GST",
    "GST",
    "TIE",
    "",
    "Ünï",
    "～",
    "\U0001f3c0",
]
NAMES = ["Élans", "élans ", "Élans", 'O\'Hare "B" \\', "LA Clippers", "Newts", " ", ""]
COMMON_NAMES = ["LA Clippers", "Newts"]
ODDS_NAMES = [
    "Élans",
    "ÉLANS",
    "Los Angeles Clippers",
    "LA Clippers",
    "Newts",
    " newts",
    "",
    "X",
]
BOOKMAKERS = ["FanDuel", "FanDuel", "fanduel", "Bét"]
LEAGUES = ["east", "East", "ALL"]
STATUSES = ["Finished"] * 6 + ["Scheduled"] * 5 + ["finished", "In Play"]
BAD_NUMBERS = [
    "",
    "--",
    "34:12",
    "47.1%",
    "OFF",
    " 7",
    "7\n",
    "1e3",
    "5.",
    1234567890,
    True,
    2.5,
]
FEED_DAYS = [date(2026, 3, day) for day in (1, 2, 3, 4, 5, 8, 9, 30, 31, 31)] + [
    date(2026, 4, 1)
]
GAME_DAYS = [date(2025, 3, 1), date(2025, 12, 31), date(2026, 1, 1), date(2026, 2, 9)]
GAME_DAYS += FEED_DAYS[:3]
TIME_SUFFIXES = [
    *(
        "",
        "T00:00:00Z",
        "T03:59:59.999Z",
        "T04:00:00Z",
        "T04:30:00-05:00",
        "T05:00:00+09:00",
    ),
    *(
        "T07:00:00",
        "T19:30:00.000Z",
        "T20:00:00Z",
        "T23:00:00.123456789Z",
        "T23:59:59Z",
    ),
]
BAD_START_TIMES = [
    "TBD",
    "2026-02-30",
    "2026-03-04T24:00:00Z",
    "2026-03-04 20:00:00",
    "2026-3-4",
]
FIRST_GAME_ID = 5_000_000_000


def make_consistent_game():
    """Build a matching prediction, schedule entry and odds history, which is rare in random data."""
    day = date(2026, 3, 12)
    start_time = "2026-03-12T23:00:00Z"

    def make_odds_snapshot(hour, home_price):
        events = [
            builders.event(start_time, "Team AAA", "Team BBB", FanDuel=(home_price, 3))
        ]
        return builders.make_odds_response(
            day, events, fetched_at=datetime.combine(day, time(hour))
        )

    odds_responses = [
        make_odds_snapshot(9, 1.5),
        make_odds_snapshot(21, 1.25),
        make_odds_snapshot(22, "OFF"),
        make_odds_snapshot(23, 1.1),
    ]
    schedule_response = builders.page(day, [builders.entry(1, start_time, "Scheduled")])
    return {
        "predictions": [
            builders.prediction(1, "AAA", "BBB", odds=(1.5, 3), pred_date=day)
        ],
        "schedule_feed": [schedule_response | {"fetch_id": -1}],
        "odds_feed": [
            row | {"fetch_id": -i} for i, row in enumerate(odds_responses, 1)
        ],
    }


class AdversarialDataGenerator:
    """Generate dirty test data. `tables()` is deterministic for a given seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self):
        tables = self.random_tables()
        for name, rows in make_consistent_game().items():
            tables[name] += rows
        return tables | {"tipoff_odds_feed": tables["odds_feed"]}

    def random_tables(self):
        return {
            "team_games": [
                row for i in range(90) for row in self.team_rows(FIRST_GAME_ID + i)
            ],
            "player_games": self.with_copies([self.line() for _ in range(900)]),
            "predictions": [self.prediction(FIRST_GAME_ID + i) for i in range(5, 100)],
            "load_cursors": [
                builders.cursor(date(2026, 3, 3)),
                builders.cursor(date(2026, 2, 1)),
                builders.cursor(None),
                {"check_name": None, "check_date": date(2026, 3, 20)},
                {"check_name": "lastdatecheck", "check_date": date(2026, 3, 21)},
                {"check_name": "LastDateCheck ", "check_date": date(2026, 3, 22)},
            ],
            "matchup_requests": [self.request(i) for i in range(60)],
            "schedule_feed": self.feed(150, self.page),
            "team_box_feed": self.feed(220, lambda: self.box(self.team_record, 3)),
            "player_box_feed": self.feed(220, lambda: self.box(self.player_record, 14)),
            "odds_feed": self.feed(150, self.odds),
        }

    def chance(self, probability):
        return self.random.random() < probability

    def several(self, make_item, max_items):
        return [
            self.or_null(make_item(), 0.02)
            for _ in range(self.random.randint(0, max_items))
        ]

    def or_null(self, value, probability=0.1):
        return None if self.chance(probability) else value

    def patchy(self, **fields):
        """Return `fields` with random entries nulled or dropped, and sometimes an unknown field."""
        retained_fields = {
            k: self.or_null(v, 0.02) for k, v in fields.items() if not self.chance(0.01)
        }
        return retained_fields | (
            {"note": {"id": [1, "x"]}} if self.chance(0.1) else {}
        )

    def with_copies(self, rows):
        rows += self.random.choices(rows, k=len(rows) // 6)
        self.random.shuffle(rows)
        return rows

    def numbers(self, spec):
        int_values = [0, 0, 1, 2, 3, 7, 23, 160, -1, -5] + [
            2**31 - 1,
            -(2**31),
        ] * self.chance(0.05)
        values_by_type = {
            "INT": [0] if self.chance(0.1) else int_values,
            "DOUBLE": [0.0, 33.3, 50.0],
        }
        return {
            name: self.pick(values_by_type[t])
            for name, t in spec.columns.items()
            if t in values_by_type
        }

    def team_rows(self, game_id):
        home_flags = self.pick([(1, 0)] * 12 + [(1,), (0,), (0, 0), (1, 1), (1, 0, 0)])
        codes = list(dict.fromkeys(self.random.sample(TEAM_CODES, 5)))
        day = self.pick(GAME_DAYS)
        for home, code in zip(home_flags, codes):
            yield self.numbers(schemas.TEAM_GAMES) | {
                "game_id": game_id,
                "league": self.pick(LEAGUES),
                "season": self.pick([2025] * 4 + [2024]),
                "game_date": self.pick(GAME_DAYS) if self.chance(0.1) else day,
                "team_name": self.pick(NAMES[:-1] * 3 + [""]),
                "team_code": code,
                "home": home,
                "player_imported": self.pick([0, 1, 1, None]),
            }

    def line(self):
        return self.numbers(schemas.PLAYER_GAMES) | {
            "player_id": self.pick([0] * 8 + list(range(40))),
            "game_id": FIRST_GAME_ID + self.random.randrange(95),
            "season": self.pick([2024, 2025]),
            "first_name": self.pick(NAMES),
            "last_name": self.pick(TEAM_CODES),
            "team_name": self.pick(COMMON_NAMES),
            "team_code": self.pick(TEAM_CODES),
        }

    def prediction(self, game_id):
        points = [0.0, 2.0, 23.0, 99.5]
        odds = [0.0, 1.5, 1.5, 2.7, 3.25]
        return builders.prediction(
            *(game_id, self.pick(TEAM_CODES), self.pick(TEAM_CODES)),
            points=self.random.choices(points, k=2),
            odds=self.random.choices(odds, k=2),
            home_plusminus=self.pick([0.0, -0.0, 4.999, 5.0, -15.0, 31.5]),
            pred_date=self.pick(GAME_DAYS + FEED_DAYS),
        )

    def request(self, request_id):
        return {
            "request_id": request_id,
            "home_code": self.or_null(self.pick([*TEAM_CODES, "ZZZ"])),
            "visitor_code": self.or_null(self.pick(TEAM_CODES[:4])),
            "match_date": self.or_null(self.pick([*GAME_DAYS, date(2030, 1, 1)])),
        }

    def measure(self, allow_decimal=False):
        if self.chance(0.008):
            return self.pick(BAD_NUMBERS)
        value = self.random.randint(0, 120)
        variants = [value, str(value), f"+{value}", -value, f"00{value}", 999_999_999]
        return self.pick(variants + [value / 8, f"{value}.50"] * 3 * allow_decimal)

    def measures(self, fields):
        return {
            field: self.measure(field in ("fgp", "ftp", "tpp"))
            for field in fields.values()
        }

    def start(self, day):
        if self.chance(0.05):
            return self.pick(BAD_START_TIMES)
        return f"{day + timedelta(days=self.pick([0] * 6 + [1, -1]))}{self.pick(TIME_SUFFIXES)}"

    def game_id(self):
        return FIRST_GAME_ID + self.random.randrange(50, 130)

    def team(self):
        name = self.pick(NAMES + COMMON_NAMES * 6)
        return self.patchy(id=self.pick([1, 2]), name=name, code=self.pick(TEAM_CODES))

    def scores(self):
        period_scores = [
            self.or_null(self.measure()) for _ in range(self.pick([4] * 9 + [0, 3, 6]))
        ]
        return self.patchy(points=self.measure(), linescore=period_scores)

    def entry(self, day):
        return self.patchy(
            id=self.game_id(),
            league=self.pick(LEAGUES),
            season=2025,
            date=self.patchy(start=self.start(day)),
            status=self.patchy(long=self.pick(STATUSES)),
            teams=self.patchy(home=self.team(), visitors=self.team()),
            scores=self.patchy(home=self.scores(), visitors=self.scores()),
        )

    def team_record(self):
        statistics = [self.patchy(**self.measures(TEAM_MEASURES)) for _ in range(2)]
        variants = [statistics[:1]] * 12 + [statistics, [], [None, statistics[0]], [{}]]
        return self.patchy(team=self.team(), statistics=self.pick(variants))

    def player_record(self):
        names = {"firstname": self.pick(NAMES), "lastname": self.pick(TEAM_CODES)}
        player = self.patchy(id=self.random.randrange(12), **names)
        return self.patchy(
            player=player, team=self.team(), **self.measures(PLAYER_MEASURES)
        )

    def event(self, day):
        teams = self.random.choices(ODDS_NAMES + COMMON_NAMES * 3, k=2)

        def make_outcome():
            return self.patchy(
                name=self.pick(teams), price=self.pick([1.5, "2.25", 3, 3, "OFF"])
            )

        def make_bookmaker():
            markets = self.several(
                lambda: self.patchy(outcomes=self.several(make_outcome, 6)), 3
            )
            return self.patchy(title=self.pick(BOOKMAKERS), markets=markets)

        return self.patchy(
            commence_time=self.start(day),
            home_team=teams[0],
            away_team=teams[1],
            bookmakers=self.several(make_bookmaker, 4),
        )

    def page(self):
        day = self.pick(FEED_DAYS)
        body = {"response": self.several(lambda: self.entry(day), 36)}
        return body, day, {"feed_date": day, "league": self.pick(LEAGUES)}

    def box(self, make_record, max_records):
        request = {"game_id": self.game_id(), "season": self.pick([2024, 2025])}
        return (
            {"response": self.several(make_record, max_records)},
            self.pick(FEED_DAYS[:7]),
            request,
        )

    def odds(self):
        day = self.pick(FEED_DAYS)
        body = self.several(lambda: self.event(day), 16)
        return body, day, {"feed_date": day, "league": self.pick(LEAGUES)}

    def feed(self, n_responses, make_response):
        rows = []
        for fetch_id in self.random.sample(range(n_responses), n_responses):
            body, day, request = make_response()
            json_options = {
                "ensure_ascii": self.chance(0.5),
                "indent": self.pick([None, None, 1]),
            }
            text = json.dumps(body, **json_options)
            bad_bodies = [
                None,
                "",
                " ",
                "null",
                "7",
                "<html>",
                text[:-1],
                text[: len(text) // 2],
            ]
            bad_bodies += [
                f"{text} x",
                f"{text}}}",
                f"{text},{text}",
                text.replace('"', "'"),
            ]
            bad_bodies += [
                '{"errors": {}}',
                '{"response": {}}',
                '{"response": null}',
                "[]",
            ]
            delay = timedelta(hours=self.pick([-3, 2, 17, 18, 18, 42, 43, 66, 200]))
            row = builders.response(
                self.pick(bad_bodies) if self.chance(0.2) else text,
                datetime.combine(day, time(microsecond=self.pick([0, 0, 1]))) + delay,
                self.pick([200] * 12 + [429, 500]),
                **request,
            )
            rows.append(row | {"fetch_id": fetch_id})
        return self.with_copies(rows)
