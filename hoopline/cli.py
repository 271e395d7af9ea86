"""Command-line interface. Run `python -m hoopline <command> --help` for usage."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from hoopline.models.forecaster import Forecaster
from hoopline.models.forest import DEFAULT_FOREST, ForestSettings
from hoopline.plans import daily, due_load, game_load, player_load, reports, upkeep
from hoopline.plans.bucket_upkeep import update_buckets
from hoopline.plans.feed_archive import pack_feeds
from hoopline.plans.model_upkeep import MAX_ABSORBED_SHARE, StoredModel
from hoopline.schemas import CORE_TABLES, MATCHUP_REQUESTS
from hoopline.session import build_session
from hoopline.sources.archive import PackedFiles, RawFiles, of_days
from hoopline.sources.database import Database
from hoopline.sources.dataset import Dataset
from hoopline.sources.feeds import FEEDS, Feeds
from hoopline.sources.landing import read_landed
from hoopline.sources.store import Store
from hoopline.streaming import loads, monitors

Command = Callable[[Store, argparse.Namespace], DataFrame | None]


def init(store: Store, args: argparse.Namespace) -> None:
    """Initialise a new store from a directory of Parquet tables."""
    Dataset(store.spark, args.tables).copy_into(store, *CORE_TABLES)


def run(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run the daily pipeline: load games, train, forecast today's games, load players."""
    options = {
        name: getattr(args, name)
        for name in ("pregame", "wait_for_pages", "keep_model")
    }
    if args.publish:
        options |= {
            "reports_root": _reports_root(store),
            "reports_database": args.schema,
        }
    feeds = _read_feeds(store, args)
    return daily.run_daily(
        feeds, store, args.today, args.season, _build_forest_settings(args), **options
    )


def sync(store: Store, args: argparse.Namespace) -> DataFrame:
    """Load games and players without forecasting."""
    return daily.sync_results(_read_feeds(store, args), store, args.today)


def load(store: Store, args: argparse.Namespace) -> DataFrame:
    """Load games and players, and log the outcome of each due request."""
    feeds = _read_feeds(store, args)
    return due_load.load_due_requests(store, feeds, of_days(feeds.schedule), args.today)


def pack(store: Store, args: argparse.Namespace) -> None:
    """Add feed responses to the store's packed archive, <store>/archive."""
    pack_feeds(_read_feeds(store, args).each(), store.spark, f"{store.root}/archive")


def backfill(store: Store, args: argparse.Namespace) -> DataFrame:
    """Backfill late-arriving results for dates the cursor has already passed."""
    feeds = _read_feeds(store, args)
    return game_load.backfill_games(store, feeds.schedule, feeds.team_boxes)


def correct(store: Store, args: argparse.Namespace) -> DataFrame:
    """Replace stored team rows that the feeds have since corrected."""
    feeds = _read_feeds(store, args)
    return game_load.merge_corrections(
        store, feeds.schedule, feeds.team_boxes, args.today
    )


def repair(store: Store, args: argparse.Namespace) -> DataFrame:
    """Deduplicate the player table to one row per player and game."""
    return player_load.repair_players(store).filter("copies > 1")


def train(store: Store, args: argparse.Namespace) -> DataFrame:
    """Update the stored model and list its versions with their error metrics."""
    model = _get_stored_model(store, args)
    model.update(args.absorb)
    return model.editions().drop("recipe").orderBy("edition", ascending=False)


def predict(store: Store, args: argparse.Namespace) -> DataFrame:
    """Score a Parquet table of matchups without saving the forecasts to the store."""
    requests = store.spark.read.schema(MATCHUP_REQUESTS.ddl).parquet(args.requests)
    return _get_forecaster(store, args, args.box_scores).score(requests, "match_date")


def explain(store: Store, args: argparse.Namespace) -> DataFrame:
    """Compute per-feature forecast contributions for a Parquet table of matchups."""
    requests = store.spark.read.schema(MATCHUP_REQUESTS.ddl).parquet(args.requests)
    return _get_forecaster(store, args).explain(requests, "match_date")


def publish(store: Store, args: argparse.Namespace) -> DataFrame:
    """Publish or refresh the six reports as catalog tables."""
    root = _reports_root(store)
    if args.latest is None:
        return upkeep.update_reports(store, args.today, args.season, root, args.schema)
    season_reports = reports.Reports.of(store, args.today, args.season, args.latest)
    return reports.publish_reports(season_reports, root, args.schema)


def bucket(store: Store, args: argparse.Namespace) -> None:
    """Publish or update team and player tables bucketed by game for shuffle-free joins."""
    update_buckets(
        store, f"{args.schema}.bucketed_", f"{store.root}/buckets", args.buckets
    )


def stream(store: Store, args: argparse.Namespace) -> None:
    """Run a streaming job on an archive of landed feeds, resuming from its checkpoint."""
    feeds = Feeds(
        *(read_landed(store.spark, feed, args.archive, stream=True) for feed in FEEDS)
    )
    start_query, select_feeds = _STREAMING_LOADS[args.job]
    start_query(store, *select_feeds(feeds), every=args.every).awaitTermination()


def compact(store: Store, args: argparse.Namespace) -> None:
    """Compact each core table into a single batch and list the obsolete directories."""
    for table in map(store.table, CORE_TABLES):
        table.compact()
        for folder in table.obsolete_folders():
            print(folder)


# Maps each streaming job to its start function and input feed selector.
_STREAMING_LOADS = {
    "games": (loads.start_game_load, lambda feeds: (feeds.schedule, feeds.team_boxes)),
    "players": (loads.start_player_load, lambda feeds: (feeds.player_boxes,)),
    "scoreboard": (monitors.start_scoreboard, lambda feeds: (feeds.schedule,)),
    "odds": (monitors.start_odds_movement, lambda feeds: (feeds.odds,)),
    "health": (monitors.start_feed_health, lambda feeds: (feeds,)),
}
_FEED_READERS = {
    "tables": lambda spark, root: Dataset(spark, root).feeds,
    "landed": lambda spark, root: Feeds(
        *(read_landed(spark, feed, root) for feed in FEEDS)
    ),
    "raw": RawFiles.feeds,
    "packed": PackedFiles.feeds,
}
_OPTIONS = {
    "store": {"required": True, "help": "folder of the stored tables"},
    "master": {"help": "Spark master, if spark-submit does not name one"},
    "output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "database": {"help": "JDBC address, if the core tables live in a database"},
    "login": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "tables": {"required": True, "help": "folder with one <name>.parquet per table"},
    "feeds": {"required": True, "help": "folder of the four feeds"},
    "layout": {
        "choices": list(_FEED_READERS),
        "default": "tables",
        "help": "one <name>.parquet per feed, JSON by day of arrival, or raw or packed by request",
    },
    "buckets": {
        "type": int,
        "help": "number of buckets; at first that of shuffle partitions",
    },
    "archive": {"required": True, "help": "archive of landed JSON files"},
    "job": {
        "required": True,
        "choices": list(_STREAMING_LOADS),
        "help": "the streaming job",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; else catch up and stop"
    },
    "requests": {"required": True, "help": "Parquet table of pairings"},
    "today": {
        "required": True,
        "type": date.fromisoformat,
        "help": "local day of the run",
    },
    "season": {"required": True, "type": int, "help": "season to train and report on"},
    "trees": {"type": int, "default": DEFAULT_FOREST.trees, "help": "trees per forest"},
    "depth": {
        "type": int,
        "default": DEFAULT_FOREST.max_depth,
        "help": "depth of the trees",
    },
    "leaf-rows": {
        "type": int,
        "default": DEFAULT_FOREST.min_leaf_rows,
        "help": "least per leaf",
    },
    "input-share": {
        "type": float,
        "default": DEFAULT_FOREST.input_share,
        "help": "share of the inputs that each split considers",
    },
    "publish": {"action": "store_true", "help": "end by publishing the six reports"},
    "pregame": {"action": "store_true", "help": "train on form before tip-off"},
    "keep-model": {"action": "store_true", "help": "update and use the store's model"},
    "edition": {"type": int, "help": "use this edition of the store's model as it is"},
    "absorb": {
        "type": float,
        "default": MAX_ABSORBED_SHARE,
        "help": "grow the forest afresh once new games exceed this share of those it was grown on",
    },
    "box-scores": {"action": "store_true", "help": "forecast both box scores as well"},
    "wait-for-pages": {
        "action": "store_true",
        "help": "hold the cursor at a missing page",
    },
    "latest": {
        "type": int,
        "help": "count only this many of the season's newest games",
    },
    "schema": {
        "default": "default",
        "help": "catalog database of the published tables",
    },
}
_JDBC = ("database", "login")
_FEEDS = ("feeds", "layout")
_MODEL_OPTIONS = ("season", "trees", "depth", "leaf-rows", "input-share", "pregame")
_SCORING_OPTIONS = (*_MODEL_OPTIONS, "keep-model")
_COMMANDS: dict[Command, tuple[str, ...]] = {
    init: ("tables", *_JDBC),
    run: (
        *_FEEDS,
        "today",
        *_SCORING_OPTIONS,
        "wait-for-pages",
        "publish",
        "schema",
        *_JDBC,
        "output",
    ),
    sync: (*_FEEDS, "today", *_JDBC, "output"),
    load: (*_FEEDS, "today", *_JDBC, "output"),
    pack: _FEEDS,
    backfill: (*_FEEDS, *_JDBC, "output"),
    correct: (*_FEEDS, "today", "output"),
    repair: ("output",),
    train: (*_MODEL_OPTIONS, "absorb", *_JDBC, "output"),
    predict: ("requests", *_SCORING_OPTIONS, "edition", "box-scores", *_JDBC, "output"),
    explain: ("requests", *_SCORING_OPTIONS, "edition", *_JDBC, "output"),
    publish: ("today", "season", "latest", "schema", *_JDBC, "output"),
    bucket: ("buckets", "schema", *_JDBC),
    stream: ("job", "archive", "every"),
    compact: (),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hoopline").setLevel(logging.INFO)

    jdbc_properties = json.loads(args.login.read_text()) if args.login else {}
    database = Database(args.database, jdbc_properties) if args.database else None
    result = args.command(Store(build_session(args.master), args.store, database), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoopline", description=__doc__)
    parser.set_defaults(database=None, login=None)
    subparsers = parser.add_subparsers(required=True)
    for command, options in _COMMANDS.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in ("store", *options, "master"):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _read_feeds(store: Store, args: argparse.Namespace) -> Feeds:
    return _FEED_READERS[args.layout](store.spark, args.feeds)


def _reports_root(store: Store) -> str:
    return f"{store.root}/reports"


def _get_forecaster(
    store: Store, args: argparse.Namespace, box_scores: bool = False
) -> Forecaster:
    if not args.keep_model and args.edition is None:
        options = {"pregame": args.pregame, "box_scores": box_scores}
        return Forecaster.train(
            store.team_games.read(),
            args.season,
            _build_forest_settings(args),
            **options,
        )
    if box_scores:
        raise ValueError("The store's model does not forecast box scores")
    model = _get_stored_model(store, args)
    return model.update() if args.edition is None else model.load(args.edition)


def _get_stored_model(store: Store, args: argparse.Namespace) -> StoredModel:
    return StoredModel(store, args.season, _build_forest_settings(args), args.pregame)


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(args.trees, args.depth, args.leaf_rows, args.input_share)
