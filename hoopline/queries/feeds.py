"""Queries that parse the raw feeds into typed rows and run data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators import arrivals, boxes, odds, schedule
from hoopline.operators.ranking import first_per_key
from hoopline.plans.feed_archive import archive_feeds, validate_archive
from hoopline.queries import TODAY
from hoopline.sources.dataset import Dataset
from hoopline.sources.feeds import FEEDS, SCHEDULE, Feeds, get_response_history
from hoopline.sources.store import read_cursor


def schedule_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries of every schedule version, with start times, points and period counts."""
    pages = get_response_history(Dataset(spark, folder).schedule_feed, SCHEDULE)
    return schedule.entries(pages).select(
        "fetch_id",
        "entry_pos",
        "game_id",
        "league",
        "season",
        "game_status",
        "start_utc",
        "start_local",
        "game_date",
        "home_code",
        "visitor_code",
        "home_points",
        "visitor_points",
        "home_periods",
        "visitor_periods",
    )


def day_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each local day's games from the latest schedule pages, with their processing route."""
    return schedule.with_route(
        schedule.listings(Dataset(spark, folder).schedule_feed)
    ).selectExpr(
        *("local_day", "feed_date", "page_league AS league", "entry_pos", "game_id"),
        "game_status",
        "route",
        "home_name",
        "home_code",
        "visitor_name",
        "visitor_code",
    )


def schedule_gaps(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Report whether the schedule pages have landed for each league and day due for loading."""
    dataset = Dataset(spark, folder)
    return schedule.find_page_gaps(
        dataset.schedule_feed, read_cursor(dataset.load_cursors), today
    )


def team_box_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all versions of each team box score, with missing or invalid measures as null."""
    return boxes.team_records(Dataset(spark, folder).team_box_feed)


def player_box_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's latest player box score, with missing or invalid measures as null."""
    return boxes.player_records(Dataset(spark, folder).player_box_feed)


def odds_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per price in the odds feed history."""
    return odds.price_history(Dataset(spark, folder).odds_feed)


def moneyline_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configured bookmaker's home and away prices for each day's games."""
    return odds.moneylines(Dataset(spark, folder).odds_feed)


def best_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best price and bookmaker per team and day, compared with the rest of the market."""
    return odds.best_prices(Dataset(spark, folder).odds_feed)


def fixture_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Join each listed game to that day's moneylines, defaulting missing odds to 0."""
    dataset = Dataset(spark, folder)
    dedup_key = ["game_id", "local_day"]
    games = first_per_key(
        schedule.listings(dataset.schedule_feed), dedup_key, schedule.LISTING_ORDER
    )
    return odds.with_moneylines(games, odds.moneylines(dataset.odds_feed)).select(
        *dedup_key,
        "home_name",
        "visitor_name",
        "has_event",
        "home_ml_odds",
        "visitor_ml_odds",
    )


def unmatched_odds_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team names in the odds feed that need an alias to join to the schedule."""
    dataset = Dataset(spark, folder)
    return odds.unmatched_names(dataset.odds_feed, dataset.schedule_feed)


def validate_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all feeds as dated JSON files, then classify every response from those files."""
    dataset = Dataset(spark, folder)
    store = dataset.working_copy()
    archive_path = f"{store.root}/archive"
    archive_feeds(Feeds(*(dataset.read(feed.table) for feed in FEEDS)), archive_path)
    return validate_archive(store, archive_path)


def bookmaker_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bookmaker's margin (overround), to check that the configured one is competitive."""
    return odds.bookmaker_margins(Dataset(spark, folder).odds_feed)


def result_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many results per league arrive in the feeds in time for the daily load."""
    dataset = Dataset(spark, folder)
    return arrivals.compute_result_delays(dataset.schedule_feed, dataset.team_box_feed)


def box_score_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team box score measures that differ between the first and latest versions."""
    return arrivals.find_box_revisions(
        boxes.team_versions(Dataset(spark, folder).team_box_feed)
    )
