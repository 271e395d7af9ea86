"""Predefined queries over a folder of tables, each called as `query(spark, folder)`.

Queries never modify the input folder: any writes go to a scratch copy of the tables. Where a query
can be expressed in SQL, the matching `_sql` module defines a DuckDB reference statement under the
query's name in uppercase, and the tests compare the two results.
"""

from datetime import date

# Default reporting date and season for the queries.
TODAY = date(2026, 3, 31)
SEASON = 2025

# Cutoff for time-based train/test splits: models train on the games before this date.
FIRST_TEST_DAY = date(2026, 2, 10)
FIRST_BACKTEST_MONTH = date(2026, 1, 1)
