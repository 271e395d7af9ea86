"""Helpers for comparing DataFrames with DuckDB results computed from the same tables."""

import inspect
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path

import duckdb

from hoopline import queries

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def get_queries_with_sql():
    """Return {name: (function, SQL statement)} for every query with a SQL equivalent."""
    queries_by_name = {}
    for path in sorted(Path(queries.__file__).parent.glob("*_sql.py")):
        if path.with_name(path.name.replace("_sql", "")).exists():
            sql_module = import_module(f"{queries.__name__}.{path.stem}")
            query_module = import_module(sql_module.__name__.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if query.__module__ == query_module.__name__ and hasattr(
                    sql_module, name.upper()
                ):
                    queries_by_name[name] = (query, getattr(sql_module, name.upper()))
    return queries_by_name


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_rows(rows):
    """Sort rows by their non-float values first, so rounding errors cannot reorder them."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            (i, value) for i, value in enumerate(row) if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_dataframes_equal(actual_df, expected_df):
    """Assert that two DataFrames have the same columns, types and rows, ignoring order."""
    assert sorted(actual_df.dtypes) == sorted(expected_df.dtypes)
    assert_same_rows(
        actual_df.select(expected_df.columns).collect(), expected_df.collect()
    )


def assert_matches_sql(df, data_dir, statement):
    """Assert that column names, types and rows match the DuckDB result; return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        expected_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(sql_type), str(sql_type))
            for sql_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        rows = df.collect()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)


def run_checks_concurrently(checks):
    """Run independent checks concurrently, since small jobs leave most cores idle.

    Returns a future per check name, whose `result()` re-raises any exception from that check.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check) for name, check in checks.items()}


@contextmanager
def settings(spark, **values):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def metric(df, operator, metric_name, carrying=""):
    """Sum a metric over `operator` nodes whose schema contains `carrying`. Call after an action."""

    def sum_metric(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        children_total = sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )
        if (
            node.simpleString(1).startswith(operator)
            and carrying in node.schema().catalogString()
        ):
            return children_total + node.metrics().apply(metric_name).value()
        return children_total

    return sum_metric(df._jdf.queryExecution().executedPlan())
