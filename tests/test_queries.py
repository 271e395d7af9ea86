"""Check each SQL-expressible query against reference SQL on sample, edge-case and empty tables."""

from functools import partial

import pytest

from tests.compare import (
    assert_matches_sql,
    get_physical_plan,
    run_checks_concurrently,
    get_queries_with_sql,
)

QUERIES = get_queries_with_sql()


@pytest.fixture(
    scope="module", params=["sample_tables", "hostile_tables", "empty_tables"]
)
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def check_query(query, reference_sql):
        result_df = query(spark, data_dir)
        plan = get_physical_plan(result_df)
        row_count = assert_matches_sql(result_df, data_dir, reference_sql)
        assert row_count > 0 or request.param == "empty_tables"
        for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
            assert operator not in plan

    return run_checks_concurrently(
        {name: partial(check_query, *pair) for name, pair in QUERIES.items()}
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
