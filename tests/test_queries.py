"""Test each catalog query against its reference SQL.

A query on small tables leaves most cores idle, so the fixtures run several concurrently, and
each test checks one result.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support.compare import collect_df_and_sql_rows
from tests.support.large_data import paths_of_large_data
from topicmill.plans.catalog import QUERIES, get_query_sql

WITH_SQL = [name for name in QUERIES if get_query_sql(name)]


def run_queries_concurrently(request, run_query) -> dict[str, Future]:
    """Run the queries of all selected tests that use the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def make_sql_comparison(spark, tables_dir: str):
    return lambda name: collect_df_and_sql_rows(
        QUERIES[name](spark, tables_dir), tables_dir, get_query_sql(name)
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_dir):
    return run_queries_concurrently(request, make_sql_comparison(spark, data_dir))


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    with paths_of_large_data(spark):
        return run_queries_concurrently(request, make_sql_comparison(spark, odd_dir))


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_queries_concurrently(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    actual, expected = on_sample_tables[name].result()
    assert actual == expected


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_using_large_data_code_paths(on_odd_tables, name):
    actual, expected = on_odd_tables[name].result()
    assert actual == expected


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == []
