"""Check that every query with a DuckDB SQL equivalent returns exactly the same rows as that SQL."""

from functools import partial

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_rows,
    run_duckdb,
    settings,
)
from tillbook.cli import all_queries
from tillbook.plans.queries import stock_report_suite
from tillbook.session import run_concurrently
from tillbook.sql_text import sql_for

QUERIES_WITH_SQL = [query for query in all_queries().values() if sql_for(query)]
QUERIES_WITHOUT_SQL = [
    query
    for query in all_queries().values()
    if not sql_for(query) and query is not stock_report_suite
]


def assert_matches_sql(spark, query, data_dir, session_settings):
    session = spark.newSession()
    with settings(session, session_settings):
        result = query(session, data_dir)
        columns, expected = run_duckdb(sql_for(query), data_dir)
        assert result.columns == columns
        assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, query, small_dir, awkward_dir, empty_dir
):
    """Run the three cases concurrently in separate sessions, since jobs this small spend most of their time waiting."""
    cases = [(small_dir, {}), (awkward_dir, LARGE_DATA_CONF), (empty_dir, {})]
    run_concurrently(
        spark, [partial(assert_matches_sql, spark, query, *case) for case in cases]
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, query, empty_dir):
    assert collect_rows(query(spark, empty_dir)) == []


def test_stock_report_suite_writes_empty_reports_for_empty_tables(spark, empty_dir):
    assert [
        n_rows for _, n_rows in collect_rows(stock_report_suite(spark, empty_dir))
    ] == [0] * 7
