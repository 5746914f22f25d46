"""Tests that each query matches its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from freightlens.queries.catalog import discover_queries
from freightlens.queries.plain_sql import load_sql, list_statement_names
from freightlens.sources.csv_files import MissingTablesError
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_statement_names())
LOAD_QUERIES = ("load_source_files", "load_csv_blocks")
# Expected (column, values) for jobs that return rows on empty input; all others return no rows.
EXPECTED_ON_EMPTY_INPUT = {
    "export_dashboard_files": ("row_count", [0, 0, 0, 0, None, None]),
    "export_manifest": ("row_count", [0] * 6),
    "load_with_constraints": ("loaded", [0] * 9),
}


@pytest.fixture(scope="module", params=["small_dir", "messy_dir", "empty_dir"])
def comparisons(spark, request):
    """Yield a comparison future per selected query; the jobs are small, so run them in parallel."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), load_sql(name), data_dir)

    with ThreadPoolExecutor(4) as pool:
        query_names = sorted({test.callspec.params["name"] for test in selected_tests})
        yield {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL, *LOAD_QUERIES})
)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    column, expected = EXPECTED_ON_EMPTY_INPUT.get(name, (0, []))
    assert [
        row[column] for row in QUERIES[name](spark, empty_dir).collect()
    ] == expected


@pytest.mark.parametrize("name", LOAD_QUERIES)
def test_load_queries_raise_on_empty_input(spark, empty_dir, name):
    with pytest.raises(MissingTablesError):
        QUERIES[name](spark, empty_dir)
