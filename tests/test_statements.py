"""Test each query that has a reference SQL statement against DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.conditions import treating_tables_as_large
from turnout.queries import QUERIES
from turnout.statements import has_statement, load_sql


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(spark, request):
    """Yield the sample or edge-case data directory, forcing large-table plans for the latter."""
    with treating_tables_as_large(spark) if request.param == "odd" else nullcontext():
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since they mostly sit idle on inputs this small."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, collect_sorted_rows(result_df)

    tests = [test for test in request.session.items if test.module is request.module]
    query_names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
def test_query_matches_reference_sql(data_dir, results, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(load_sql(name), data_dir)
    assert columns == expected_columns
    assert expected_rows
    assert_same_rows(rows, expected_rows)
