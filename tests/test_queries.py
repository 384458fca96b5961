"""Test every query against its reference SQL and on empty input."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, to_sorted_rows, run_sql
from tickertrail.queries import get_all_queries

QUERIES = get_all_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def running(request, spark):
    """Yield futures for the selected queries, run concurrently as small inputs leave cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(running, request, name, data):
    result = running[name, data].result()
    expected = run_sql(SQL_BY_QUERY[name], request.getfixturevalue(data))
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    assert expected.num_rows > 0 or data == "small_data"


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(running, name, data):
    rows = to_sorted_rows(running[name, data].result())
    if name == "run_stage_counts":
        assert [n_rows for _, n_rows in rows] == [0] * 9
    else:
        assert rows == []
