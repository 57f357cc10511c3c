"""Tests that each deterministic query returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from peerlake.queries import all_queries
from peerlake.queries.sql import COLUMNS_OMITTED_FROM_SQL, render_sql, list_sql_queries
from tests.support.compare import as_dicts, assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. They run concurrently, as one leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)

    def run_query(name):
        return as_dicts(all_queries()[name](spark, data_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(name, data_dir, results):
    actual = results[name].result()
    omitted_columns = COLUMNS_OMITTED_FROM_SQL.get(name, [])
    expected = run_sql(render_sql(name), data_dir)

    assert_same_rows(actual, expected, ignore=omitted_columns)
    for row, expected_row in zip(actual[:1], expected, strict=False):
        assert [column for column in row if column not in omitted_columns] == list(
            expected_row
        )
    assert all(row[column] is not None for row in actual for column in omitted_columns)
