"""Tests that each query with a SQL definition matches that definition's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from roomtally.definitions import load_definition, has_definition
from roomtally.registry import all_queries
from tests.support import assert_matches_sql, disable_partition_coalescing

QUERIES = {name: query for name, query in all_queries().items() if has_definition(name)}


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield futures for a dataset's selected comparisons, which are small enough to run concurrently."""
    folder = request.getfixturevalue(request.param)
    module_tests = [test for test in request.session.items if test.path == request.path]
    selected_cases = [test.callspec.params for test in module_tests]
    query_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), load_definition(name), folder)

    with (
        disable_partition_coalescing(spark)
        if request.param == "awkward_dir"
        else nullcontext()
    ):
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
