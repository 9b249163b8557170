"""Compare each query that has a plain SQL equivalent against that SQL on real, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from answergauge.cli import discover_queries
from answergauge.plain_sql import SqlLibrary
from tests.support import assert_matches_sql

STATEMENTS = SqlLibrary()
QUERIES = {
    name: query for name, query in discover_queries().items() if name in STATEMENTS
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each query uses only one core on tables this small."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), STATEMENTS.statement(name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["small_dir", "messy_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
