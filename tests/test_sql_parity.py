"""Test that each query with a SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourmart.registry import QUERIES, defining_sql
from tests.helpers import assert_matches_sql

QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if defining_sql(query)
)


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_source, sample_source):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    sources = {"messy": messy_source, "sample": sample_source}

    def assert_parity(firm: str, name: str) -> None:
        query, source = QUERIES[name], sources[firm]
        assert_matches_sql(query(spark, source), defining_sql(query), source)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["firm"], case["name"]): pool.submit(assert_parity, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("firm", ["messy", "sample"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, firm, name):
    comparisons[firm, name].result()
