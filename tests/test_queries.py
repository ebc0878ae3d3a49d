"""Run every catalog query on sample, edge-case and empty tables, comparing with its reference SQL if any."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quoteloom.plans.catalog import all_queries, get_query_sql
from tests.compare import assert_same_table, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since each query uses only one core on tables this small."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query(request, results, name, folder):
    result = results[name, folder].result()
    if reference_sql := get_query_sql(QUERIES[name]):
        assert_same_table(
            result, run_sql(reference_sql, request.getfixturevalue(folder))
        )
    assert (len(result) == 0) == (folder == "empty_dir")
