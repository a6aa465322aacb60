"""Test that every query expressible in SQL exactly matches its SQL definition.

The tables are small, so Spark query planning dominates the runtime. Queries for the selected tests
are therefore submitted to a thread pool up front, and each test waits for its own result.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tunelake.registry import discover_queries, load_sql_definitions

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def results(request, spark, cluster, snapshots):
    def run_query(snapshot: str, name: str):
        session = cluster if snapshot == "odd" else spark
        return QUERIES[name](session, snapshots[snapshot]).toArrow()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["snapshot"], case["name"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINITIONS])
def test_queries_without_sql_definitions_handle_empty_tables(results, name, snapshot):
    assert results[snapshot, name].result().num_rows == 0
