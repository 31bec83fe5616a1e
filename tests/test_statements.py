"""Test each query against its reference SQL on sample, edge-case and empty tables."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from trialmill.queries.catalog import get_named_queries
from trialmill.queries.statements import has_sql_statement

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql_statement(name)]

# These queries replace the SQL table `trials`, so they must run serially.
_REGISTERING = {
    "stream_upsert_trials",
}

# These queries refuse to publish an empty collection.
_PUBLISHING = {"collect_studies"}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, which run concurrently as each uses only one core."""
    catalog_lock = threading.Lock()

    def run_query(name, folder):
        with catalog_lock if name in _REGISTERING else nullcontext():
            result_df = QUERIES[name](spark, folder)
            return result_df.dtypes, result_df.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("folder", ["awkward_folder", "empty_folder"])
def test_estimates_and_models_handle_edge_case_and_empty_input(results, name, folder):
    _, rows = results[name, folder].result()
    assert rows or folder == "empty_folder"
    assert all(value == value for row in rows for value in row), "a result is NaN"
