"""Check that each query with a SQL definition returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetmix import queries
from fleetmix.definitions import has_sql_definition
from tests.support.compare import assert_same_rows, run_reference_query

SIZE_SENSITIVE_QUERIES = [
    "downscale_state_fleet",
    "fleet_concentration",
    "fuel_line_shares",
    "fuel_totals_as_of",
    "refresh_fleet_years",
    "revision_history",
    "scale_to_local_totals",
    "spread_capped_flex",
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries and return their futures, keyed by query name.

    The queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(name):
        return getattr(queries, name)(spark, data_dir).toArrow()

    selected_tests = (
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )
    query_names = sorted({test.callspec.params["name"] for test in selected_tests})
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize(
    "name", [name for name in queries.__all__ if has_sql_definition(name)]
)
def test_query_matches_its_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_reference_query(name, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_SENSITIVE_QUERIES)
def test_query_matches_its_sql_with_large_input_settings(spark, awkward_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, awkward_dir),
        run_reference_query(name, awkward_dir),
    )
