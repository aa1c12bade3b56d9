"""Tests that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from hireloom.catalogue import PACKAGES, all_queries, queries_of
from hireloom.session import session_settings
from tests.builders import LARGE_SCALE_CONF
from tests.comparing import assert_matches_sql

CONF_BY_DATA_FIXTURE = {
    "sample_dir": {},
    "awkward_dir": LARGE_SCALE_CONF,
    "empty_dir": {},
}


def collect_expected_sql():
    """Return the reference SQL for each query that defines it, keyed by query name."""
    statements = {}
    for package in PACKAGES:
        if find_spec(f"hireloom.{package}.expected_sql"):
            constants = vars(import_module(f"hireloom.{package}.expected_sql"))
            statements |= {
                name: constants[name.upper()]
                for name in queries_of(package)
                if name.upper() in constants
            }
    return statements


@pytest.fixture(scope="module", params=CONF_BY_DATA_FIXTURE)
def comparisons(request, spark):
    """Run the selected tests' comparisons on one data directory concurrently, as query planning is single-threaded."""
    data_dir = request.getfixturevalue(request.param)
    queries = all_queries()
    statements = collect_expected_sql()
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    query_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(queries[name](spark, data_dir), statements[name], data_dir)

    with session_settings(
        spark, CONF_BY_DATA_FIXTURE[request.param]
    ), ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", collect_expected_sql())
def test_query_matches_expected_sql(comparisons, name):
    comparisons[name].result()
