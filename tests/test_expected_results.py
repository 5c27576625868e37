"""Test each query against its reference SQL, where one exists."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec

import pytest

from tests.compare import assert_matches_sql
from tests.rows import stored
from wattledger.catalog import QUERY_PACKAGES, get_package_queries

QUERY_SQL_CASES = {
    name: (query, sql)
    for package in QUERY_PACKAGES
    if find_spec(f"{package}.expected_sql")
    for name, query in get_package_queries(package).items()
    if (
        sql := getattr(
            importlib.import_module(f"{package}.expected_sql"), name.upper(), None
        )
    )
}


def compare(name: str, feeds) -> int:
    query, sql = QUERY_SQL_CASES[name]
    return assert_matches_sql(
        query(feeds.spark.newSession(), feeds.folder), sql, feeds.folder
    )


@pytest.fixture(
    scope="module", params=["awkward", pytest.param("sample", marks=pytest.mark.sample)]
)
def comparisons(request):
    """Run the selected comparisons concurrently on one set of feeds, since no single one saturates the machine."""
    feeds = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    names = [case["name"] for case in cases if case["comparisons"] == request.param]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name, feeds) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_SQL_CASES)
def test_query_matches_reference_sql(name, comparisons):
    assert comparisons[name].result() > 0


@pytest.mark.parametrize(
    "name",
    [
        "raw_to_fact",
        "carbon_quartiles",
        "css_range",
        "null_profile",
        "dashboard_rollup",
        "stream_wind_share",
    ],
)
def test_query_matches_reference_sql_on_empty_feeds(name, spark, tmp_path):
    assert compare(name, stored(spark, tmp_path)) <= 1
