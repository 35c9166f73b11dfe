"""Check that every query with reference SQL returns exactly what DuckDB computes from that SQL.

Queries on tables this small spend most of their time waiting, so each test's queries are checked concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.cli import discover_table_queries
from tallymill.plans.portable_sql import sql_files
from tallymill.sources.streams import BATCH_BYTES_SETTING
from tests.support import NO_BROADCAST_CONF, assert_matches_sql, get_physical_plan

QUERIES = {
    name: query
    for name, query in discover_table_queries().items()
    if name in sql_files()
}
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

pytestmark = pytest.mark.parametrize("name", QUERIES)


def check_selected_queries(request, spark, data_dir, settings):
    """Check the queries of the selected tests that use the calling fixture, each in its own Spark session."""

    def check_query(name):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        assert_matches_sql(result_df, data_dir, name)
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]

    selected = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(check_query, name)
            for name in (item.callspec.params["name"] for item in selected)
        }


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_dir):
    return check_selected_queries(request, spark, sample_dir, {})


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir):
    settings = {
        **NO_BROADCAST_CONF,
        BATCH_BYTES_SETTING: "1",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return check_selected_queries(request, spark, awkward_dir, settings)


@pytest.fixture(scope="module")
def empty_checks(request, spark, empty_dir):
    return check_selected_queries(request, spark, empty_dir, {})


def test_matches_sql_on_sample_tables(sample_checks, name):
    sample_checks[name].result()


def test_matches_sql_on_edge_cases_with_cluster_plans(awkward_checks, name):
    """Run with broadcast joins disabled, one file per micro-batch and a non-UTC session time zone."""
    awkward_checks[name].result()


def test_matches_sql_on_empty_tables(empty_checks, name):
    empty_checks[name].result()
