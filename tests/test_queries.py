"""Tests for every catalog query against its reference SQL or a brute-force implementation."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from pagetide.catalog import QUERIES
from pagetide.plans.cross_check import has_cross_check
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.conftest import LARGE_CLUSTER_CONF

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"

SQL_CHECKED_QUERIES = [name for name in QUERIES if has_cross_check(name)]
BRUTE_FORCE_QUERIES = ["recreation_rings", "redirect_chains", "domain_flow_rank"]

UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def started(spark, request) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries concurrently, since each leaves most cores idle."""

    def run_query(name, data_dir, settings):
        session = spark.newSession()
        for setting in settings.items():
            session.conf.set(*setting)
        result_df = QUERIES[name](session, data_dir)
        return result_df, result_df.toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            params = test.callspec.params
            data_dir = request.getfixturevalue(params["tables"])
            futures[test.name] = pool.submit(
                run_query, params["name"], data_dir, params.get("settings", {})
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started):
    result_df, arrow_table = started[request.node.name].result()
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    return arrow_table


@pytest.mark.parametrize("name", SQL_CHECKED_QUERIES)
@pytest.mark.parametrize("tables", ["small_dir"])
def test_query_matches_reference_sql(result, small_dir, name, tables):
    assert_matches_sql(result, small_dir, name)


@pytest.mark.parametrize("name", SQL_CHECKED_QUERIES)
@pytest.mark.parametrize(
    ("tables", "settings"), [("odd_dir", LARGE_CLUSTER_CONF)], ids=["odd_dir"]
)
def test_query_matches_reference_sql_on_edge_cases(
    result, odd_dir, name, tables, settings
):
    assert assert_matches_sql(result, odd_dir, name) > 0


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_query_matches_brute_force(request, result, name, tables):
    expected = getattr(brute_force, name)(request.getfixturevalue(tables))
    assert expected
    assert_same_rows(result.to_pylist(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_returns_documented_columns_on_empty_tables(result, name, tables):
    expected_row_count = 16 if name == "required_field_violations" else 0
    assert len(result) == expected_row_count
    columns_match = re.search(
        rf"### {name}\n.*?Columns: ([^#]*)",
        QUERY_DOCS_PATH.read_text("utf-8"),
        re.DOTALL,
    )
    assert result.column_names == re.findall(r"\w+", columns_match[1])
