"""Tests for lookups, JSON responses and the per-user page index."""

import json
from datetime import timedelta, timezone

import pytest

from pagetide.reports.report_store import BOTS, HOURLY, TOP_USERS
from pagetide.serving import lookups, queries
from pagetide.serving.page_index import build_index, read_user_pages
from pagetide.serving.responses import build_response_at, write_responses
from pagetide.store.pages import read_pages
from tests.builders import (
    CLOCK,
    START,
    after,
    make_dataframe,
    make_request,
    save_tables,
    write,
)
from tests.compare import get_physical_plan, collect_sorted_rows

WINDOW = {"time_start": START, "time_end": after(hours=6)}
LABELS = {"time_start": "20:00", "time_end": "02:00"}


@pytest.fixture
def pages(spark):
    writes = [
        write(1, 5, after(hours=1), domain="B.example", user_name="Bo"),
        write(2, 5, title=None),
        write(3, user_id=0, domain=""),
        write(4, user_id=8, domain=None, user_name=""),
        write(6, created_at=after(hours=1, seconds=1)),
    ]
    return make_dataframe(spark, "page_rows", writes)


@pytest.fixture
def written_response(reports, tmp_path):
    def write_and_read_response(report):
        output_dir = tmp_path / report
        write_responses(build_response_at(reports, report, CLOCK), str(output_dir))
        (json_line,) = (
            line
            for file in output_dir.glob("*.json")
            for line in file.read_text().splitlines()
        )
        return json.loads(json_line)["response"]

    return write_and_read_response


def test_domains_are_sorted_by_code_point(pages):
    assert lookups.get_domains(pages).collect() == [
        ("", 1),
        ("B.example", 2),
        ("a.example", 3),
    ]


def test_page_count_is_zero_for_unknown_domain(pages):
    counts = [
        lookups.count_domain_pages(pages, domain).first()[0]
        for domain in ("a.example", "A")
    ]
    assert counts == [2, 0]


def test_duplicate_page_id_returns_earliest_page(pages):
    assert collect_sorted_rows(lookups.get_page_by_id(pages, 5), "domain", "title") == [
        ("a.example", None)
    ]
    assert collect_sorted_rows(lookups.get_page_by_id(pages, 404)) == []


def test_page_id_lookup_uses_predicate_pushdown(spark, small_dir):
    assert "EqualTo(page_id,5)" in get_physical_plan(
        lookups.get_page_by_id(read_pages(spark, small_dir), 5)
    )


def test_user_pages_are_sorted_oldest_first(pages):
    titles = [page.title for page in lookups.get_user_pages(pages, 7).collect()]
    assert titles == [None, "Title 1", "Title 6"]


def test_active_users_uses_inclusive_range_and_excludes_anonymous_users(pages):
    end = after(hours=3).replace(tzinfo=timezone(timedelta(hours=2)))
    assert collect_sorted_rows(lookups.get_users_active_between(pages, START, end)) == [
        (7, "Ada", 2)
    ]
    assert (
        collect_sorted_rows(lookups.get_users_active_between(pages, end, START)) == []
    )


def test_hourly_response_lists_stored_hours_across_midnight(
    spark, reports, written_response
):
    counts = [(4, "b", 1), (3, "b", None), (3, "a", 2), (6, "a", 9)]
    rows = [
        {"hour_bucket": after(hour), "domain": domain, "page_count": count}
        for hour, domain, count in counts
    ]
    reports.load(HOURLY, make_dataframe(spark, "stored_hourly_stats", rows))
    assert written_response(HOURLY) == [
        {
            "time_start": "23:00",
            "time_end": "00:00",
            "statistics": [{"a": 2}, {"b": None}],
        },
        {"time_start": "00:00", "time_end": "01:00", "statistics": [{"b": 1}]},
    ]


def test_top_users_response_preserves_nulls_and_title_order(
    spark, reports, written_response
):
    users = [
        {"user_id": 2, "user_name": None, "page_count": 2, "page_titles": ["b", "a"]},
        {"user_id": 1, "user_name": "Ada", "page_count": None, "page_titles": None},
    ]
    reports.load(
        TOP_USERS,
        make_dataframe(spark, "stored_top_users", [WINDOW | user for user in users]),
    )
    assert written_response(TOP_USERS) == LABELS | {"top_users": users}


def test_empty_window_returns_empty_response(written_response):
    assert written_response(BOTS) == LABELS | {"statistics": []}
    assert written_response(HOURLY) == []


def test_index_paginates_user_pages(spark, large_cluster, tmp_path):
    writes = [
        write(i, created_at=after(seconds=-i), user_id=i % 3 and 7) for i in range(90)
    ]
    path = str(tmp_path / "index")
    build_index(make_dataframe(spark, "page_rows", writes), path)

    paginated_df = read_user_pages(spark, path, 7, after=2, limit=2)
    assert collect_sorted_rows(
        paginated_df, "page_number", "author_pages", "page_id"
    ) == [(3, 60, 86), (4, 60, 85)]
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(paginated_df)
    assert "EqualTo(user_id,7)" in get_physical_plan(paginated_df)
    assert read_user_pages(spark, path, 0).count() == 30


def test_empty_result_is_classified_as_not_found_for_every_endpoint(spark, tmp_path):
    cases = [
        ("domains", {}, "broken"),
        ("pages_by_user", {"user_id": 7}, "ok"),
        ("pages_by_user", {"user_id": 8}, "broken"),
        ("pages_by_user", {"user_id": 9}, "not_found"),
        ("pages_by_user", {"page_id": 1}, "invalid"),
        ("domain_count", {"domain": "a.example"}, "ok"),
        ("domain_count", {"domain": ""}, "not_found"),
        ("page_detail", {"page_id": 1}, "ok"),
        ("page_detail", {"page_id": 2}, "broken"),
        ("page_detail", {"page_id": 3}, "not_found"),
        ("active_users", {"start_time": START, "end_time": CLOCK}, "ok"),
        ("active_users", {"start_time": CLOCK, "end_time": START}, "not_found"),
        ("active_users", {"start_time": CLOCK, "end_time": CLOCK}, "not_found"),
        ("bot_stats", {}, "not_found"),
        (None, {}, "invalid"),
    ]
    requests = [
        make_request(endpoint, request_id, **params)
        for request_id, (endpoint, params, _) in enumerate(cases)
    ]
    writes = [write(0, 1, user_id=9), write(1), write(2, user_id=8, domain=None)]
    tables = save_tables(tmp_path, api_requests=requests, page_rows=writes)
    outcomes = collect_sorted_rows(
        queries.request_outcomes(spark, tables), "request_id", "outcome"
    )
    assert outcomes == [
        (request_id, outcome) for request_id, (*_, outcome) in enumerate(cases)
    ]


def test_as_of_count_excludes_later_writes(spark, tmp_path):
    writes = [
        write(1),
        write(2, written_at=after(1)),
        write(3, 1, written_at=after(2), domain="b"),
    ]
    request_times = [after(seconds=-1), START, after(1), after(2, seconds=-1), after(2)]
    requests = [
        make_request(
            "domain_count", request_id, domain="a.example", requested_at=timestamp
        )
        for request_id, timestamp in enumerate(request_times)
    ]
    tables = save_tables(tmp_path, api_requests=requests, page_rows=writes)
    counts = collect_sorted_rows(
        queries.count_domain_as_of(spark, tables), "request_id", "page_count"
    )
    assert counts == list(enumerate([0, 1, 2, 2, 1]))


def test_requests_before_first_run_of_window_are_counted_as_early(spark, tmp_path):
    request_times = [after(7, 9), CLOCK, after(7, 11), after(8)]
    requests = [
        make_request("top_users", request_id, requested_at=timestamp)
        for request_id, timestamp in enumerate(request_times)
    ]
    triggers = [{"trigger_id": 1, "fired_at": CLOCK, "cause": "hourly"}]
    tables = save_tables(tmp_path, api_requests=requests * 2, report_triggers=triggers)
    assert collect_sorted_rows(
        queries.early_report_requests(spark, tables).drop("time_end")
    ) == [
        (START, CLOCK, 3, 1),
        (after(1), None, 1, 1),
    ]


def test_active_users_filters_to_requested_hours_before_shuffle(spark, small_dir):
    plan_tree = get_physical_plan(queries.active_users(spark, small_dir)).split("\n\n")[
        0
    ]
    assert "LeftSemi" in plan_tree[plan_tree.rindex("WindowGroupLimit") :]
