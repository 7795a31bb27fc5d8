"""Tests for nested lookup responses and their JSON bodies."""

import json

import pytest

from pagetide.operators.skew import TASK_ROWS_SETTING
from pagetide.serving.lookup_responses import resolve_lookups, write_json_bodies
from pagetide.session import with_settings
from tests.builders import START, after, make_dataframe, make_request, write
from tests.compare import collect_sorted_rows, count_shuffled_rows


def test_bodies_are_unwrapped_json_with_naive_timestamps_and_explicit_nulls(
    spark, tmp_path
):
    writes = [
        write(1, is_bot=None),
        write(2, created_at=after(seconds=0.25), title=None),
    ]
    requests = [
        make_request("domains", 1),
        make_request("domains", 2, user_id=5),
        make_request("pages_by_user", 3, user_id=7),
        make_request("pages_by_user", 4, user_id=8),
        make_request("pages_by_user", 5),
        make_request("domain_count", 6, domain="a.example"),
        make_request("domain_count", 7, domain="A.example"),
        make_request("page_detail", 8, page_id=1),
        make_request("page_detail", 9, page_id=3),
        make_request("active_users", 10, start_time=START, end_time=START),
        make_request("top_users", 11),
    ]
    input_dfs = make_dataframe(spark, "api_requests", requests), make_dataframe(
        spark, "page_rows", writes
    )
    write_json_bodies(resolve_lookups(*input_dfs), str(tmp_path / "bodies"))
    bodies_df = spark.read.json(str(tmp_path / "bodies"))
    sorted_rows = bodies_df.orderBy(
        "endpoint", "user_id", "domain", "page_id"
    ).collect()

    page = {"page_id": 1, "title": "Title 1", "domain": "a.example"}
    page["timestamp"] = "2025-03-28T20:00:00"
    assert [json.loads(row.body) for row in sorted_rows] == [
        [{"user_id": 7, "user_name": "Ada", "page_count": 1}],
        0,
        2,
        ["a.example"],
        page | {"is_bot": None, "user_id": 7, "user_name": "Ada"},
        {"detail": "Page not found"},
        [
            page,
            page
            | {"page_id": 2, "title": None, "timestamp": "2025-03-28T20:00:00.250000"},
        ],
        [],
    ]


def test_store_is_shuffled_once_for_all_lookups(spark):
    pages = [write(n) for n in range(3000)]
    updates = [
        write(5000, 0, user_id=8, domain=None, title=None),
        write(5001, 1, user_name=None),
    ]
    requests = [
        make_request("domain_count", 1, domain="a.example"),
        make_request("pages_by_user", 2, user_id=8),
        make_request("active_users", 3, start_time=START, end_time=START),
    ]
    writes_df = make_dataframe(spark, "page_rows", updates + pages + updates)
    rows = []

    def collect_responses():
        rows.extend(
            resolve_lookups(
                make_dataframe(spark, "api_requests", requests * 2), writes_df
            ).collect()
        )

    assert (
        len(pages) <= count_shuffled_rows(spark, collect_responses) < 1.2 * len(pages)
    )
    active_users, domain_count, pages_by_user = sorted(
        rows, key=lambda row: row.endpoint
    )
    assert active_users.users == [(7, "Ada", 2998), (8, "Ada", 1)]
    assert domain_count.page_count == 2999
    assert pages_by_user.pages == [(0, None, None, START)]


@pytest.mark.parametrize(("task_rows", "shuffles"), [("10000", 2), ("1", 3)])
def test_list_response_avoids_unnecessary_shuffles(spark, task_rows, shuffles):
    writes_df = make_dataframe(spark, "page_rows", [write(n) for n in range(3000)])
    requests_df = make_dataframe(
        spark, "api_requests", [make_request("pages_by_user", 1, user_id=7)]
    )
    with with_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        shuffled_row_count = count_shuffled_rows(
            spark, lambda: resolve_lookups(requests_df, writes_df).collect()
        )
    # One shuffle deduplicates the pages and one numbers them; a skewed list needs a third to split it.
    assert shuffled_row_count // 3000 == shuffles


def test_unmatched_lookups_return_one_empty_part(spark):
    writes_df = make_dataframe(
        spark, "page_rows", [write(1, domain=None, user_name=None, user_id=None)] * 2
    )
    requests = [
        make_request("domains", 1),
        make_request("pages_by_user", 2, user_id=8),
        make_request("pages_by_user", 3),
        make_request("active_users", 4, start_time=START, end_time=START),
        make_request("active_users", 5, start_time=after(hours=1), end_time=START),
    ]
    responses_df = resolve_lookups(
        make_dataframe(spark, "api_requests", requests * 2), writes_df
    )
    assert collect_sorted_rows(
        responses_df, "endpoint", "part_number", "domains", "pages", "users"
    ) == [
        *[("active_users", 1, None, None, [])] * 2,
        ("domains", 1, [], None, None),
        ("pages_by_user", 1, None, [], None),
    ]


def test_long_list_is_paginated_into_parts_of_1000(spark, large_cluster):
    writes_df = make_dataframe(
        spark, "page_rows", [write(n, n, after(seconds=-n)) for n in range(2001)]
    )
    requests_df = make_dataframe(
        spark, "api_requests", [make_request("pages_by_user", 1, user_id=7)]
    )
    parts = collect_sorted_rows(
        resolve_lookups(requests_df, writes_df), "part_number", "pages.page_id"
    )
    ids_oldest_first = list(reversed(range(2001)))
    assert parts == [
        (1, ids_oldest_first[:1000]),
        (2, ids_oldest_first[1000:2000]),
        (3, [0]),
    ]
