"""Tests for the analytics queries against hand-computed results on a small dataset."""

import pytest

from pagetide.catalog import QUERIES
from tests.builders import ABSENT, START, after, make_event, record, save_tables, write
from tests.compare import assert_same_rows, run_concurrently

A, B = "a.example", "b.example"
LATER = after(hours=6)
FIRST_DAY, NEXT_DAY = START.date(), LATER.date()

# Ada creates five pages on A within a minute; the first is written twice. Six hours later, after
# midnight, she creates one on B under a new user name while a bot reuses an existing title on A.
WRITES = [
    write(0, 1, domain=B, user_id=9),
    *(write(n, created_at=after(seconds=10 * n - 10)) for n in range(1, 6)),
    write(6, created_at=LATER, domain=B, user_name="Bo", batch_id=3),
    write(
        7, created_at=LATER, user_id=8, is_bot=True, title="Title 1", user_name="Bot"
    ),
]
BURST_END = after(seconds=40)

# Two pages created by Ada, one by a bot and one by an anonymous user.
EVENTS = [
    make_event(
        1,
        comment="#Tidy (#tidy) x#no #1st",
        rev_len=10,
        performer__user_groups=["*", "*"],
    ),
    make_event(2, rev_len=30, performer__user_registration_dt="2025-03-28T19:00:00Z"),
    make_event(
        3,
        performer__user_id=8,
        performer__user_is_bot=True,
        comment="#tidy",
        page_namespace=4,
    ),
    make_event(4, performer__user_id=ABSENT),
]

EXPECTED = {
    "domain_overview": [
        (A, 6, 1, 0, 1 / 6, 6 / 7, 2, START, LATER, 7, 5),
        (B, 1, 0, 0, 0.0, 1 / 7, 1, LATER, LATER, 7, 1),
    ],
    "window_domain_trends": [
        *((after(h), after(h + 6), A, 5, 0.0, 1, 0, None) for h in range(-5, 1)),
        *((after(h), after(h + 6), A, 1, 1.0, 1, 5, 0.2) for h in range(1, 7)),
        *((after(h), after(h + 6), B, 1, 0.0, 1, 0, None) for h in range(1, 7)),
    ],
    "daily_creation_totals": [
        ("day_domain", FIRST_DAY, A, 5, 0, 1),
        ("day_domain", NEXT_DAY, A, 1, 1, 1),
        ("day_domain", NEXT_DAY, B, 1, 0, 1),
        ("day", FIRST_DAY, None, 5, 0, 1),
        ("day", NEXT_DAY, None, 2, 1, 2),
        ("domain", None, A, 6, 1, 2),
        ("domain", None, B, 1, 0, 1),
        ("all", None, None, 7, 1, 2),
    ],
    "top_authors_per_domain": [
        (FIRST_DAY, A, 1, 7, "Ada", 5, 1.0),
        (NEXT_DAY, B, 1, 7, "Bo", 1, 1.0),
    ],
    "domain_hour_spikes": [(START, A, 5, 0, 0, 1, 7)],
    "domain_silences": [
        ("domain", A, BURST_END, LATER, 5),
        ("feed", None, BURST_END, LATER, 5),
    ],
    "author_overview": [
        (7, "Bo", 6, 0, 2, A, 2, START, LATER, 1),
        (8, "Bot", 1, 1, 1, A, 1, LATER, LATER, 2),
    ],
    "user_name_history": [
        (7, 1, "Ada", START, BURST_END, 5, False),
        (7, 2, "Bo", LATER, LATER, 1, True),
        (8, 1, "Bot", LATER, LATER, 1, True),
    ],
    "top_user_streaks": [
        (7, after(-5), LATER, 12, 1, 5),
        (8, after(1), LATER, 6, 2, 1),
    ],
    "top_user_pages": [
        *(
            (
                after(h),
                after(h + 6),
                7,
                1,
                5,
                after(seconds=10 * n - 10),
                n,
                A,
                f"Title {n}",
            )
            for h in range(-5, 1)
            for n in range(1, 6)
        ),
        *(
            (after(h), after(h + 6), 7, 1, 1, LATER, 6, B, "Title 6")
            for h in range(1, 7)
        ),
        *(
            (after(h), after(h + 6), 8, 2, 1, LATER, 7, A, "Title 1")
            for h in range(1, 7)
        ),
    ],
    "unflagged_fast_authors": [(7, 5, START, 6)],
    "author_retention": [
        (FIRST_DAY, 0, 1, 5, 1, 1.0),
        (FIRST_DAY, 1, 1, 1, 1, 1.0),
        (NEXT_DAY, 0, 1, 1, 1, 1.0),
    ],
    "recreated_titles": [(A, "Title 1", 2, 2, START, 7, LATER, 8)],
    "domain_author_overlap": [(A, B, 1, 1, 1, 1.0)],
    "namespace_breakdown": [(A, None, 2, 0, 0, 40, 10), (A, 4, 1, 0, 1, None, None)],
    "user_group_activity": [(A, "*", 1, 1, 0), (A, None, 2, 2, 1)],
    "account_age_profile": [(A, "day", 1, 1, 1 / 3), (A, "unknown", 2, 2, 2 / 3)],
    "comment_tag_usage": [("tidy", 2, 2, 1, 1)],
    "anonymous_creation_share": [(FIRST_DAY, A, 4, 1, 0.25)],
    # The page on B arrives in batch 3, so the next two writes are nearly six hours late.
    "watermark_loss_profile": [
        *(
            (FIRST_DAY, allowed_lateness, 6, 2, 1 / 3)
            for allowed_lateness in (1, 10, 60)
        ),
        *((FIRST_DAY, allowed_lateness, 6, 0, 0.0) for allowed_lateness in (360, 1440)),
        *(
            (NEXT_DAY, allowed_lateness, 2, 0, 0.0)
            for allowed_lateness in (1, 10, 60, 360, 1440)
        ),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    records = [record(offset, payload) for offset, payload in enumerate(EVENTS)]
    data_dir = save_tables(
        tmp_path_factory.mktemp("by-hand"), page_rows=WRITES, log_records=records
    )
    return run_concurrently(
        EXPECTED, lambda name: QUERIES[name](spark, data_dir).collect()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_result(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
