"""Tests for the batch ingest jobs. The malformed payloads are synthetic."""

import json
from unittest.mock import patch

import pytest

from pagetide.ingest import queries, republish
from pagetide.ingest.archive import archive_events, parse_full_events, open_archive
from pagetide.ingest.events import accepted_events, validate_records
from pagetide.ingest.intake import quarantine_invalid_records
from pagetide.ingest.log_health import offset_gaps
from pagetide.ingest.merge import merge_backlog
from pagetide.ingest.schema_drift import profile_fields
from pagetide.schemas import PAGE_COLUMNS
from pagetide.sources.inputs import read_table
from tests import brute_force
from tests.builders import (
    ABSENT,
    START,
    Crash,
    after,
    crashing,
    make_event,
    make_dataframe,
    record,
    write,
)
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    reference_sql_rows,
)

REJECTION_CASES = [
    (None, "bad_json"),
    ("", "bad_json"),
    (f"[{make_event()}]", "bad_json"),
    (make_event()[:-1], "bad_json"),
    (make_event() + make_event(), "bad_json"),
    (make_event().encode().replace(b"Ada", b"\xff"), "bad_json"),
    ("{}", "no_user"),
    (make_event(performer__user_id=ABSENT), "no_user"),
    (make_event("x9", "soon", performer__user_id=2**63), "no_user"),
    (make_event("x9", "2025-02-30T10:00:00Z"), "bad_timestamp"),
    (make_event(time="9999-12-31T23:00:00-05:00"), "bad_timestamp"),
    (make_event("x9"), "bad_page_id"),
    (make_event(1.5), "bad_page_id"),
    (make_event(meta__domain=None), "null_domain"),
    (make_event("12", performer__user_id=0, meta__domain=""), None),
    (make_event(performer__user_is_bot="yes"), None),
]


def make_log_records_df(spark, *payloads):
    return make_dataframe(
        spark, "log_records", [record(*entry) for entry in enumerate(payloads)]
    )


def test_flattens_event_with_utc_timestamp_and_unchanged_text(spark):
    title = ' Café\t"\U0001f600" '
    payload = make_event(
        "5", "2025-03-29T01:40:00+05:30", page_title=title, performer__user_text=1984
    )
    assert collect_sorted_rows(
        accepted_events(make_log_records_df(spark, payload)), *PAGE_COLUMNS
    ) == [
        (5, "event-5", 7, "a.example", title, "1984", False, after(minutes=10), START)
    ]


def test_validation_reports_first_matching_reason(spark):
    payloads, reasons = zip(*REJECTION_CASES, strict=True)
    validated_df = validate_records(make_log_records_df(spark, *payloads))
    assert collect_sorted_rows(validated_df, "log_offset", "reason") == list(
        enumerate(reasons)
    )
    accepted_reasons = {
        reason
        for (reason,) in collect_sorted_rows(
            validated_df.where("NOT rejected"), "reason"
        )
    }
    assert accepted_reasons == {None, "null_domain"}


def test_edge_case_values_do_not_corrupt_other_fields(spark):
    values = [
        "1e999",
        "9" * 60,
        '"\\ud800"',
        "[" * 200 + "]" * 200,
        '{"a":{"b":1,"b":2},"c":3}',
    ]
    payloads = [
        make_event(**{path: "?"}).replace('"?"', value)
        for path in (
            "meta__id",
            "page_title",
            "performer__user_is_bot",
            "meta__unknown",
        )
        for value in values
    ]
    records_df = make_log_records_df(spark, *payloads)
    pages = collect_sorted_rows(
        accepted_events(records_df), "page_id", "user_id", "domain", "created_at"
    )
    assert pages == [(1, 7, "a.example", START)] * len(payloads)
    assert profile_fields(records_df).where(
        "field_path = 'page_id'"
    ).first().records == len(payloads)


def test_filters_do_not_reparse_payload(spark, small_dir):
    events_df = accepted_events(read_table(spark, small_dir, "log_records")).where(
        "is_bot"
    )
    assert (
        get_physical_plan(events_df.select("title")).count(
            "from_json(StructField(items"
        )
        == 1
    )


def test_quarantine_is_idempotent_and_preserves_raw_payloads(spark, store):
    records_df = make_log_records_df(spark, b"{\xff", make_event(), None)
    for _ in range(2):
        quarantine_invalid_records(records_df, store.quarantine)
    assert collect_sorted_rows(store.quarantine.read(), "log_offset", "payload") == [
        (0, b"{\xff"),
        (2, None),
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_merge_can_be_retried(spark, odd_dir, store, after_commit):
    records_df = read_table(spark, odd_dir, "log_records")
    store.load(read_table(spark, odd_dir, "page_rows"))
    with crashing("pages", after_commit), pytest.raises(Crash):
        merge_backlog(records_df, store)
    actions = {
        action
        for (action,) in collect_sorted_rows(merge_backlog(records_df, store), "action")
    }

    assert (actions == {"kept", "unchanged"}) == after_commit
    merged_rows = reference_sql_rows(odd_dir, "merge_log_into_store")
    expected = [[page[name] for name in PAGE_COLUMNS] for page in merged_rows]
    assert_same_rows(collect_sorted_rows(store.pages(), *PAGE_COLUMNS), expected)
    assert store.quarantine.read().count() == len(
        reference_sql_rows(odd_dir, "ingest_quarantine")
    )


def test_archive_rerun_appends_only_new_records(spark, tmp_path):
    archive = open_archive(spark, str(tmp_path))
    first_batch = [
        record(0, make_event(performer__user_groups=["*", "*"])),
        record(1, "[]"),
    ]
    for records in (
        first_batch,
        first_batch,
        [*first_batch, record(2, "{}", logged_at=after(hours=9))],
    ):
        archive_events(make_dataframe(spark, "log_records", records), archive)
    archived_rows = collect_sorted_rows(
        archive.read(), "log_offset", "event.performer.user_groups"
    )
    assert archived_rows == [(0, ["*", "*"]), (2, None)]
    assert archive.days() == [START.date(), after(hours=9).date()]


def test_detects_offset_gaps_within_and_between_blocks(spark):
    offsets = [2, 3, 4, 5, 8, 10, 11, 12, 13, 14, 15, 41]
    records_df = make_dataframe(
        spark, "log_records", [record(offset, None) for offset in offsets]
    )
    assert collect_sorted_rows(offset_gaps(records_df, block_offsets=4)) == [
        (
            0,
            first,
            last,
            last - first + 1,
            after(seconds=first - 1),
            after(seconds=last + 1),
        )
        for first, last in [(6, 7), (9, 9), (16, 40)]
    ]


def test_field_profile_counts_each_record_once_per_path_and_type(spark):
    records_df = make_log_records_df(
        spark, '{"a":{"b":1},"a.b":2}', '{"a":null,"A":[{"x":1}],"A":[]}', "[{}]"
    )
    assert collect_sorted_rows(
        profile_fields(records_df), "field_path", "json_type", "records"
    ) == [
        ("A", "array", 1),
        ("a", "null", 1),
        ("a", "object", 1),
        ("a.b", "number", 1),
    ]


def test_republished_messages_match_source_pages(spark, odd_dir):
    def drop_nulls(**fields):
        return {name: value for name, value in fields.items() if value is not None}

    published_rows = collect_sorted_rows(
        queries.republish_pages_as_events(spark, odd_dir)
    )
    for row, page in zip(published_rows, brute_force.pages(odd_dir), strict=True):
        iso_timestamp = f"{page['created_at'].isoformat()}Z"
        assert row[:3] == (page["created_at"], page["page_id"], iso_timestamp)
        assert json.loads(row[3]) == drop_nulls(
            rev_timestamp=iso_timestamp,
            page_id=page["page_id"],
            page_title=page["title"],
            meta=drop_nulls(domain=page["domain"], id=page["event_id"]),
            performer=drop_nulls(
                user_id=page["user_id"],
                user_text=page["user_name"],
                user_is_bot=page["is_bot"],
            ),
        )


def test_republish_raises_on_round_trip_mismatch(spark, tmp_path):
    mismatched_df = republish.as_messages(
        make_dataframe(spark, "page_rows", [write(1, title="Other")])
    )
    with (
        patch.object(republish, "as_messages", return_value=mismatched_df),
        pytest.raises(RuntimeError, match="do not give back"),
    ):
        republish.republish(
            make_dataframe(spark, "page_rows", [write(1)]), str(tmp_path / "events")
        )


def test_archive_nulls_objects_arrays_and_booleans_in_string_fields(spark):
    values = [[1, 2], {"a": 1}, True, "[1,2]", "true", 15]
    events = [make_event(meta__domain=value, **{"$schema": value}) for value in values]
    parsed_df = parse_full_events(
        make_dataframe(spark, "log_records", map(record, range(6), events))
    )
    actual = collect_sorted_rows(
        parsed_df, "log_offset", "event.meta.domain", "event.$schema"
    )
    expected = [None, None, None, "[1,2]", "true", "15"]
    assert actual == [(offset, text, text) for offset, text in enumerate(expected)]
