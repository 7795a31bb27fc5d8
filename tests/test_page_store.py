"""Tests for page store write precedence and for compaction preserving the current pages."""

import pytest
from pyspark.sql import functions as F

from pagetide.ingest.events import accepted_events
from pagetide.schemas import PAGE_COLUMNS, SITE_PAGE_KEY
from pagetide.store.page_store import PageStore
from pagetide.store.pages import read_pages
from pagetide.store.queries import current_pages
from tests.builders import (
    START,
    Crash,
    after,
    crashing,
    make_event,
    make_dataframe,
    record,
    write,
)
from tests.compare import get_physical_plan, collect_sorted_rows

OPEN_HOUR = after(hours=5)
CLOSED_DAY = START.date()
OPEN_DAY = OPEN_HOUR.date()


@pytest.fixture
def filled(spark, store):
    """Return a store with two versions of one page per day and every write duplicated by a replay."""
    writes = [
        write(1, 1),
        write(2, 1, title=None),
        write(3, 2, OPEN_HOUR),
        write(4, 2, OPEN_HOUR),
    ]
    for _ in range(2):
        store.load(make_dataframe(spark, "page_rows", writes))
    return store


def upsert(store, *records):
    store.upsert(accepted_events(make_dataframe(store.spark, "log_records", records)))


def test_keeps_latest_log_record_regardless_of_write_order(spark, store):
    upsert(store, record(2, make_event(page_title="Later")))
    upsert(store, record(1, make_event(page_title="Earlier")))
    store.load(
        make_dataframe(spark, "page_rows", [write(99, 1, written_at=after(hours=99))])
    )
    assert collect_sorted_rows(store.pages(), "title") == [("Later",)]


def test_page_ids_collide_across_sites_unless_key_includes_site(spark, tmp_path):
    store = PageStore(spark, str(tmp_path))
    upsert(store, record(1, make_event()), record(2, make_event(meta__domain=None)))
    assert collect_sorted_rows(store.pages(), "domain") == [(None,)]
    site_keyed_store = PageStore(spark, str(tmp_path), SITE_PAGE_KEY)
    assert collect_sorted_rows(site_keyed_store.pages(), "domain") == [
        (None,),
        ("a.example",),
    ]


def test_latest_import_takes_precedence(spark, store):
    store.load(make_dataframe(spark, "page_rows", [write(99, 1, title="Loaded")]))
    for title in ("First", "Second", "Again"):
        page_df = make_dataframe(spark, "page_rows", [write(1, title=title)]).select(
            *PAGE_COLUMNS
        )
        store.import_pages(page_df)
        assert collect_sorted_rows(store.pages(), "title") == [(title,)]


def test_compacted_days_are_read_without_a_shuffle(filled):
    assert "Exchange" in get_physical_plan(filled.pages([START]))
    filled.compact(before=OPEN_DAY)
    assert "Exchange" not in get_physical_plan(filled.pages([START]))
    assert collect_sorted_rows(filled.pages([START, OPEN_HOUR]), "write_id") == [
        (2,),
        (4,),
    ]


def test_day_compacted_by_site_key_is_still_deduplicated_by_default_key(
    spark, tmp_path
):
    site_keyed_store = PageStore(spark, str(tmp_path), SITE_PAGE_KEY)
    upsert(
        site_keyed_store,
        record(1, make_event()),
        record(2, make_event(meta__domain="b.example")),
    )
    site_keyed_store.compact(before=OPEN_DAY)
    assert collect_sorted_rows(PageStore(spark, str(tmp_path)).pages(), "domain") == [
        ("b.example",)
    ]


def test_filtered_read_excludes_superseded_versions(spark, store):
    writes = [write(1, 1), write(2, 1, user_id=8), write(3, 2, user_id=8), write(4, 2)]
    store.load(make_dataframe(spark, "page_rows", writes))
    assert collect_sorted_rows(
        store.pages_where(F.col("user_id") == 7), "write_id"
    ) == [(4,)]


def test_compaction_writes_one_file_per_closed_day_and_skips_open_days(filled):
    pages_before = collect_sorted_rows(filled.pages())
    open_day_files = filled.writes.read([OPEN_DAY]).inputFiles()
    assert filled.compact(before=OPEN_DAY) == [CLOSED_DAY]

    assert collect_sorted_rows(filled.pages()) == pages_before
    assert collect_sorted_rows(filled.writes.read(), "write_id") == [
        (2,),
        (3,),
        (3,),
        (4,),
        (4,),
    ]
    assert len(filled.writes.read([CLOSED_DAY]).inputFiles()) == 1
    assert filled.writes.read([OPEN_DAY]).inputFiles() == open_day_files


def test_day_is_recompacted_only_after_late_write(filled):
    filled.compact(before=OPEN_DAY)
    assert filled.compact(before=OPEN_DAY) == []
    upsert(filled, record(1, make_event(page_title="Late")))
    assert filled.compact(before=OPEN_DAY) == [CLOSED_DAY]
    assert collect_sorted_rows(filled.writes.read([CLOSED_DAY]), "title") == [("Late",)]


def test_compaction_merges_quarantine_files(spark, store):
    for offset in range(2):
        invalid_df = make_dataframe(spark, "log_records", [record(offset, None)])
        store.quarantine.append(store.quarantine.padded(invalid_df))
    store.compact(before=OPEN_DAY)
    assert collect_sorted_rows(store.quarantine.read(), "log_offset") == [(0,), (1,)]
    assert len(store.quarantine.read().inputFiles()) == 1


def test_crash_during_compaction_causes_no_data_loss(filled):
    writes_before = collect_sorted_rows(filled.writes.read())
    with crashing("pages"), pytest.raises(Crash):
        filled.compact(before=OPEN_DAY)
    assert collect_sorted_rows(filled.writes.read()) == writes_before
    assert filled.compact(before=OPEN_DAY) == [CLOSED_DAY]


def test_deduplication_preserves_column_pruning(spark, small_dir):
    plan = get_physical_plan(read_pages(spark, small_dir).select("domain"))
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert (
        "domain" in read_schema
        and "title" not in read_schema
        and "user_name" not in read_schema
    )


def test_current_pages_with_write_counts_uses_single_scan(spark, small_dir):
    assert get_physical_plan(current_pages(spark, small_dir)).count("ReadSchema") == 1
