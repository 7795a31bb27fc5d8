"""Tests for backfilling the event log from the feed."""

from unittest.mock import patch

import pytest

from pagetide.ingest.queries import refill_log_from_feed
from pagetide.ingest.refill import refill_log
from pagetide.sources.event_log import FolderLog
from pagetide.sources.files import Folder
from pagetide.streaming.batches import AVAILABLE_NOW
from pagetide.streaming.ingest import start_ingest
from tests import brute_force
from tests.builders import (
    Crash,
    add_file,
    make_event,
    make_dataframe,
    make_feed_line,
    record,
    save_tables,
)
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql


def test_missing_events_are_appended_once_and_ingested(
    spark, tmp_path, store, checkpoint
):
    # The second payload is deliberately truncated.
    log_records = [
        record(4, make_event(1), log_partition=2),
        record(7, make_event(2)[:-1], log_partition=2),
    ]
    add_file(tmp_path / "log", "log_records", log_records)
    events = [
        make_event(1),
        make_event(2),
        make_event(3),
        make_event(2, page_title="Mended"),
        make_event(5, meta__id=5),
    ]
    feed_df = make_dataframe(
        spark,
        "feed_lines",
        [make_feed_line(n, f"data: {text}") for n, text in enumerate(events)],
    )
    log = FolderLog(str(tmp_path / "log"))

    with patch.object(Folder, "rename", side_effect=Crash), pytest.raises(Crash):
        refill_log(feed_df, log)
    backfilled_rows = collect_sorted_rows(
        refill_log(feed_df, log), "log_partition", "log_offset", "event_id"
    )
    assert backfilled_rows == [(2, 8, "event-3"), (2, 9, "event-2")]
    assert refill_log(feed_df, log).isEmpty()
    assert collect_sorted_rows(log.read(spark), "log_offset") == [
        (4,),
        (7,),
        (8,),
        (9,),
    ]

    start_ingest(log, store, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
    assert collect_sorted_rows(store.pages(), "title") == [
        ("Mended",),
        ("Title 1",),
        ("Title 3",),
    ]


def test_empty_log_starts_at_partition_and_offset_zero(spark, tmp_path):
    data_dir = save_tables(
        tmp_path, feed_lines=[make_feed_line(9, f"data: {make_event()}")]
    )
    assert collect_sorted_rows(
        refill_log_from_feed(spark, data_dir), "log_partition", "log_offset"
    ) == [(0, 0)]


@pytest.fixture
def half_logged_dir(tmp_path, odd):
    return save_tables(
        tmp_path, feed_lines=odd["feed_lines"], log_records=odd["log_records"][::2]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "half_logged_dir"])
def test_backfilled_offsets_are_contiguous_in_arrival_order(
    spark, large_cluster, request, tables
):
    data_dir = request.getfixturevalue(tables)
    backfilled_df = refill_log_from_feed(spark, data_dir)
    events_df = backfilled_df.drop("log_partition", "log_offset")
    assert assert_matches_sql(events_df, data_dir, "events_missing_from_log") > 0

    max_offsets = run_sql(
        data_dir, "SELECT log_partition, max(log_offset) FROM log_records GROUP BY 1"
    )
    max_offsets = dict(row.values() for row in max_offsets.to_pylist())
    sorted_rows = backfilled_df.orderBy("received_at", "line_id").collect()
    for partition, rows in brute_force.group_by_key(
        sorted_rows, lambda row: row.log_partition
    ).items():
        assert [row.log_offset - max_offsets[partition] for row in rows] == list(
            range(1, len(rows) + 1)
        )
