"""Tests for the hourly report loop, standalone and running concurrently with ingestion."""

import logging
import threading
import time
from unittest.mock import Mock

from pagetide.reports.runs import REPORTS
from pagetide.reports.windows import windows_due_between
from pagetide.sources.event_log import FolderLog
from pagetide.streaming.batches import AVAILABLE_NOW
from pagetide.streaming.ingest import start_ingest
from pagetide.streaming.queries import live_ingest_with_reports
from pagetide.streaming.report_loop import ReportLoop, run_ingest_with_reports
from tests.builders import (
    CLOCK,
    START,
    Crash,
    add_file,
    after,
    crashing,
    make_event,
    make_dataframe,
    record,
    save_tables,
    write,
)
from tests.compare import collect_sorted_rows


def test_failed_run_is_retried_on_next_tick(spark, store, reports):
    store.load(
        make_dataframe(
            spark, "page_rows", [write(1, created_at=after(hours=1), is_bot=True)]
        )
    )
    clock = Mock(return_value=CLOCK)
    loop = ReportLoop(store, reports, clock)
    with crashing("hourly"):
        loop.tick()
    clock.return_value = after(hours=8)
    loop.tick()
    version = reports.bots.version()
    loop.tick()

    assert loop.failures == 1
    assert collect_sorted_rows(reports.bots.read(), "time_start") == [
        (START,),
        (after(hours=1),),
    ]
    assert reports.bots.version() == version


def test_timer_continues_after_failures(store, reports, checkpoint):
    loop = ReportLoop(store, reports)
    third_tick = threading.Event()

    def failing_clock():
        if loop.failures == 2:
            third_tick.set()
        raise Crash

    loop.clock = failing_clock
    timer_query = loop.start(checkpoint, every="100 milliseconds")
    try:
        assert third_tick.wait(timeout=60)
    finally:
        timer_query.stop()


def test_reports_include_concurrently_ingested_pages(
    tmp_path, store, reports, checkpoint
):
    add_file(
        tmp_path / "log", "log_records", [record(0, make_event(), logged_at=CLOCK)]
    )
    log = FolderLog(str(tmp_path / "log"))
    run_ingest_with_reports(
        lambda: start_ingest(log, store, f"{checkpoint}/ingest", trigger=AVAILABLE_NOW),
        ReportLoop(store, reports, store.last_write),
        f"{checkpoint}/reports",
        every="1 second",
    )
    assert collect_sorted_rows(reports.hourly.read()) == [(START, "a.example", 1)]
    assert not store.spark.streams.active


def test_failed_run_is_retried_without_stopping_ingest(
    tmp_path, store, reports, checkpoint
):
    add_file(
        tmp_path / "log", "log_records", [record(0, make_event(), logged_at=CLOCK)]
    )
    loop = ReportLoop(store, reports, store.logged_until)

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    ingest_query = start_ingest(
        FolderLog(str(tmp_path / "log")), store, f"{checkpoint}/ingest"
    )
    try:
        with crashing("hourly"):
            loop.start(f"{checkpoint}/reports", every="100 milliseconds")
            wait_until(lambda: loop.failures)
        wait_until(lambda: reports.runs().count() == len(REPORTS))
        assert ingest_query.isActive
    finally:
        for query in store.spark.streams.active:
            query.stop()
    assert collect_sorted_rows(reports.hourly.read()) == [(START, "a.example", 1)]


def test_all_windows_due_during_ingest_are_reported(spark, tmp_path):
    end = after(hours=10)
    tables = save_tables(
        tmp_path,
        page_rows=[write(1, written_at=CLOCK)],
        log_records=[record(0, make_event(2, after(hours=8)), logged_at=end)],
    )
    runs_df = live_ingest_with_reports(spark, tables)
    expected_runs = [
        (report, start)
        for report in REPORTS
        for start in windows_due_between(CLOCK, end)
    ]
    assert collect_sorted_rows(runs_df, "report", "time_start") == sorted(expected_runs)
    nonempty_runs_df = runs_df.where("report = 'top_users' AND page_count = 1")
    assert collect_sorted_rows(nonempty_runs_df, "time_start") == [
        (START,),
        (after(hours=3),),
    ]


def test_high_volume_hour_is_merged_into_one_batch_after_initial_batch(
    spark, tmp_path, caplog
):
    peak_records = [
        record(page_id, make_event(page_id), logged_at=after(hours=1))
        for page_id in range(1, 5000)
    ]
    tables = save_tables(
        tmp_path,
        log_records=[*peak_records, record(5000, make_event(5000), logged_at=CLOCK)],
    )
    with caplog.at_level(logging.INFO, "pagetide.streaming.ingest"):
        runs_df = live_ingest_with_reports(spark, tables)
    assert [message for message in caplog.messages if message.startswith("batch")] == [
        "batch 0: 1000 records, 1000 stored, 0 rejected",
        "batch 1: 4000 records, 4000 stored, 0 rejected",
    ]
    assert (START, 5000) in collect_sorted_rows(
        runs_df.where("report = 'hourly'"), "time_start", "page_count"
    )
