"""Tests for report job output, failure recovery and idempotency."""

from datetime import datetime

import pytest

from pagetide.reports import refresh, runs
from pagetide.reports.definitions import hourly_stats, top_users, without_titles
from pagetide.reports.queries import backfill_top_users
from pagetide.reports.report_store import BOTS, HOURLY, TOP_USERS, ReportStore
from pagetide.reports.windows import assign_windows, window_due_at
from pagetide.session import with_settings
from pagetide.sources.inputs import literal_rows, read_table
from pagetide.store.pages import get_current_pages
from tests.builders import CLOCK, START, Crash, after, crashing, make_dataframe, write
from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows

END = after(hours=6)
SUMMARY_COLUMNS = ("report", "time_start", "rows_written", "page_count")


@pytest.fixture
def pages(spark):
    writes = [
        write(1, created_at=after(seconds=-1)),
        write(2, title="b", is_bot=True),
        write(3, created_at=after(hours=5), title="B", is_bot=None),
        write(4, created_at=after(hours=6, seconds=-1), title=None, user_name="Bo"),
        write(5, user_id=0, domain=None, is_bot=True),
        write(6, created_at=END),
    ]
    return make_dataframe(spark, "page_rows", writes)


def collect_report_rows(reports):
    return {name: collect_sorted_rows(reports.read(name)) for name in runs.REPORTS}


def get_report_versions(reports):
    return {name: reports.table(name).version() for name in runs.REPORTS}


def test_due_window_ends_one_hour_before_current_hour():
    assert window_due_at(CLOCK) == window_due_at(datetime(2025, 3, 29, 3)) == START
    assert window_due_at(datetime(2025, 3, 29, 2, 59, 59)) == after(hours=-1)


def test_hourly_run_recovers_from_crash_between_writes(pages, reports):
    with crashing(BOTS), pytest.raises(Crash):
        runs.run_hourly(pages, reports, CLOCK)
    summary_df = runs.run_hourly(pages, reports, CLOCK)

    assert collect_report_rows(reports) == {
        HOURLY: [(START, "a.example", 1), (after(hours=5), "a.example", 2)],
        BOTS: [(START, END, "a.example", 1)],
        TOP_USERS: [
            (START, END, 0, 2, "Ada", 1, ["Title 5"]),
            (START, END, 7, 1, "Bo", 3, ["B", "b"]),
        ],
    }
    expected = [(BOTS, START, 1, 1), (HOURLY, START, 2, 3), (TOP_USERS, START, 2, 4)]
    assert (
        collect_sorted_rows(summary_df, *SUMMARY_COLUMNS)
        == collect_sorted_rows(reports.runs(), *SUMMARY_COLUMNS)
        == expected
    )


def test_top_users_breaks_tie_at_limit_by_lowest_user_id(spark):
    writes = [write(i, user_id=min(i, 21)) for i in range(23)]
    top_users_df = without_titles(
        top_users(assign_windows(make_dataframe(spark, "page_rows", writes), [START]))
    )
    assert collect_sorted_rows(top_users_df, "user_rank", "user_id") == list(
        enumerate([21, *range(19)], start=1)
    )


def test_titles_are_stored_without_collect_list(pages, reports):
    assert "collect_list" not in get_physical_plan(
        runs.compute_report(TOP_USERS, pages)
    )
    runs.run_hourly(pages, reports, CLOCK)
    stored_df = reports.top_users.read().where("user_id = 7")
    assert collect_sorted_rows(stored_df, "title", "page_titles") == [
        (None, []),
        ("B", None),
        ("b", None),
    ]


def test_top_users_backfill_evaluates_input_once(spark, large_cluster, pages, reports):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    runs.backfill(pages.mapInArrow(count_rows, pages.schema), reports, [TOP_USERS])
    assert rows_processed.value == 6


def test_daily_partition_file_count_is_independent_of_task_count(spark, reports):
    rows = [(START, f"site-{i}", 1) for i in range(100)]
    reports.hourly.replace_all(
        literal_rows(spark, reports.hourly.schema, rows).repartition(32)
    )
    assert len(reports.hourly.read().inputFiles()) == 1


def test_top_users_matches_sql_with_aqe_disabled(spark, odd_dir):
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_matches_sql(
            backfill_top_users(spark, odd_dir), odd_dir, "backfill_top_users"
        )


def test_run_if_missing_reruns_partial_window_and_skips_completed_window(
    pages, reports
):
    with crashing(TOP_USERS), pytest.raises(Crash):
        runs.run_hourly(pages, reports, CLOCK)
    assert runs.run_if_missing(pages, reports, [START]).count() == 3
    versions_before = get_report_versions(reports)
    assert runs.run_if_missing(pages, reports, [START]).count() == 0
    assert get_report_versions(reports) == versions_before


def test_catch_up_skips_completed_runs_and_records_empty_windows(pages, reports):
    empty_window = after(hours=50)
    report_names = [BOTS, TOP_USERS]
    with crashing(BOTS), pytest.raises(Crash):
        runs.catch_up(pages, reports, [START, empty_window], report_names)
    resumed_runs_df = runs.catch_up(pages, reports, [START, empty_window], report_names)

    assert collect_sorted_rows(resumed_runs_df, *SUMMARY_COLUMNS) == [
        (BOTS, START, 1, 1),
        (BOTS, empty_window, 0, 0),
    ]
    assert reports.runs().count() == 4
    assert runs.find_missing_windows(reports, report_names, [START, empty_window]) == {
        BOTS: set(),
        TOP_USERS: set(),
    }


def test_backfill_overwrites_existing_rows(pages, reports):
    runs.backfill(pages, reports, [BOTS])
    assert reports.bots.read().count() == 6
    runs.backfill(pages.where("page_id != 2"), reports, [BOTS])
    assert reports.bots.read().count() == 0


def test_sync_matches_backfill_and_skips_unaffected_partitions(
    spark, tmp_path, pages, store
):
    synced, rebuilt = (
        ReportStore(spark, str(tmp_path / name)) for name in ("synced", "rebuilt")
    )
    unaffected_time = after(hours=100)
    store.load(
        pages.union(
            make_dataframe(spark, "page_rows", [write(7, created_at=unaffected_time)])
        )
    )
    runs.sync_with_store(store, synced)
    unaffected_files = synced.top_users.read([unaffected_time.date()]).inputFiles()

    store.load(
        make_dataframe(spark, "page_rows", [write(8, 2, domain="b.example", user_id=9)])
    )
    with crashing(BOTS), pytest.raises(Crash):
        runs.sync_with_store(store, synced)
    runs.sync_with_store(store, synced)
    runs.backfill(store.pages(), rebuilt)
    assert collect_report_rows(synced) == collect_report_rows(rebuilt)
    assert (
        synced.top_users.read([unaffected_time.date()]).inputFiles() == unaffected_files
    )

    versions_before = get_report_versions(synced)
    runs.sync_with_store(store, synced)
    assert get_report_versions(synced) == versions_before


def test_report_jobs_handle_min_and_max_timestamps(spark, store, reports):
    for i, timestamp in enumerate([datetime.max, datetime.min]):
        store.load(
            make_dataframe(
                spark, "page_rows", [write(i, created_at=timestamp, is_bot=True)]
            )
        )
        runs.sync_with_store(store, reports)
    runs.run_reports(store.pages(), reports, {BOTS: [START]})
    assert reports.bots.read().count() == 12


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, odd_dir, reports):
    writes_df = read_table(spark, odd_dir, "page_rows")
    hourly_table = reports.hourly
    refresh.refresh_hourly(writes_df, hourly_table, until=after(hours=3))
    with crashing(), pytest.raises(Crash):
        refresh.refresh_hourly(writes_df, hourly_table)
    assert (
        refresh.refresh_hourly(writes_df, hourly_table)
        .where("new_count < old_count")
        .count()
        > 0
    )
    assert collect_sorted_rows(hourly_table.read()) == collect_sorted_rows(
        hourly_stats(get_current_pages(writes_df))
    )

    version = hourly_table.version()
    assert refresh.refresh_hourly(writes_df, hourly_table).count() == 0
    assert hourly_table.version() == version


def test_schedule_replay_resumes_after_crash(spark, odd_dir, tmp_path):
    table = refresh.open_replayed_hourly(spark, str(tmp_path))
    writes_df, triggers_df = (
        read_table(spark, odd_dir, name) for name in ("page_rows", "report_triggers")
    )
    with crashing(spare=1), pytest.raises(Crash):
        refresh.replay_schedule(writes_df, triggers_df, table, runs_per_commit=9)
    assert table.version() == 1
    refresh.replay_schedule(writes_df, triggers_df, table)
    assert_matches_sql(table.read(), odd_dir, "report_loop_replay")
