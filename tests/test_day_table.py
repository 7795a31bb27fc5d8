"""Tests that DayTable writes are atomic and modify only the affected day partitions."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from pagetide.schemas import HOURLY_STATS
from pagetide.sources import day_table
from pagetide.sources.day_table import ConcurrentChangeError, DayTable
from pagetide.sources.inputs import literal_rows
from tests.builders import START, Crash, after, crashing
from tests.compare import get_physical_plan, collect_sorted_rows

NEXT_DAY = after(hours=5)
STORED_ROWS = [(START, "a", 1), (START, "b", None), (NEXT_DAY, "a", 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: literal_rows(spark, HOURLY_STATS, values)


@pytest.fixture
def reopen(spark, tmp_path):
    path = str(tmp_path / "a table")
    return lambda *key_columns: DayTable(
        spark, path, HOURLY_STATS, "hour_bucket", key_columns
    )


@pytest.fixture
def table(reopen, rows):
    keyed_table = reopen("hour_bucket", "domain")
    keyed_table.upsert(rows(*STORED_ROWS))
    return keyed_table


def test_new_table_is_empty(reopen):
    assert (
        collect_sorted_rows(reopen().read()),
        reopen().days(),
        reopen().marks(),
    ) == ([], [], {})


def test_upsert_replaces_by_key_without_rewriting_other_partitions(table, rows):
    next_day_files = table.read([NEXT_DAY.date()]).inputFiles()
    table.upsert(rows((START, "a", 5), (START, "c", 6)))
    assert collect_sorted_rows(table.read()) == [
        (START, "a", 5),
        STORED_ROWS[1],
        (START, "c", 6),
        STORED_ROWS[2],
    ]
    assert table.read([NEXT_DAY.date()]).inputFiles() == next_day_files


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace_all(rows())
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        STORED_ROWS,
        [],
    )


def test_crash_before_commit_leaves_rows_and_marks_unchanged(table, reopen, rows):
    with crashing(), pytest.raises(Crash):
        table.replace_times([START], rows((START, "z", 9)), {"position": START})
    assert (collect_sorted_rows(reopen().read()), reopen().marks()) == (STORED_ROWS, {})
    (orphan_dir,) = table.unused_folders()
    assert Path(orphan_dir).is_dir()


def test_replace_times_with_empty_input_deletes_rows_and_commits_mark(
    table, reopen, rows
):
    table.replace_times([START], rows(), {"position": START})
    assert (reopen().days(), reopen().time_mark("position")) == (
        [date(2025, 3, 29)],
        START,
    )


def test_read_times_uses_partition_pruning_and_predicate_pushdown(table):
    hour_df = table.read_times([NEXT_DAY])
    assert collect_sorted_rows(hour_df) == STORED_ROWS[2:]
    assert all("day=2025-03-29" in file for file in hour_df.inputFiles())
    assert "GreaterThanOrEqual(_hour" in get_physical_plan(hour_df)


def test_conflicting_rewrite_fails_atomically(table, reopen, rows):
    def transform_with_concurrent_upsert(existing_df):
        reopen(*table.key).upsert(rows((START, "a", 7)))
        return existing_df.limit(0)

    with pytest.raises(ConcurrentChangeError):
        table.rewrite(None, transform_with_concurrent_upsert)
    assert collect_sorted_rows(table.read()) == [(START, "a", 7), *STORED_ROWS[1:]]


def test_rewrite_preserves_concurrent_appends(table, reopen, rows):
    def transform_with_concurrent_append(existing_df):
        reopen().append(rows((START, "late", 1)))
        return existing_df.where("domain = 'b'")

    reopen().rewrite([START.date()], transform_with_concurrent_append)
    assert collect_sorted_rows(table.read()) == [
        STORED_ROWS[1],
        (START, "late", 1),
        STORED_ROWS[2],
    ]


def test_read_since_returns_only_writes_after_version(table, rows):
    version = table.version()
    table.append(rows((START, "c", 1)))
    assert collect_sorted_rows(table.read_since(version)) == [(START, "c", 1)]
    assert collect_sorted_rows(table.read_since(table.version())) == []


def test_small_appends_are_compacted(reopen, rows):
    table = reopen()
    appended_rows = [(START, "a", count) for count in range(7)]
    with patch.object(day_table, "APPENDS_PER_GATHER", 3):
        for row in appended_rows:
            table.append(rows(row))
    assert collect_sorted_rows(table.read()) == appended_rows
    assert len(table.revisions()[str(START.date())]) == 3
