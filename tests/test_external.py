"""Tests for the ingest and hourly jobs on external tables, backed here by plain files."""

import logging
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pagetide.cli import main
from pagetide.reports.external import (
    SCHEMAS,
    read_report,
    run_hourly_on_external_tables,
)
from pagetide.reports.report_store import BOTS, HOURLY, TOP_USERS
from pagetide.sources.event_log import FolderLog
from pagetide.sources.external import VERSION_COLUMN, ExternalTable
from pagetide.sources.file_tables import export_pages, export_table
from pagetide.sources.inputs import literal_rows
from pagetide.streaming.batches import AVAILABLE_NOW
from pagetide.streaming.ingest import start_external_ingest
from tests.builders import (
    CLOCK,
    START,
    Crash,
    add_file,
    after,
    make_event,
    make_dataframe,
    record,
    write,
)
from tests.compare import get_physical_plan, collect_sorted_rows

END = after(hours=6)


@pytest.fixture
def pages(spark, tmp_path):
    writes = [
        write(1, is_bot=True),
        write(2, created_at=after(hours=5)),
        write(3, created_at=END),
    ]
    return export_pages(
        make_dataframe(spark, "page_rows", writes), str(tmp_path / "pages")
    )


@pytest.fixture
def report_tables(spark, tmp_path):
    stale_rows = {
        HOURLY: [(START, "a.example", 99), (START, "b.example", 5)],
        BOTS: [],
        TOP_USERS: [],
    }
    return {
        report: export_table(
            literal_rows(spark, SCHEMAS[report], rows), str(tmp_path / report)
        )
        for report, rows in stale_rows.items()
    }


def fail_after_upsert():
    original_upsert = ExternalTable.upsert

    def upsert_and_fail(*args):
        original_upsert(*args)
        raise Crash

    return patch.object(ExternalTable, "upsert", upsert_and_fail)


def test_hour_range_filter_is_pushed_down(spark, pages):
    filtered_df = pages.read_pages(spark, (START, END))
    (pushed_filters,) = (
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "GreaterThanOrEqual(event_hour" in pushed_filters
        and "LessThan(event_hour" in pushed_filters
    )
    assert collect_sorted_rows(filtered_df, "page_id") == [(1,), (2,)]


def test_upsert_preserves_hourly_partitioning(spark, tmp_path):
    initial_rows, updated_rows = (
        [write(1, title=title), write(2, 2, END)] for title in ("Old", "New")
    )
    make_dataframe(spark, "page_rows", initial_rows).write.partitionBy(
        "event_hour"
    ).parquet(f"{tmp_path}/pages")
    table = ExternalTable("parquet", {"path": f"{tmp_path}/pages", "timeZone": "UTC"})
    table.upsert(make_dataframe(spark, "page_rows", updated_rows), [F.lit(1)])
    assert collect_sorted_rows(
        table.read_pages(spark, (START, END)), "event_hour", "title"
    ) == [(START, "New")]
    assert not list((tmp_path / "pages").glob("*.parquet"))


def test_string_timestamps_are_compared_as_timestamps(spark, tmp_path):
    make_dataframe(spark, "page_rows", [write(1), write(2, 2, after(-1))]).write.json(
        f"{tmp_path}/pages"
    )
    table = ExternalTable("json", {"path": f"{tmp_path}/pages"})
    assert collect_sorted_rows(table.read_pages(spark, (START, END)), "page_id") == [
        (1,)
    ]


def test_ingest_keeps_latest_record_despite_replays_and_late_batches(
    spark, tmp_path, pages, checkpoint, caplog
):
    def ingest(*records):
        add_file(tmp_path / "log", "log_records", records)
        log = FolderLog(str(tmp_path / "log"))
        start_external_ingest(
            spark, log, pages, checkpoint, trigger=AVAILABLE_NOW
        ).awaitTermination()

    with fail_after_upsert(), pytest.raises(StreamingQueryException):
        ingest(record(20, make_event(1, page_title=None)), record(21, make_event(4)))
    ingest(record(3, make_event(1, page_title="Earlier")))
    files_before = set((tmp_path / "pages").glob("*.parquet"))
    with caplog.at_level(logging.INFO, "pagetide"):
        ingest(record(22, "{}"))

    assert "batch 2: 1 records, 0 stored, 1 rejected" in caplog.text
    assert set((tmp_path / "pages").glob("*.parquet")) == files_before
    titles = collect_sorted_rows(pages.read_pages(spark), "page_id", "title")
    assert titles == [(1, None), (2, "Title 2"), (3, "Title 3"), (4, "Title 4")]


def test_upsert_to_overwriting_store_conforms_to_target_schema(spark, tmp_path):
    table = ExternalTable(
        "parquet", {"path": str(tmp_path)}, {"user_id": "id"}, overwrites=True
    )
    table.append(literal_rows(spark, "user_id string", [("1",)]))
    table.upsert(literal_rows(spark, "user_id bigint, other int", [(2, 0)]), [F.lit(1)])
    stored_df = spark.read.parquet(str(tmp_path), mergeSchema=True)
    assert VERSION_COLUMN not in stored_df.columns and collect_sorted_rows(
        stored_df
    ) == [("1",), ("2",)]


def test_rerun_after_crash_between_writes_creates_no_duplicates(
    spark, pages, report_tables
):
    with fail_after_upsert(), pytest.raises(Crash):
        run_hourly_on_external_tables(spark, pages, report_tables, CLOCK)
    summary_df = run_hourly_on_external_tables(spark, pages, report_tables, CLOCK)

    summary_rows = collect_sorted_rows(
        summary_df, "report", "time_start", "time_end", "rows_written"
    )
    assert summary_rows == [
        (BOTS, START, END, 1),
        (HOURLY, START, END, 2),
        (TOP_USERS, START, END, 1),
    ]
    assert {
        name: collect_sorted_rows(read_report(spark, name, table))
        for name, table in report_tables.items()
    } == {
        HOURLY: [
            (START, "a.example", 1),
            (START, "b.example", 5),
            (after(5), "a.example", 1),
        ],
        BOTS: [(START, END, "a.example", 1)],
        TOP_USERS: [(START, END, 7, "Ada", 2, ["Title 1", "Title 2"])],
    }


def test_cli_runs_external_ingest_and_report(spark, tmp_path, pages, report_tables):
    add_file(
        tmp_path / "log",
        "log_records",
        [record(0, make_event(4, performer__user_is_bot=True))],
    )
    table_args = "--format parquet --option path @pages --time-column timestamp"
    report_args = " ".join(
        f"--{name.replace('_', '-')}-option path @{name}" for name in report_tables
    )
    for command in (
        f"ingest-external --log @log --checkpoint @checkpoint --drain {table_args}",
        f"report-external {table_args} {report_args} --clock {CLOCK.isoformat()}",
    ):
        assert main(command.replace("@", f"{tmp_path}/").split()) == 0
    assert collect_sorted_rows(
        read_report(spark, BOTS, report_tables[BOTS]), "created_by_bots"
    ) == [(2,)]
