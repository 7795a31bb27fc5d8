"""Entry points that run report jobs and audits on a directory of input tables.

Jobs that write use their own copy of the report tables in the shared directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.clock import timestamp_isin, hours
from pagetide.ingest.events import accepted_events
from pagetide.plans.lineage import materialize
from pagetide.reports import audits, external, refresh, runs
from pagetide.reports.definitions import get_top_user_pages
from pagetide.reports.report_store import BOTS, HOURLY, TOP_USERS, ReportStore
from pagetide.reports.windows import (
    hours_in_windows,
    assign_windows,
    window_due_at,
    windows_due_between,
    with_due_window,
)
from pagetide.schemas import PAGE_KEY, WINDOW_BOUNDS
from pagetide.session import new_work_folder
from pagetide.sources.file_tables import export_pages, export_table
from pagetide.sources.inputs import read_table
from pagetide.store.page_store import PageStore
from pagetide.store.pages import read_pages

DEFAULT_CLOCK = datetime(2025, 3, 29, 3, 10)
DEFAULT_EXTERNAL_CLOCK = datetime(2025, 3, 31, 2)
DEFAULT_LAST_REFRESH = datetime(2025, 3, 30, 12)

_STORED_TABLES = {
    HOURLY: "stored_hourly_stats",
    BOTS: "stored_bot_stats",
    TOP_USERS: "stored_top_users",
}


def hourly_report_run(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the hourly job at ``clock`` and return the rows of all three tables."""
    reports = _create_report_store(spark, data_dir)
    runs.run_hourly(read_pages(spark, data_dir), reports, clock)
    return _union_reports({report: reports.read(report) for report in runs.REPORTS})


def external_table_reports(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_EXTERNAL_CLOCK
) -> DataFrame:
    """Run the hourly job on file-backed external tables and return all report rows."""
    work_dir = new_work_folder(spark, "external")
    stored = {
        report: read_table(spark, data_dir, name)
        for report, name in _STORED_TABLES.items()
    }
    stored[TOP_USERS] = stored[TOP_USERS].withColumn(
        "user_id", F.col("user_id").cast("string")
    )
    tables = {
        report: export_table(df, f"{work_dir}/{report}")
        for report, df in stored.items()
    }
    page_table = export_pages(read_pages(spark, data_dir), f"{work_dir}/pages")
    external.run_hourly_on_external_tables(spark, page_table, tables, clock)
    result = _union_reports(
        {name: external.read_report(spark, name, t) for name, t in tables.items()}
    )
    return result.withColumn("user_id", F.col("user_id").cast("string"))


def report_startup_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the startup job and return each due window's action and written row counts."""
    startups = read_table(spark, data_dir, "report_triggers").where(
        F.col("cause") == "startup"
    )
    due_windows = with_due_window(startups, "fired_at").groupBy(*WINDOW_BOUNDS).count()
    starts = [window.time_start for window in due_windows.collect()]
    reports = _create_report_store(spark, data_dir, BOTS)
    summary = runs.run_if_missing(read_pages(spark, data_dir), reports, starts)
    row_counts = (
        summary.groupBy("time_start")
        .pivot("report", list(runs.REPORTS))
        .sum("rows_written")
    )
    return due_windows.join(row_counts, "time_start", "left").select(
        *WINDOW_BOUNDS,
        F.col("count").alias("startups"),
        F.when(F.col(BOTS).isNull(), "skipped").otherwise("computed").alias("action"),
        F.zeroifnull(HOURLY).alias("hourly_rows"),
        F.zeroifnull(BOTS).alias("bot_rows"),
        F.zeroifnull(TOP_USERS).alias("top_user_rows"),
    )


def report_loop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the schedule with point-in-time data for each run and return the hourly table."""
    table = refresh.open_replayed_hourly(spark, new_work_folder(spark, "replay"))
    triggers = read_table(spark, data_dir, "report_triggers")
    refresh.replay_schedule(read_table(spark, data_dir, "page_rows"), triggers, table)
    return table.read()


def catch_up_missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scheduled windows missing from the bot and top users reports; return a summary."""
    triggers = read_table(spark, data_dir, "report_triggers")
    first_run_time, last_run_time = triggers.agg(
        F.min("fired_at"), F.max("fired_at")
    ).first()
    starts = (
        windows_due_between(first_run_time, last_run_time) if first_run_time else []
    )
    reports = _create_report_store(spark, data_dir, BOTS, TOP_USERS)
    return runs.catch_up(
        read_pages(spark, data_dir), reports, starts, [BOTS, TOP_USERS]
    )


def upsert_hourly_stats(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert the hourly stats due at ``clock`` and return the table with each row's origin."""
    return _upserted(spark, data_dir, HOURLY, clock)


def upsert_bot_stats(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert the bot stats due at ``clock`` and return the table with each row's origin."""
    return _upserted(spark, data_dir, BOTS, clock)


def upsert_top_users(
    spark: SparkSession, data_dir: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert the top users due at ``clock`` and return the table with each row's origin."""
    return _upserted(spark, data_dir, TOP_USERS, clock).drop("user_rank")


def backfill_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill page counts per hour and domain over the full history."""
    return _backfill_and_read(spark, data_dir, HOURLY)


def backfill_bot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bot page counts per window and domain over the full history."""
    return _backfill_and_read(spark, data_dir, BOTS)


def backfill_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each window's top users and their titles over the full history."""
    return _backfill_and_read(spark, data_dir, TOP_USERS)


def top_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window's top users, with one row per page instead of title arrays."""
    pages = read_pages(spark, data_dir).select(*PAGE_KEY, "user_id", "domain", "title")
    return get_top_user_pages(assign_windows(materialize(pages)))


def incremental_hourly_refresh(
    spark: SparkSession, data_dir: str, last_refresh: datetime = DEFAULT_LAST_REFRESH
) -> DataFrame:
    """Build the hourly table as of ``last_refresh``, refresh it, and return the changed counts."""
    writes = read_table(spark, data_dir, "page_rows")
    hourly_table = _create_report_store(spark, data_dir).hourly
    refresh.refresh_hourly(writes, hourly_table, until=last_refresh)
    return refresh.refresh_hourly(writes, hourly_table)


def sync_reports_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports, upsert log events, recompute affected windows and summarize all windows."""
    store = PageStore(spark, new_work_folder(spark, "sync"))
    reports = _create_report_store(spark, data_dir)
    store.load(read_table(spark, data_dir, "page_rows"))
    runs.sync_with_store(store, reports)
    store.upsert(accepted_events(read_table(spark, data_dir, "log_records")))
    runs.sync_with_store(store, reports)
    return runs.summarize_windows(reports)


def late_pages_missed_by_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hour's late-arriving pages missed by its first report run and by all six."""
    return audits.count_late_pages(read_table(spark, data_dir, "page_rows"))


def hourly_report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale, missing or orphaned rows in the stored hourly report."""
    stored_df = read_table(spark, data_dir, _STORED_TABLES[HOURLY])
    return audits.find_hourly_drift(read_pages(spark, data_dir), stored_df)


def report_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies within and across the three stored report tables."""
    stored = {
        report: read_table(spark, data_dir, name)
        for report, name in _STORED_TABLES.items()
    }
    return audits.find_inconsistencies(stored[HOURLY], stored[BOTS], stored[TOP_USERS])


def _create_report_store(
    spark: SparkSession, data_dir: str, *copied: str
) -> ReportStore:
    reports = ReportStore(spark, new_work_folder(spark, "reports"))
    for report in copied:
        reports.load(report, read_table(spark, data_dir, _STORED_TABLES[report]))
    return reports


def _upserted(
    spark: SparkSession, data_dir: str, report: str, clock: datetime
) -> DataFrame:
    reports = _create_report_store(spark, data_dir, report)
    starts = [window_due_at(clock)]
    table = reports.table(report)
    pages = read_pages(spark, data_dir)
    existing_df = table.read()
    if report == TOP_USERS:
        pages = materialize(
            pages.where(timestamp_isin("event_hour", hours_in_windows(starts)))
        )
    upserted_df = table.upsert(runs.compute_report(report, pages, starts))
    return audits.with_upsert_origin(
        reports.read(report), existing_df, upserted_df, table.key
    )


def _backfill_and_read(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    reports = _create_report_store(spark, data_dir)
    runs.backfill(read_pages(spark, data_dir), reports, [report])
    return reports.read(report)


def _union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    hourly, bots, top_users = (
        reports[r].withColumn("report", F.lit(r)) for r in runs.REPORTS
    )
    hour = F.col("hour_bucket")
    value_columns = ("domain", "user_id", "user_name", "page_count", "page_titles")
    return (
        hourly.withColumns({"time_start": hour, "time_end": hour + hours(1)})
        .unionByName(bots.withColumnRenamed("created_by_bots", "page_count"), True)
        .unionByName(top_users, allowMissingColumns=True)
        .select("report", *WINDOW_BOUNDS, *value_columns)
    )
