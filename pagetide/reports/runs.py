"""Jobs that compute and store reports: hourly, startup, catch-up and full backfill."""

import logging
from collections.abc import Collection, Mapping
from datetime import MAXYEAR, MINYEAR, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import timestamp_isin
from pagetide.plans.lineage import materialize
from pagetide.plans.parallel import run_in_parallel
from pagetide.reports.definitions import (
    bot_stats,
    hourly_stats,
    top_users,
    without_titles,
)
from pagetide.reports.report_store import (
    BOTS,
    HOURLY,
    RUN_SUMMARY_SCHEMA,
    TOP_USERS,
    ReportStore,
    get_report_timestamps,
)
from pagetide.reports.windows import (
    HOUR,
    WINDOW_HOURS,
    WindowStarts,
    hours_in_windows,
    assign_windows,
    window_due_at,
    windows_containing,
    with_window_bounds,
    explode_windows,
)
from pagetide.schemas import PAGE_KEY, WINDOW_BOUNDS
from pagetide.sources.day_table import Watermarks
from pagetide.sources.inputs import literal_rows
from pagetide.store.page_store import PageStore

logger = logging.getLogger(__name__)

REPORTS = (HOURLY, BOTS, TOP_USERS)

_REPORT_INPUT_COLUMNS = (*PAGE_KEY, "domain", "is_bot", "title", "user_id", "user_name")
_STORE_VERSION = "store_version"


def compute_report(
    report: str, pages: DataFrame, starts: WindowStarts = None
) -> DataFrame:
    """Compute one report for the windows beginning at ``starts`` (default: all).

    The top users report scans ``pages`` more than once, so they should be stored or materialized.
    """
    windowed = assign_windows(pages, starts)
    if report == HOURLY:
        return hourly_stats(windowed.rows)
    return {BOTS: bot_stats, TOP_USERS: top_users}[report](windowed)


def run_reports(
    pages: DataFrame,
    reports: ReportStore,
    starts_by_report: Mapping[str, Collection[datetime]],
) -> DataFrame:
    """Compute and upsert each report for its windows in ``starts_by_report``.

    Pages are read once for all reports and windows. Returns the logged run summary, with one row
    per report and window, including empty windows. Reruns are idempotent, even after a failure
    between writes.
    """
    due_reports = [report for report, starts in starts_by_report.items() if starts]
    if not due_reports:
        return literal_rows(reports.spark, RUN_SUMMARY_SCHEMA)
    hours = hours_in_windows(
        start for starts in starts_by_report.values() for start in starts
    )
    pages = materialize(
        pages.where(timestamp_isin("event_hour", hours)).select(*_REPORT_INPUT_COLUMNS)
    )

    def upsert_report(report: str) -> DataFrame:
        starts = starts_by_report[report]
        upserted_df = reports.table(report).upsert(
            compute_report(report, pages, starts)
        )
        logger.info(
            "%s: stored %d window(s) from %s on", report, len(starts), min(starts)
        )
        return reports.record_run(summarize_run(report, upserted_df, starts))

    # Write the bot report last, so its presence for a window implies the other two are complete.
    summaries = run_in_parallel(
        reports.spark,
        (partial(upsert_report, name) for name in due_reports if name != BOTS),
    )
    if BOTS in due_reports:
        summaries.append(upsert_report(BOTS))
    return reduce(DataFrame.union, summaries)


def run_hourly(pages: DataFrame, reports: ReportStore, run_time: datetime) -> DataFrame:
    """Run all three reports for the window due at ``run_time``."""
    summary = run_reports(
        pages, reports, dict.fromkeys(REPORTS, [window_due_at(run_time)])
    )
    for start, end, report, rows_written, _ in summary.collect():
        logger.info(
            "%s from %s to %s: %d rows written", report, start, end, rows_written
        )
    return summary


def run_if_missing(
    pages: DataFrame, reports: ReportStore, starts: Collection[datetime]
) -> DataFrame:
    """Run all three reports at startup for the windows missing from the bot report."""
    missing_starts = find_missing_windows(reports, [BOTS], starts)[BOTS]
    return run_reports(pages, reports, dict.fromkeys(REPORTS, missing_starts))


def catch_up(
    pages: DataFrame,
    reports: ReportStore,
    starts: Collection[datetime],
    report_names: Collection[str] = REPORTS,
) -> DataFrame:
    """Catch up after downtime by computing only the missing windows of each named report."""
    return run_reports(
        pages, reports, find_missing_windows(reports, report_names, starts)
    )


def find_missing_windows(
    reports: ReportStore, report_names: Collection[str], starts: Collection[datetime]
) -> dict[str, set[datetime]]:
    """Return, for each named report, the ``starts`` with neither stored rows nor a logged run.

    Each hourly row belongs to six windows, so only the run log is checked for that report.
    """
    completed_dfs = [reports.runs(starts).select("report", *WINDOW_BOUNDS)] + [
        reports.table(report).read_times(starts).select(F.lit(report), *WINDOW_BOUNDS)
        for report in report_names
        if report != HOURLY
    ]
    completed = set(
        map(tuple, reduce(DataFrame.union, completed_dfs).distinct().collect())
    )
    duration = WINDOW_HOURS * HOUR
    return {
        report: {
            start
            for start in starts
            if (report, start, start + duration) not in completed
        }
        for report in report_names
    }


def backfill(
    pages: DataFrame,
    reports: ReportStore,
    report_names: Collection[str] = REPORTS,
    marks: Watermarks | None = None,
) -> None:
    """Rebuild the named reports over the full history, overwriting their tables."""
    if len(report_names) > 1 or TOP_USERS in report_names:
        pages = materialize(pages.select(*_REPORT_INPUT_COLUMNS))

    def rebuild_report(report: str) -> None:
        reports.table(report).replace_all(compute_report(report, pages), marks)

    run_in_parallel(
        reports.spark, (partial(rebuild_report, report) for report in report_names)
    )


def sync_with_store(store: PageStore, reports: ReportStore) -> None:
    """Recompute only the windows with writes since the last sync; the result matches a backfill.

    Each table commits the store version with its rows, so a failure between tables only causes
    the next run to recompute the same windows.
    """
    marks = {_STORE_VERSION: store.writes.version()}
    synced_version = min(
        reports.table(report).marks().get(_STORE_VERSION, 0) for report in REPORTS
    )
    affected_hours = store.hours_written_since(synced_version) if synced_version else []
    # Windows in MINYEAR or MAXYEAR can have starts or hours outside Python's datetime range.
    if not synced_version or any(
        hour.year in (MINYEAR, MAXYEAR) for hour in affected_hours
    ):
        backfill(store.pages(), reports, marks=marks)
    elif affected_hours:
        _recompute_windows(store, reports, windows_containing(affected_hours), marks)


def _recompute_windows(
    store: PageStore,
    reports: ReportStore,
    starts: Collection[datetime],
    marks: Watermarks,
) -> None:
    pages = materialize(
        store.pages(hours_in_windows(starts)).select(*_REPORT_INPUT_COLUMNS)
    )

    def recompute_report(report: str) -> None:
        report_df = compute_report(report, pages, starts)
        reports.table(report).replace_times(
            get_report_timestamps(report, starts), report_df, marks
        )

    run_in_parallel(
        reports.spark, (partial(recompute_report, report) for report in REPORTS)
    )


def summarize_windows(reports: ReportStore) -> DataFrame:
    """Summarize the stored reports as one row per window, with totals and top user IDs."""

    def agg_by_window(df: DataFrame, **aggregates: Column) -> DataFrame:
        return df.groupBy(*WINDOW_BOUNDS).agg(
            *(v.alias(k) for k, v in aggregates.items())
        )

    hourly = explode_windows(reports.hourly.read(), "hour_bucket")
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("page_count"), "user_id")))
    page_totals = agg_by_window(
        hourly, page_count=F.sum("page_count"), domains=F.count_distinct("domain")
    )
    bot_totals = agg_by_window(
        reports.bots.read(), created_by_bots=F.sum("created_by_bots")
    )
    return (
        agg_by_window(
            without_titles(reports.top_users.read()), top_user_ids=ranked["user_id"]
        )
        .join(page_totals, list(WINDOW_BOUNDS), "left")
        .join(bot_totals, list(WINDOW_BOUNDS), "left")
        .select(
            *WINDOW_BOUNDS, "page_count", "domains", "created_by_bots", "top_user_ids"
        )
        .fillna(0)
    )


def summarize_run(
    report: str, report_df: DataFrame, starts: Collection[datetime]
) -> DataFrame:
    """Return the report row count and total page count in ``report_df`` for each window."""
    if report == HOURLY:
        report_df = explode_windows(report_df, "hour_bucket").where(
            timestamp_isin("time_start", starts)
        )
    counts = report_df.select(
        "time_start", "created_by_bots" if report == BOTS else "page_count"
    )
    # Add a null placeholder per window so that empty windows appear in the result.
    placeholders = [(start, None) for start in starts]
    totals = (
        literal_rows(
            report_df.sparkSession,
            "time_start timestamp_ntz, pages bigint",
            placeholders,
        )
        .union(counts)
        .groupBy("time_start")
        .agg(F.count("pages").alias("rows_written"), F.sum("pages").alias("page_count"))
        .fillna(0)
    )
    return with_window_bounds(totals, F.col("time_start")).withColumn(
        "report", F.lit(report)
    )
