"""Run the hourly job against an external system's page and report tables."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pagetide import schemas
from pagetide.functions.clock import epoch_micros, timestamp_lit, utc_now
from pagetide.plans.lineage import materialize
from pagetide.reports.definitions import with_title_lists
from pagetide.reports.report_store import BOTS, HOURLY, REPORT_KEYS, TOP_USERS
from pagetide.reports.runs import compute_report, summarize_run
from pagetide.reports.windows import HOUR, WINDOW_HOURS, window_due_at
from pagetide.sources.external import ExternalTable

logger = logging.getLogger(__name__)

# Listed in write order: if a window has the bot report, it also has the other two.
SCHEMAS = {
    HOURLY: schemas.HOURLY_STATS,
    TOP_USERS: schemas.TOP_USERS,
    BOTS: schemas.BOT_STATS,
}


def run_hourly_on_external_tables(
    spark: SparkSession,
    page_table: ExternalTable,
    report_tables: Mapping[str, ExternalTable],
    run_time: datetime,
) -> DataFrame:
    """Upsert all three reports for the window due at ``run_time`` and return a summary.

    Only the window's hours are read from the page table. Reruns are idempotent, even after a
    failure between writes. The top users table stores each user's titles as a single array.
    """
    start = window_due_at(run_time)
    end = start + WINDOW_HOURS * HOUR
    pages = materialize(page_table.read_pages(spark, (start, end)).drop("event_id"))
    version = [epoch_micros(timestamp_lit(utc_now()))]
    summaries = []
    for report in SCHEMAS:
        report_df = compute_report(report, pages, [start])
        report_df = materialize(
            with_title_lists(report_df) if report == TOP_USERS else report_df
        )
        report_tables[report].upsert(report_df, version)
        logger.info("%s: stored the window from %s to %s", report, start, end)
        summaries.append(summarize_run(report, report_df, [start]))
    return reduce(DataFrame.union, summaries)


def read_report(spark: SparkSession, report: str, table: ExternalTable) -> DataFrame:
    """Read a report's current rows from an external table."""
    return table.read(spark, SCHEMAS[report], REPORT_KEYS[report])
