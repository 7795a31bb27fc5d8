"""On-disk storage for the report tables."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import schemas
from pagetide.functions.clock import timestamp_lit, utc_now
from pagetide.operators.joins import lookup_join
from pagetide.operators.ranking import last_per_key
from pagetide.plans.lineage import materialize
from pagetide.reports.definitions import (
    TOP_USER_KEY,
    enrich_top_users,
    with_title_lists,
)
from pagetide.reports.windows import WindowStarts, hours_in_windows, explode_hours
from pagetide.schemas import WINDOW, WINDOW_BOUNDS
from pagetide.sources.day_table import DayTable
from pagetide.streaming.page_changes import window_changes

HOURLY = "hourly"
BOTS = "bots"
TOP_USERS = "top_users"

REPORT_KEYS = {
    HOURLY: ("hour_bucket", "domain"),
    BOTS: (*WINDOW_BOUNDS, "domain"),
    TOP_USERS: TOP_USER_KEY,
}

RUN_SUMMARY_SCHEMA = f"{WINDOW}, report string, rows_written bigint, page_count bigint"
_LIVE_PAGES_SCHEMA = (
    "page_id bigint, created_at timestamp_ntz, event_hour timestamp_ntz, user_id bigint, "
    "user_name string, title string, write_id bigint, written_at timestamp_ntz"
)


def get_report_timestamps(
    report: str, starts: Collection[datetime]
) -> Collection[datetime]:
    """Return the timestamps that key a report's rows for the given windows."""
    return hours_in_windows(starts) if report == HOURLY else starts


class ReportStore:
    """The three report tables and a log of completed runs per report and window.

    The streaming top users job writes only ranks and counts to the report table. Names and titles
    come from ``live_pages``, where it appends every write that arrived in time for a window. The
    page version visible to each window is resolved at read time.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_report_table(report: str, schema: str) -> DayTable:
            return DayTable(
                spark,
                f"{path}/{report}",
                schema,
                REPORT_KEYS[report][0],
                REPORT_KEYS[report],
            )

        self.spark = spark
        self.hourly = open_report_table(HOURLY, schemas.HOURLY_STATS)
        self.bots = open_report_table(BOTS, schemas.BOT_STATS)
        self.top_users = open_report_table(TOP_USERS, schemas.TOP_USER_ROWS)
        self.live_pages = DayTable(
            spark, f"{path}/live_pages", _LIVE_PAGES_SCHEMA, "event_hour"
        )
        self._run_log = DayTable(
            spark,
            f"{path}/runs",
            f"{RUN_SUMMARY_SCHEMA}, finished_at timestamp_ntz",
            "time_start",
        )

    def tables(self) -> tuple[DayTable, ...]:
        """Return the report tables, the live pages table and the run log."""
        return self.hourly, self.bots, self.top_users, self.live_pages, self._run_log

    def table(self, report: str) -> DayTable:
        """Return the table for the named report."""
        return {HOURLY: self.hourly, BOTS: self.bots, TOP_USERS: self.top_users}[report]

    def read(self, report: str, starts: WindowStarts = None) -> DataFrame:
        """Read a report for the given windows (default: all): one row per key, titles as arrays."""
        table = self.table(report)
        df = (
            table.read()
            if starts is None
            else table.read_times(get_report_timestamps(report, starts))
        )
        if report != TOP_USERS:
            return df
        if self.live_pages.days():
            is_live = F.isnotnull("user_rank") & F.isnull("page_titles")
            live_df = df.where(is_live).select(*TOP_USER_KEY, "user_rank", "page_count")
            enriched_df = enrich_top_users(live_df, self._counting(live_df, starts))
            df = df.where(~is_live).unionByName(enriched_df)
        return with_title_lists(df)

    def window(self, report: str, start: datetime) -> DataFrame:
        """Read a report for one window, scanning only the relevant day partitions."""
        return self.read(report, [start])

    def load(self, report: str, df: DataFrame) -> None:
        """Initialize a report from an existing table. Imported top users have no stored rank."""
        table = self.table(report)
        table.replace_all(table.padded(df))

    def record_run(self, summary: DataFrame) -> DataFrame:
        """Append a completed run's summary to the run log and return it."""
        logged = self._run_log.append(
            summary.withColumn("finished_at", timestamp_lit(utc_now()))
        )
        return logged.drop("finished_at")

    def runs(self, starts: WindowStarts = None) -> DataFrame:
        """Return each report's latest run summary for the given windows (default: all)."""
        log = (
            self._run_log.read() if starts is None else self._run_log.read_times(starts)
        )
        return last_per_key(log, ["time_start", "report"], ["finished_at"]).drop(
            "finished_at"
        )

    def _counting(self, ranked_users: DataFrame, starts: WindowStarts) -> DataFrame:
        """Return the live pages of these windows' top users, each with its window range."""
        table = self.live_pages
        join_keys = ["user_id", "event_hour"]
        writes = (
            table.read()
            if starts is None
            else table.read_times(hours_in_windows(starts))
        )
        top_user_hours = (
            explode_hours(ranked_users, "event_hour").select(join_keys).distinct()
        )
        flagged = lookup_join(
            writes, top_user_hours.withColumn("leads", F.lit(True)), join_keys, "left"
        )
        # Other users' writes can overwrite a top user's page, so keep them but null their values.
        value_columns = ["user_id", "user_name", "title"]
        masked = flagged.withColumns(
            {name: F.when(F.col("leads"), F.col(name)) for name in value_columns}
        )
        return materialize(
            window_changes(masked, value_columns).dropna(subset="user_id").drop("sign")
        )
