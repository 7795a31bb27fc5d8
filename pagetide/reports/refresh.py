"""Incremental refresh and point-in-time replay of the hourly table from page store writes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.clock import timestamp_isin, timestamp_lit
from pagetide.operators.joins import lookup_join
from pagetide.plans.lineage import materialize
from pagetide.reports.definitions import hourly_stats
from pagetide.reports.windows import (
    hours_in_windows,
    window_due_at,
    with_due_window,
    explode_hours,
)
from pagetide.schemas import HOURLY_STATS
from pagetide.sources.day_table import DayTable
from pagetide.store.history import filter_visible_writes
from pagetide.store.pages import get_current_pages, has_site

REFRESHED_UNTIL = "refreshed_until"
REPLAYED_UNTIL = "replayed_until"

_KEY = ["hour_bucket", "domain"]


def refresh_hourly(
    writes: DataFrame, table: DayTable, until: datetime | None = None
) -> DataFrame:
    """Recompute the hours with new writes since the last refresh, up to ``until``.

    Returns the old and new values of changed counts. The latest processed write time is committed
    atomically with the counts and serves as the watermark for the next refresh.
    """
    if until is not None:
        writes = writes.where(F.col("written_at") <= timestamp_lit(until))
    new_writes = _filter_after_watermark(writes, "written_at", table, REFRESHED_UNTIL)
    affected_hours = dict(
        new_writes.groupBy("event_hour").agg(F.max("written_at")).collect()
    )
    old_counts = table.read_times(affected_hours).withColumnRenamed(
        "page_count", "old_count"
    )
    if affected_hours:
        counts = hourly_stats(
            get_current_pages(
                writes.where(timestamp_isin("event_hour", affected_hours))
            )
        )
        table.replace_times(
            affected_hours, counts, {REFRESHED_UNTIL: max(affected_hours.values())}
        )
    new_counts = table.read_times(affected_hours).withColumnRenamed(
        "page_count", "new_count"
    )
    return (
        old_counts.join(new_counts, _KEY, "full")
        .fillna(0)
        .where("old_count != new_count")
    )


def open_replayed_hourly(spark: SparkSession, path: str) -> DayTable:
    """Open an hourly table that also tracks each row's last write time and run count."""
    schema = f"{HOURLY_STATS}, computed_at timestamp_ntz, runs bigint"
    return DayTable(spark, path, schema, "hour_bucket", _KEY)


def replay_schedule(
    writes: DataFrame,
    triggers: DataFrame,
    table: DayTable,
    runs_per_commit: int = 24 * 31,
) -> None:
    """Replay the hourly job into ``table``, using the data as of each trigger.

    Triggers are processed in batches of ``runs_per_commit`` distinct timestamps, with a single
    pass over each batch's hours. A batch's rows and watermark are committed atomically, so an
    interrupted replay resumes at the next batch.
    """
    pending = _filter_after_watermark(triggers, "fired_at", table, REPLAYED_UNTIL)
    run_times = sorted(
        run_time for (run_time,) in pending.select("fired_at").distinct().collect()
    )
    for offset in range(0, len(run_times), runs_per_commit):
        batch = run_times[offset : offset + runs_per_commit]
        hours = hours_in_windows(map(window_due_at, batch))
        updates = _simulate_run_writes(
            writes.where(timestamp_isin("event_hour", hours)),
            triggers.where(timestamp_isin("fired_at", batch)),
        )
        table.rewrite(
            {hour.date() for hour in hours},
            lambda stored_df, updates=updates: _get_latest_counts(
                stored_df.unionByName(updates)
            ),
            {REPLAYED_UNTIL: batch[-1]},
        )


def _simulate_run_writes(writes: DataFrame, triggers: DataFrame) -> DataFrame:
    """Compute the rows each run would write, without duplicating the pages per run."""
    runs = materialize(
        explode_hours(with_due_window(triggers, "fired_at"), "event_hour")
        .groupBy("event_hour", "fired_at")
        .agg(F.count("*").alias("runs"))
    )
    run_times = runs.groupBy("event_hour").agg(
        F.collect_list("fired_at").alias("clocks")
    )
    first_run = F.array_min(
        F.filter("clocks", lambda run_time: run_time >= F.col("written_at"))
    )
    interval_counts = (
        filter_visible_writes(lookup_join(writes, run_times, ["event_hour"]), first_run)
        .where(has_site())
        .groupBy("event_hour", "domain", "visible_at", "hidden_at")
        .count()
    )
    return (
        interval_counts.join(runs, "event_hour")
        .where("fired_at >= visible_at AND (hidden_at IS NULL OR fired_at < hidden_at)")
        .groupBy("event_hour", "domain", "fired_at", "runs")
        .agg(F.sum("count").alias("page_count"))
        .withColumnsRenamed({"event_hour": "hour_bucket", "fired_at": "computed_at"})
    )


def _get_latest_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*_KEY).agg(
        F.max_by("page_count", "computed_at").alias("page_count"),
        F.max("computed_at").alias("computed_at"),
        F.sum("runs").alias("runs"),
    )


def _filter_after_watermark(
    df: DataFrame, time_column: str, table: DayTable, watermark_key: str
) -> DataFrame:
    watermark = table.time_mark(watermark_key)
    return df.where(F.col(time_column) > timestamp_lit(watermark)) if watermark else df
