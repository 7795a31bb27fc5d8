"""Incrementally maintain the three reports from a stream of store writes.

Each batch is converted to signed deltas for its pages, and only those are applied to the counts.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.clock import hours
from pagetide.reports.report_store import BOTS, HOURLY, TOP_USERS, ReportStore
from pagetide.reports.windows import WINDOW_HOURS, net_counts_per_window, explode_hours
from pagetide.session import with_settings
from pagetide.sources.day_table import DayTable
from pagetide.store.pages import has_site
from pagetide.streaming.batches import LIVE, Batch, Trigger, start_stateful
from pagetide.streaming.page_changes import (
    CHAINED_STATEFUL_CONF,
    hourly_changes,
    is_on_time,
    window_changes,
)
from pagetide.streaming.shortlist import Shortlist


def start_hourly_stats(
    writes: DataFrame, reports: ReportStore, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Maintain page counts per hour and site, accepting writes until the hour's last report run."""
    changes = hourly_changes(writes, ["domain"]).where(has_site())
    column_mapping = {"event_hour": "hour_bucket", "sign": "page_count"}
    write_batch = _make_increment_writer(
        reports.hourly, lambda df: df.withColumnsRenamed(column_mapping)
    )
    return _start_report_stream(
        changes.select("domain", *column_mapping), write_batch, checkpoint, trigger
    )


def start_bot_stats(
    writes: DataFrame, reports: ReportStore, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Maintain bot page counts per window and site, accepting writes until each window is due."""

    def count_bot_pages(df: DataFrame) -> DataFrame:
        return net_counts_per_window(df, "domain").withColumnRenamed(
            "page_count", "created_by_bots"
        )

    # Non-bot writes can overwrite a bot's page, so null their domain instead of filtering them out.
    masked_writes = writes.withColumn(
        "domain", F.when(F.col("is_bot"), F.col("domain"))
    )
    changes = window_changes(masked_writes, ["domain"]).where(has_site())
    return _start_report_stream(
        changes,
        _make_increment_writer(reports.bots, count_bot_pages),
        checkpoint,
        trigger,
    )


def start_top_users(
    writes: DataFrame, reports: ReportStore, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Maintain the top users for each window.

    The state store tracks authors by ID only. Names and titles are appended as they arrive,
    without a shuffle, and joined to the top users at read time.
    """
    shortlist = Shortlist(reports.live_pages, f"{checkpoint}/shortlist")
    on_time_writes = writes.where(is_on_time()).select(reports.live_pages.columns)
    author_counts = _running_author_counts(window_changes(writes, ["user_id"]))

    def write_batch(batch: Batch) -> None:
        table = reports.top_users
        is_count_row = F.isnotnull("time_start")
        if not batch.is_in(table):
            batch.append_to(reports.live_pages, batch.rows.where(~is_count_row))
            window_starts = shortlist.take_in(
                batch, batch.rows.where(is_count_row).select(author_counts.columns)
            )
            table.replace_times(
                window_starts,
                table.padded(shortlist.leaders(window_starts)),
                batch.mark,
            )

    combined = on_time_writes.unionByName(author_counts, allowMissingColumns=True)
    return _start_report_stream(combined, write_batch, checkpoint, trigger)


STREAMS = {
    HOURLY: start_hourly_stats,
    BOTS: start_bot_stats,
    TOP_USERS: start_top_users,
}


def _start_report_stream(
    changes: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    with with_settings(changes.sparkSession, CHAINED_STATEFUL_CONF):
        return start_stateful(changes, handler, checkpoint, trigger)


def _running_author_counts(changes: DataFrame) -> DataFrame:
    """Compute the running ``page_count`` per window and author from a stream of signed deltas.

    Six consecutive windows form a *block* and share one state entry, with a count per window.
    A page's windows span at most two blocks, so it is shuffled twice rather than six times.
    """
    window_offset = F.hour("time_start") % WINDOW_HOURS
    counts = [
        F.sum(F.when(window_offset == n, F.col("sign"))) for n in range(WINDOW_HOURS)
    ]
    window_start = F.col("block") + hours(F.col("step"))
    # Aggregate each author's pages for an hour in one task, separate from the page state sorts.
    by_author_and_hour = changes.repartition("user_id", "last_start")
    return (
        explode_hours(by_author_and_hour, "time_start", "first_start")
        .where("time_start <= last_start")
        .groupBy((F.col("time_start") - hours(window_offset)).alias("block"), "user_id")
        .agg(F.array(counts).alias("counts"))
        .select("block", "user_id", F.posexplode("counts").alias("step", "page_count"))
        .dropna(subset="page_count")
        .select(window_start.alias("time_start"), "user_id", "page_count")
    )


def _make_increment_writer(
    table: DayTable, compute_deltas: Callable[[DataFrame], DataFrame]
) -> Callable[[Batch], None]:
    """Return a batch handler that adds deltas to the table's only metric and drops zero totals."""
    (metric,) = set(table.columns) - set(table.key)

    def sum_by_key(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(table.key)
            .agg(F.sum(metric).alias(metric))
            .where(F.col(metric) != 0)
        )

    def write_batch(batch: Batch) -> None:
        if not batch.is_in(table):
            table.merge(sum_by_key(compute_deltas(batch.rows)), sum_by_key, batch.mark)

    return write_batch
