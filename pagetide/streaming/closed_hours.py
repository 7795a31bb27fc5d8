"""Count pages per hour and site directly from the log, emitting each window once when it closes."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.clock import from_zoned, hours, timestamp_lit, to_zoned
from pagetide.ingest.events import accepted_events
from pagetide.plans.lineage import materialize
from pagetide.reports.definitions import hourly_stats
from pagetide.schemas import HOURLY_STATS
from pagetide.sources.day_table import DayTable
from pagetide.sources.inputs import literal_rows
from pagetide.store.pages import has_site
from pagetide.streaming.batches import (
    LIVE,
    Batch,
    Trigger,
    has_committed_batch,
    start_stateful,
)

logger = logging.getLogger(__name__)

ALLOWED_LATENESS = timedelta(hours=6)

_LATE_ROWS_SCHEMA = "batch_id bigint, last_logged_at timestamp_ntz, late_rows bigint"
_CLOSED_UNTIL = "closed_until"
# Watermark keys for the maximum event time as of the last batch and the batch before it.
_NEWEST = "newest"
_NEWEST_BEFORE = "newest_before"


class ClosedHours:
    """Tables of finalized hourly counts (``counts``) and late row counts per batch (``late``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.counts = DayTable(spark, f"{path}/counts", HOURLY_STATS, "hour_bucket")
        self.late = DayTable(spark, f"{path}/late", _LATE_ROWS_SCHEMA, "last_logged_at")

    def late_rows(self) -> int:
        """Return the total late rows dropped across batches and restarts, including duplicates."""
        return self.late.read().agg(F.sum("late_rows")).first()[0] or 0


def start_hour_counts(
    records: DataFrame,
    table: ClosedHours,
    checkpoint: str,
    trigger: Trigger = LIVE,
    allowance: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each hour's counts once the maximum event time is ``allowance`` past the window end.

    Spark keeps one state entry per page until its window closes, so state holds roughly
    ``allowance`` worth of page keys. Duplicates are combined before the shuffle and counted once.
    Late events for closed windows are dropped, and their count is stored and logged per batch.
    """
    events = accepted_events(records).where(has_site())
    closed_pages = (
        events.withColumn("instant", to_zoned(F.col("created_at")))
        .withWatermark("instant", f"{allowance // timedelta(seconds=1)} seconds")
        .groupBy(F.window("instant", "1 hour"), "domain", "page_id", "created_at")
        .count()
    )

    def write_batch(batch: Batch) -> None:
        batch.append_to(table.counts, _count_hourly_pages(table.counts, batch.rows))
        if not batch.is_in(table.late):
            _record_late_rows(batch, table.late, allowance)

    # The aggregation does not expose dropped rows, so union in all event timestamps to count them.
    event_times = events.select("logged_at", "created_at", "event_hour")
    combined = closed_pages.unionByName(event_times, allowMissingColumns=True)
    return start_stateful(combined, write_batch, checkpoint, trigger, "append")


def close_open_hours(table: ClosedHours, checkpoint: str) -> None:
    """Flush the open hourly windows from a stopped query's state store at the end of the input.

    Flushed hours are final: a restarted query writes only later hours.
    """
    counts_table = table.counts
    if not has_committed_batch(counts_table.spark, checkpoint):
        return
    state = counts_table.spark.read.format("statestore").load(checkpoint)
    pending_counts = materialize(
        _count_hourly_pages(counts_table, state.select("key.*"))
    )
    if last_hour := pending_counts.agg(F.max("hour_bucket")).first()[0]:
        counts_table.append(pending_counts, {_CLOSED_UNTIL: last_hour})
    logger.info("%d rows in all were dropped as late", table.late_rows())


def _record_late_rows(batch: Batch, late_table: DayTable, allowance: timedelta) -> None:
    """Store and log the number of late rows in a batch.

    A row is late if its window was closed by the previous batch's watermark, which is derived
    from the events seen before that batch.
    """
    prev_max_time = late_table.time_mark(_NEWEST_BEFORE)
    max_time = late_table.time_mark(_NEWEST)
    closes_at = F.col("event_hour") + hours(1) + F.lit(allowance)
    is_late = (
        closes_at <= timestamp_lit(prev_max_time) if prev_max_time else F.lit(False)
    )
    event_times = batch.rows.dropna(subset="logged_at")
    metrics = event_times.agg(
        F.max("logged_at"), F.count_if(is_late), F.max("created_at")
    )
    max_logged, late_count, max_created = metrics.first()
    rows = literal_rows(
        late_table.spark,
        _LATE_ROWS_SCHEMA,
        [(batch.number, max_logged, late_count)] if max_logged else [],
    )
    watermarks = {
        _NEWEST_BEFORE: max_time,
        _NEWEST: max(filter(None, [max_time, max_created]), default=None),
    }
    batch.append_to(late_table, rows, watermarks)
    logger.info("batch %d: %d rows were dropped as late", batch.number, late_count)


def _count_hourly_pages(table: DayTable, pages: DataFrame) -> DataFrame:
    """Count pages per hour and site, excluding hours already flushed by :func:`close_open_hours`."""
    counts = hourly_stats(
        pages.withColumn("event_hour", from_zoned(F.col("window.start")))
    )
    closed_until = table.time_mark(_CLOSED_UNTIL)
    return (
        counts.where(F.col("hour_bucket") > timestamp_lit(closed_until))
        if closed_until
        else counts
    )
