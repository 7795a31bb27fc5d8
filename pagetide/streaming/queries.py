"""Run streaming queries to completion over an input directory and return their output tables.

Order-independent queries read the input files in place. Queries that need the log in time
order read a single sorted copy.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.ingest.events import field, with_event
from pagetide.plans.parallel import run_in_parallel
from pagetide.reports.report_store import BOTS, HOURLY, TOP_USERS, ReportStore
from pagetide.reports.runs import summarize_windows
from pagetide.schemas import PAGE_COLUMNS
from pagetide.session import new_work_folder
from pagetide.sources.backlog import (
    write_sorted_log,
    in_merged_batches,
    write_time_batches,
    split_oversized_files,
)
from pagetide.sources.event_log import (
    BULK_BATCH_RECORDS,
    BULK_SEGMENT_RECORDS,
    LIVE_BATCH_RECORDS,
    FolderLog,
)
from pagetide.sources.file_tables import export_pages
from pagetide.sources.inputs import read_table, stream_table, table_path
from pagetide.store.page_store import PageStore
from pagetide.store.pages import read_pages
from pagetide.streaming import live_reports
from pagetide.streaming.batches import AVAILABLE_NOW, run_with_restarts
from pagetide.streaming.chain import run_pipeline
from pagetide.streaming.closed_hours import (
    ClosedHours,
    close_open_hours,
    start_hour_counts,
)
from pagetide.streaming.dedup import open_deduplicated_events, start_dedup
from pagetide.streaming.delivery import DeliveryTable, start_delivery_watch
from pagetide.streaming.ingest import (
    get_partition_progress,
    start_external_ingest,
    start_ingest,
    start_relay,
)
from pagetide.streaming.report_loop import ReportLoop, run_ingest_with_reports
from pagetide.streaming.sessions import SessionTable, start_sessions
from pagetide.streaming.site_totals import open_site_totals, start_site_totals

DEFAULT_FIRST_START = datetime(2025, 4, 2)
# The watermark only advances between batches, so cap each batch's span at the allowed lateness.
BATCH_SPAN_HOURS = 6


def feed_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the feed to a new log and return the logged messages."""
    target, checkpoint = _target_and_checkpoint_paths(spark, "relay")
    log = FolderLog(target, BULK_SEGMENT_RECORDS)
    lines = stream_table(spark, data_dir, "feed_lines")
    run_with_restarts(lambda: start_relay(lines, log, checkpoint, AVAILABLE_NOW))
    return with_event(log.read(spark), ["meta.id"]).select(
        "line_id",
        "connection_id",
        field("meta.id").alias("event_id"),
        F.col("payload").cast("string").alias("message"),
    )


def stream_ingest(
    spark: SparkSession, data_dir: str, batch_records: int = BULK_BATCH_RECORDS
) -> DataFrame:
    """Ingest the whole log into a new store in bounded batches, and return its pages."""
    store = PageStore(spark, new_work_folder(spark, "ingest"))
    for log, checkpoint in _bounded_logs(spark, data_dir, batch_records):
        start_query = partial(
            start_ingest,
            log,
            store,
            checkpoint,
            "earliest",
            batch_records,
            AVAILABLE_NOW,
        )
        run_with_restarts(start_query)
    return store.pages().select(*PAGE_COLUMNS)


def external_table_ingest(
    spark: SparkSession, data_dir: str, batch_records: int = BULK_BATCH_RECORDS
) -> DataFrame:
    """Ingest the whole log into an external table seeded with the existing pages, and return it."""
    table = export_pages(
        read_pages(spark, data_dir), new_work_folder(spark, "external-pages")
    )
    for log, checkpoint in _bounded_logs(spark, data_dir, batch_records):
        options = {"batch_records": batch_records, "trigger": AVAILABLE_NOW}
        run_with_restarts(
            partial(start_external_ingest, spark, log, table, checkpoint, **options)
        )
    return table.read_pages(spark).withColumnsRenamed(table.names)


def stream_ingest_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = DEFAULT_FIRST_START
) -> DataFrame:
    """Ingest from the latest offsets as of ``first_start`` and return per-partition progress."""
    target, checkpoint = _target_and_checkpoint_paths(spark, "ingest")
    log = FolderLog(table_path(data_dir, "log_records"))
    store = PageStore(spark, target)
    run_with_restarts(
        lambda: start_ingest(log, store, checkpoint, first_start, None, AVAILABLE_NOW)
    )
    return get_partition_progress(store, checkpoint)


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the feed to the three reports and return a summary of each window."""
    lines = stream_table(spark, data_dir, "feed_lines")
    return summarize_windows(run_pipeline(lines, new_work_folder(spark, "chain")))


def live_ingest_with_reports(
    spark: SparkSession,
    data_dir: str,
    batch_records: int = LIVE_BATCH_RECORDS,
    every: str = "200 milliseconds",
    merged_records: int = BULK_BATCH_RECORDS,
) -> DataFrame:
    """Run ingestion and the report loop concurrently on one store and return the report runs.

    The store is seeded with the existing pages. Because the input is historical, the loop polls
    ingestion progress in log time instead of the wall clock, at the interval given by ``every``.
    As in any live run, a report only sees the pages stored so far.

    A window becomes due when a batch of ``batch_records`` reaches its hour. Consecutive batches
    with no window due between them are merged, up to ``merged_records`` records.
    """
    target, checkpoint = _target_and_checkpoint_paths(spark, "live")
    store = PageStore(spark, f"{target}/store")
    reports = ReportStore(spark, f"{target}/reports")
    records, pages = (
        read_table(spark, data_dir, name) for name in ("log_records", "page_rows")
    )
    copy_log = partial(
        in_merged_batches, records, batch_records, merged_records, f"{target}/log"
    )
    log, _ = run_in_parallel(spark, [copy_log, partial(store.load, pages)])
    loaded_until = store.last_write()

    def get_log_time() -> datetime | None:
        return max(filter(None, [loaded_until, store.logged_until()]), default=None)

    run_ingest_with_reports(
        lambda: start_ingest(
            log,
            store,
            f"{checkpoint}/ingest",
            "earliest",
            merged_records,
            AVAILABLE_NOW,
        ),
        ReportLoop(store, reports, get_log_time),
        f"{checkpoint}/reports",
        every,
    )
    return reports.runs()


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly report from the stream of store writes."""
    return _run_live_report(spark, data_dir, HOURLY)


def stream_bot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bot report from the stream of store writes."""
    return _run_live_report(spark, data_dir, BOTS)


def stream_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top users report from the stream of store writes."""
    return _run_live_report(spark, data_dir, TOP_USERS)


def stream_watermarked_counts(
    spark: SparkSession, data_dir: str, batch_records: int = BULK_BATCH_RECORDS
) -> DataFrame:
    """Count logged pages per hour and site, writing each hourly window once when it closes.

    Batching depends only on the records and the limit, so the same rows are late on any cluster.
    """
    target, checkpoint = _target_and_checkpoint_paths(spark, "closed-hours")
    table = ClosedHours(spark, target)
    source_records = read_table(spark, data_dir, "log_records")
    log = write_time_batches(
        source_records,
        batch_records,
        BATCH_SPAN_HOURS,
        new_work_folder(spark, "timed-log"),
    )
    records = log.stream(spark, checkpoint, "earliest", batch_records)
    run_with_restarts(
        lambda: start_hour_counts(records, table, checkpoint, AVAILABLE_NOW)
    )
    close_open_hours(table, checkpoint)
    return table.counts.read()


def stream_dedup_events(
    spark: SparkSession, data_dir: str, batch_records: int = BULK_BATCH_RECORDS
) -> DataFrame:
    """Deduplicate the log, keeping the first delivery of each event."""
    target, checkpoint = _target_and_checkpoint_paths(spark, "dedup")
    dedup_table = open_deduplicated_events(spark, target)
    log = _ordered_log(spark, data_dir, batch_records)
    records = log.stream(spark, checkpoint, "earliest", batch_records)
    run_with_restarts(
        lambda: start_dedup(records, dedup_table, checkpoint, AVAILABLE_NOW)
    )
    return dedup_table.read().drop("payload")


def stream_domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site totals from the stream of log records."""
    target, checkpoint = _target_and_checkpoint_paths(spark, "site-totals")
    totals = open_site_totals(spark, target)
    records = stream_table(spark, data_dir, "log_records")
    run_with_restarts(
        lambda: start_site_totals(records, totals, checkpoint, AVAILABLE_NOW)
    )
    return totals.read()


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build author sessions from the stream of store writes."""
    target, checkpoint = _target_and_checkpoint_paths(spark, "sessions")
    sessions = SessionTable(spark, target)
    writes = stream_table(spark, data_dir, "page_rows")
    run_with_restarts(
        lambda: start_sessions(writes, sessions, checkpoint, AVAILABLE_NOW)
    )
    return sessions.read()


def stream_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each feed event reached the log, or whether it is lost or still pending."""
    target, checkpoint = _target_and_checkpoint_paths(spark, "deliveries")
    table = DeliveryTable(spark, target)
    lines = stream_table(spark, data_dir, "feed_lines")
    records = stream_table(spark, data_dir, "log_records")
    run_with_restarts(
        lambda: start_delivery_watch(lines, records, table, checkpoint, AVAILABLE_NOW)
    )
    return table.read()


def _target_and_checkpoint_paths(spark: SparkSession, job: str) -> tuple[str, str]:
    work_dir = new_work_folder(spark, job)
    return f"{work_dir}/target", f"{work_dir}/checkpoint"


def _bounded_logs(
    spark: SparkSession, data_dir: str, limit: int
) -> list[tuple[FolderLog, str]]:
    """Split files over ``limit`` records and pair each resulting log with a new checkpoint."""
    staging_dir, checkpoint_root = _target_and_checkpoint_paths(spark, "backlog")
    logs = split_oversized_files(
        spark, table_path(data_dir, "log_records"), limit, staging_dir
    )
    return [(log, f"{checkpoint_root}/{index}") for index, log in enumerate(logs)]


def _ordered_log(spark: SparkSession, data_dir: str, limit: int) -> FolderLog:
    records = read_table(spark, data_dir, "log_records")
    return write_sorted_log(records, limit, new_work_folder(spark, "ordered-log"))


def _run_live_report(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    target, checkpoint = _target_and_checkpoint_paths(spark, f"live-{report}")
    reports = ReportStore(spark, target)
    writes = stream_table(spark, data_dir, "page_rows")
    run_with_restarts(
        lambda: live_reports.STREAMS[report](writes, reports, checkpoint, AVAILABLE_NOW)
    )
    return reports.read(report)
