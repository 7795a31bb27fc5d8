"""CLI commands. Each takes a session and parsed arguments (``given``) and may return a DataFrame."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.catalog import QUERIES
from pagetide.cli import options
from pagetide.cli.options import (
    open_feed,
    open_log,
    open_records,
    open_store,
    parse_time,
    single_option,
)
from pagetide.functions.clock import utc_now
from pagetide.ingest.archive import archive_events, open_archive
from pagetide.ingest.merge import merge_backlog
from pagetide.ingest.republish import republish
from pagetide.models import bots, segments
from pagetide.models.forecast import forecast_and_report
from pagetide.reports import runs
from pagetide.reports.external import run_hourly_on_external_tables
from pagetide.reports.refresh import refresh_hourly
from pagetide.reports.report_store import ReportStore
from pagetide.reports.windows import (
    hours_in_windows,
    window_due_at,
    windows_due_between,
)
from pagetide.schemas import PAGE_ROWS
from pagetide.serving import lookups
from pagetide.serving.page_index import build_index, read_user_pages
from pagetide.serving.responses import build_response_at
from pagetide.sources.event_log import FolderLog
from pagetide.sources.inputs import literal_rows, stream_files
from pagetide.streaming import closed_hours, live_reports, sessions
from pagetide.streaming.batches import run_with_restarts
from pagetide.streaming.chain import run_pipeline
from pagetide.streaming.dedup import open_deduplicated_events, start_dedup
from pagetide.streaming.delivery import DeliveryTable, start_delivery_watch
from pagetide.streaming.ingest import start_external_ingest, start_ingest, start_relay
from pagetide.streaming.report_loop import ReportLoop, run_ingest_with_reports
from pagetide.streaming.site_totals import open_site_totals, start_site_totals

Job = Callable[[SparkSession, Namespace], DataFrame | None]

COMMANDS: dict[Job, tuple[options.OptionGroup, ...]] = {}

LOG_DIR_OPTION = options.folder("--log", "the event log")
INDEX_OPTION = options.folder("--index", "the index of authors' pages")
MODEL_OPTION = options.folder("--model", "the model and its measured quality")
REPORT_NAME_ARG = single_option("report", choices=runs.REPORTS)
REPORTS_OPTION = options.folder("--reports", "the report tables")
TARGET_OPTION = options.folder("--target", "the result")
USER_ID_ARG = single_option("user_id", type=int)
WRITES_OPTION = options.folder("--writes", "store writes as Parquet")


def command(*groups: options.OptionGroup) -> Callable[[Job], Job]:
    """Register the decorated function as a CLI command with the given option groups."""

    def register(job: Job) -> Job:
        COMMANDS[job] = groups
        return job

    return register


@command(options.feed, options.log, options.stream)
def relay(spark: SparkSession, given: Namespace) -> None:
    """Publish the feed's well-formed payloads to the event log."""
    lines = open_feed(spark, given)
    log = open_log(given)
    run_with_restarts(lambda: start_relay(lines, log, given.checkpoint, given.trigger))


@command(options.log_stream, options.store)
def ingest(spark: SparkSession, given: Namespace) -> None:
    """Stream the event log into the page store."""
    run_with_restarts(lambda: _start_ingest(spark, given, given.checkpoint))


@command(options.log_stream, options.store, REPORTS_OPTION)
def live(spark: SparkSession, given: Namespace) -> None:
    """Run ingestion concurrently with hourly reports scheduled on wall-clock time."""
    run_ingest_with_reports(
        lambda: _start_ingest(spark, given, f"{given.checkpoint}/ingest"),
        ReportLoop(open_store(spark, given), ReportStore(spark, given.reports)),
        f"{given.checkpoint}/reports",
    )


@command(options.feed, options.folder("--root", "log, store, reports and checkpoints"))
def chain(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run new feed data through the log, store and all reports under one root directory."""
    return runs.summarize_windows(run_pipeline(open_feed(spark, given), given.root))


@command(WRITES_OPTION, options.store)
def load(spark: SparkSession, given: Namespace) -> None:
    """Load the writes of an existing page table into the store."""
    open_store(spark, given).load(spark.read.schema(PAGE_ROWS).parquet(given.writes))


@command(options.external, options.store)
def import_pages(spark: SparkSession, given: Namespace) -> None:
    """Import the current pages from an external table into the store."""
    open_store(spark, given).import_pages(
        options.open_external(given).read_pages(spark)
    )


@command(options.log_stream, options.external)
def ingest_external(spark: SparkSession, given: Namespace) -> None:
    """Stream the event log into an external page table."""
    source_and_sink = open_log(given), options.open_external(given)
    stream_args = given.start, given.batch_records, given.trigger
    run_with_restarts(
        lambda: start_external_ingest(
            spark, *source_and_sink, given.checkpoint, *stream_args
        )
    )


@command(options.external, options.external_reports, options.clock)
def report_external(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run the hourly job against external page and report tables."""
    pages = options.open_external(given)
    reports = options.open_external_reports(given)
    return run_hourly_on_external_tables(spark, pages, reports, given.clock)


@command(LOG_DIR_OPTION, options.store)
def merge(spark: SparkSession, given: Namespace) -> DataFrame:
    """Upsert a file-based log into the store in one batch and return row counts by action."""
    merged = merge_backlog(FolderLog(given.log).read(spark), open_store(spark, given))
    return merged.groupBy("action").count()


@command(
    options.store,
    single_option("--before", type=date.fromisoformat, help="default: today"),
)
def compact(spark: SparkSession, given: Namespace) -> None:
    """Compact the store's closed daily partitions to one row per page."""
    open_store(spark, given).compact(given.before or utc_now().date())


@command(options.store, REPORTS_OPTION)
def unused_folders(spark: SparkSession, given: Namespace) -> DataFrame:
    """List directories superseded by rewrites. Delete them only while no job is running."""
    tables = (
        *open_store(spark, given).tables(),
        *ReportStore(spark, given.reports).tables(),
    )
    unused_paths = [(path,) for table in tables for path in table.unused_folders()]
    return literal_rows(spark, "folder string", unused_paths)


@command(LOG_DIR_OPTION, TARGET_OPTION)
def archive(spark: SparkSession, given: Namespace) -> None:
    """Archive the events of a file-based log with all their fields."""
    archive_events(FolderLog(given.log).read(spark), open_archive(spark, given.target))


@command(options.store, TARGET_OPTION)
def export(spark: SparkSession, given: Namespace) -> None:
    """Export the stored pages as JSON events to a new directory and verify the output."""
    republish(open_store(spark, given).pages(), given.target)


@command(
    options.store,
    REPORTS_OPTION,
    options.clock,
    single_option("--unless-stored", action="store_true"),
)
def report(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compute and store the three reports for the window that is due."""
    window_starts = [window_due_at(given.clock)]
    pages = open_store(spark, given).pages(hours_in_windows(window_starts))
    reports = ReportStore(spark, given.reports)
    if given.unless_stored:
        return runs.run_if_missing(pages, reports, window_starts)
    return runs.run_hourly(pages, reports, given.clock)


@command(
    options.store,
    REPORTS_OPTION,
    options.clock,
    single_option("--since", type=parse_time, required=True),
)
def catch_up(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compute any missing reports that have become due since the given time."""
    window_starts = windows_due_between(given.since, given.clock)
    pages = open_store(spark, given).pages(hours_in_windows(window_starts))
    return runs.catch_up(pages, ReportStore(spark, given.reports), window_starts)


@command(options.store, REPORTS_OPTION)
def backfill(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the three reports over the store's full history."""
    runs.backfill(open_store(spark, given).pages(), ReportStore(spark, given.reports))


@command(options.store, REPORTS_OPTION)
def sync(spark: SparkSession, given: Namespace) -> None:
    """Recompute the three reports for every window with new writes since the last sync."""
    runs.sync_with_store(open_store(spark, given), ReportStore(spark, given.reports))


@command(WRITES_OPTION, REPORTS_OPTION)
def refresh(spark: SparkSession, given: Namespace) -> DataFrame:
    """Refresh the hourly report from a table of writes and return the changes."""
    writes = spark.read.schema(PAGE_ROWS).parquet(given.writes)
    return refresh_hourly(writes, ReportStore(spark, given.reports).hourly)


@command(REPORT_NAME_ARG, WRITES_OPTION, REPORTS_OPTION, options.stream)
def keep_report(spark: SparkSession, given: Namespace) -> None:
    """Continuously update one report from a file stream of store writes."""
    writes = stream_files(spark, given.writes, PAGE_ROWS)
    reports = ReportStore(spark, given.reports)
    start_query = live_reports.STREAMS[given.report]
    run_with_restarts(
        lambda: start_query(writes, reports, given.checkpoint, given.trigger)
    )


@command(WRITES_OPTION, TARGET_OPTION, options.stream)
def keep_sessions(spark: SparkSession, given: Namespace) -> DataFrame:
    """Continuously update author sessions from a file stream of store writes."""
    writes = stream_files(spark, given.writes, PAGE_ROWS)
    table = sessions.SessionTable(spark, given.target)
    start_query = sessions.start_sessions
    run_with_restarts(
        lambda: start_query(writes, table, given.checkpoint, given.trigger)
    )
    return table.read()


@command(options.log_stream, TARGET_OPTION)
def keep_site_totals(spark: SparkSession, given: Namespace) -> DataFrame:
    """Continuously update the list of sites and their page totals from the event log."""
    records = open_records(spark, given)
    table = open_site_totals(spark, given.target)
    run_with_restarts(
        lambda: start_site_totals(records, table, given.checkpoint, given.trigger)
    )
    return table.read()


@command(
    options.log_stream,
    TARGET_OPTION,
    single_option("--final", action="store_true", help="close all hours"),
)
def count_hours(spark: SparkSession, given: Namespace) -> DataFrame:
    """Count pages per hour and site from the event log, writing each hour once when it closes."""
    records = open_records(spark, given)
    table = closed_hours.ClosedHours(spark, given.target)
    start_query = partial(
        closed_hours.start_hour_counts, records, table, given.checkpoint, given.trigger
    )
    run_with_restarts(start_query)
    if given.final:
        closed_hours.close_open_hours(table, given.checkpoint)
    return table.counts.read()


@command(options.log_stream, TARGET_OPTION)
def dedup(spark: SparkSession, given: Namespace) -> None:
    """Deduplicate the event log into the target table, dropping redelivered events."""
    records = open_records(spark, given)
    table = open_deduplicated_events(spark, given.target)
    run_with_restarts(
        lambda: start_dedup(records, table, given.checkpoint, given.trigger)
    )


@command(options.feed, options.log_stream, TARGET_OPTION)
def watch_delivery(spark: SparkSession, given: Namespace) -> DataFrame:
    """Reconcile the feed with the log to measure delivery latency and detect lost events."""
    streams = open_feed(spark, given), open_records(spark, given)
    table = DeliveryTable(spark, given.target)
    run_with_restarts(
        lambda: start_delivery_watch(*streams, table, given.checkpoint, given.trigger)
    )
    return table.read()


@command(REPORT_NAME_ARG, REPORTS_OPTION, options.clock)
def show_report(spark: SparkSession, given: Namespace) -> DataFrame:
    """Return the stored report for the window that is due, as a nested response."""
    return build_response_at(
        ReportStore(spark, given.reports), given.report, given.clock
    )


@command(REPORT_NAME_ARG, REPORTS_OPTION, options.clock, options.external)
def publish_report(spark: SparkSession, given: Namespace) -> None:
    """Append the stored report for the window that is due to an external table."""
    report_df = ReportStore(spark, given.reports).window(
        given.report, window_due_at(given.clock)
    )
    options.open_external(given).append(report_df.drop("user_rank"))


@command(options.store)
def domains(spark: SparkSession, given: Namespace) -> DataFrame:
    """List all sites with at least one page, in sorted order."""
    return lookups.get_domains(open_store(spark, given).pages())


@command(USER_ID_ARG, options.store)
def user_pages(spark: SparkSession, given: Namespace) -> DataFrame:
    """List an author's pages, oldest first."""
    pages = open_store(spark, given).pages_where(F.col("user_id") == given.user_id)
    return lookups.get_user_pages(pages, given.user_id)


@command(single_option("domain"), options.store)
def domain_count(spark: SparkSession, given: Namespace) -> DataFrame:
    """Return the page count for a site."""
    pages = open_store(spark, given).pages_where(F.col("domain") == given.domain)
    return lookups.count_domain_pages(pages, given.domain)


@command(single_option("page_id", type=int), options.store)
def page(spark: SparkSession, given: Namespace) -> DataFrame:
    """Look up a page by ID, returning no rows if it does not exist."""
    return lookups.get_page_by_id(open_store(spark, given).pages(), given.page_id)


@command(
    single_option("start", type=parse_time),
    single_option("end", type=parse_time),
    options.store,
)
def active_users(spark: SparkSession, given: Namespace) -> DataFrame:
    """List the authors who created pages between two timestamps, inclusive."""
    store = open_store(spark, given)
    days = [
        day
        for day in store.writes.days()
        if given.start.date() <= day <= given.end.date()
    ]
    return lookups.get_users_active_between(
        store.pages_of_days(days), given.start, given.end
    )


@command(options.store, INDEX_OPTION)
def index(spark: SparkSession, given: Namespace) -> None:
    """Build a new index of pages by author so that lookups avoid a full scan."""
    build_index(open_store(spark, given).pages(), given.index)


@command(
    USER_ID_ARG,
    INDEX_OPTION,
    single_option("--after", type=int, default=0),
    single_option("--limit", type=int),
)
def indexed_pages(spark: SparkSession, given: Namespace) -> DataFrame:
    """Read an author's pages from an index, optionally paginated with --after and --limit."""
    return read_user_pages(spark, given.index, given.user_id, given.after, given.limit)


@command(
    options.store,
    MODEL_OPTION,
    single_option("--train", action="store_true", help="save a new model"),
)
def score_bots(spark: SparkSession, given: Namespace) -> DataFrame:
    """Score each author for bot-like activity."""
    pages = open_store(spark, given).pages()
    if given.train:
        return bots.train_and_score(pages, given.model)
    model = PipelineModel.load(bots.model_path(given.model))
    return bots.score_authors(model, bots.build_author_features(pages))


@command(
    options.store,
    MODEL_OPTION,
    single_option("--train", action="store_true", help="save new segments"),
)
def segment_authors(spark: SparkSession, given: Namespace) -> DataFrame:
    """Assign each author to one of five segments based on their activity."""
    pages = open_store(spark, given).pages()
    if given.train:
        return segments.fit_and_assign(pages, given.model)
    return segments.Segmentation.load(spark, given.model).assign(
        segments.build_author_profiles(pages)
    )


@command(single_option("day", type=date.fromisoformat), options.store, MODEL_OPTION)
def forecast(spark: SparkSession, given: Namespace) -> DataFrame:
    """Forecast hourly page counts per site for the given day."""
    return forecast_and_report(open_store(spark, given).pages(), given.day, given.model)


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=list(QUERIES), metavar="NAME")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )


@command(_add_query_options, options.folder("--tables", "the input tables"))
def query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a built-in query against a directory of input tables."""
    return QUERIES[given.name](spark, given.tables)


def _start_ingest(
    spark: SparkSession, given: Namespace, checkpoint_dir: str
) -> StreamingQuery:
    log = open_log(given)
    store = open_store(spark, given)
    return start_ingest(
        log, store, checkpoint_dir, given.start, given.batch_records, given.trigger
    )
