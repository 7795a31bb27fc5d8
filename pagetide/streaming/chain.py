"""End-to-end pipeline from feed lines through the event log and page store to reports."""

from pyspark.sql import DataFrame

from pagetide.reports.report_store import ReportStore
from pagetide.reports.runs import sync_with_store
from pagetide.sources.event_log import BULK_SEGMENT_RECORDS, FolderLog
from pagetide.store.page_store import PageStore
from pagetide.streaming.batches import AVAILABLE_NOW, run_with_restarts
from pagetide.streaming.ingest import start_ingest, start_relay


def run_pipeline(lines: DataFrame, root: str) -> ReportStore:
    """Relay and ingest new feed lines from a stream, then update the three reports.

    The log, store, reports and both checkpoints are stored under ``root``. Malformed lines go to
    a dead-letter topic in the log and invalid events to the store's quarantine table, each with
    a reason. Rerunning without new lines leaves every table unchanged.
    """
    spark = lines.sparkSession
    log = FolderLog(f"{root}/log", BULK_SEGMENT_RECORDS)
    store = PageStore(spark, f"{root}/store")
    reports = ReportStore(spark, f"{root}/reports")
    run_with_restarts(
        lambda: start_relay(lines, log, f"{root}/relay-checkpoint", AVAILABLE_NOW)
    )
    run_with_restarts(
        lambda: start_ingest(
            log, store, f"{root}/ingest-checkpoint", "earliest", None, AVAILABLE_NOW
        )
    )
    sync_with_store(store, reports)
    return reports
