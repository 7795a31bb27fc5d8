"""Batch ingestion jobs and checks that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.ingest import log_health
from pagetide.ingest.archive import archive_events, open_archive
from pagetide.ingest.events import accepted_events
from pagetide.ingest.feed import connection_stats
from pagetide.ingest.intake import quarantine_invalid_records
from pagetide.ingest.merge import merge_backlog
from pagetide.ingest.refill import refill_log
from pagetide.ingest.republish import republish
from pagetide.ingest.schema_drift import profile_fields
from pagetide.schemas import PAGE_COLUMNS
from pagetide.session import new_work_folder
from pagetide.sources.event_log import BULK_SEGMENT_RECORDS, FolderLog
from pagetide.sources.inputs import read_table
from pagetide.store.page_store import PageStore
from pagetide.store.pages import read_pages


def parse_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted log records as flat, typed rows with their partition and offset."""
    events = accepted_events(read_table(spark, data_dir, "log_records"))
    return events.select("log_partition", "log_offset", *PAGE_COLUMNS)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return records that cannot be stored or cannot be used in reports."""
    quarantine = PageStore(spark, new_work_folder(spark, "quarantine")).quarantine
    quarantine_invalid_records(read_table(spark, data_dir, "log_records"), quarantine)
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return quarantine.read().select(
        "log_partition", "log_offset", "reason", "rejected", "event_id", payload_bytes
    )


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records read, accepted and rejected per ten-second trigger interval."""
    return log_health.trigger_load(read_table(spark, data_dir, "log_records"))


def merge_log_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into a store of the existing pages; return each page with its merge action."""
    store = PageStore(spark, new_work_folder(spark, "merge"))
    store.load(read_table(spark, data_dir, "page_rows"))
    return merge_backlog(read_table(spark, data_dir, "log_records"), store)


def feed_connection_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed connection's lines by type and flag connections that dropped mid-event."""
    return connection_stats(read_table(spark, data_dir, "feed_lines"))


def republish_pages_as_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored pages as JSON events, verify them, and return the messages."""
    published = republish(
        read_pages(spark, data_dir), new_work_folder(spark, "republished")
    )
    return published.select("created_at", "page_id", "rev_timestamp", "message")


def archive_full_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full log events and return fields that are only available in the archive."""
    archive = open_archive(spark, new_work_folder(spark, "archive"))
    archive_events(read_table(spark, data_dir, "log_records"), archive)
    return archive.read().select(
        "log_partition",
        "log_offset",
        F.to_date("logged_at").alias("log_date"),
        F.col("event.$schema").alias("schema_name"),
        "event.meta.domain",
        F.col("event.comment").alias("comment_text"),
        "event.page_namespace",
        "event.rev_id",
        "event.rev_len",
        "event.performer.user_edit_count",
        F.col("event.rev_slots.main.rev_slot_size").alias("main_slot_size"),
        "event.page_is_redirect",
        "event.performer.user_groups",
        F.col("event.performer.user_registration_dt").alias("registered_at"),
    )


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field path and JSON type in the log, including undeclared fields."""
    return profile_fields(read_table(spark, data_dir, "log_records"))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the log."""
    return log_health.offset_gaps(read_table(spark, data_dir, "log_records"))


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events delivered to the log more than once."""
    return log_health.redeliveries(read_table(spark, data_dir, "log_records"))


def log_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged page with the store and label it missing, different or same."""
    records = read_table(spark, data_dir, "log_records")
    return log_health.reconcile(records, read_table(spark, data_dir, "page_rows"))


def refill_log_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the log with missing feed events and return the appended records."""
    log = FolderLog(new_work_folder(spark, "refill"), BULK_SEGMENT_RECORDS)
    log.append(read_table(spark, data_dir, "log_records"))
    return refill_log(read_table(spark, data_dir, "feed_lines"), log).select(
        "event_id",
        "line_id",
        F.col("logged_at").alias("received_at"),
        "log_partition",
        "log_offset",
        F.col("payload").cast("string").alias("message"),
    )
