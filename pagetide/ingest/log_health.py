"""Event log health checks: throughput, offset gaps, redeliveries and store reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import floor_to
from pagetide.ingest.events import field, validate_records, logged_pages, with_event
from pagetide.operators.joins import lookup_join
from pagetide.operators.ordered import max_preceding, scan_groups
from pagetide.operators.spans import collapse_to_spans
from pagetide.plans.lineage import materialize
from pagetide.schemas import PAGE_KEY
from pagetide.sources.event_log import LIVE_BATCH_RECORDS
from pagetide.store.pages import get_current_pages

_RECONCILED_COLUMNS = ("domain", "title", "user_id", "is_bot")


def trigger_load(
    records: DataFrame,
    trigger_seconds: int = 10,
    records_per_batch: int = LIVE_BATCH_RECORDS,
) -> DataFrame:
    """Count the records and required micro-batches for each streaming trigger interval."""
    return (
        validate_records(records)
        .groupBy(floor_to(F.col("logged_at"), trigger_seconds).alias("slot_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(~F.col("rejected")).alias("accepted"),
            F.count_if("rejected").alias("rejected"),
        )
        .withColumn(
            "status", F.when(F.col("accepted") > 0, "written").otherwise("skipped")
        )
        .withColumn("batches_needed", F.ceil(F.col("records") / records_per_batch))
    )


def offset_gaps(records: DataFrame, block_offsets: int = 1024) -> DataFrame:
    """Find missing offset ranges between consecutive records in each log partition.

    Blocks of contiguous offsets are collapsed to their endpoints before any shuffle.
    Only blocks that contain gaps are checked record by record.
    """
    offset = F.col("log_offset")
    spans = collapse_to_spans(
        records,
        ["log_partition"],
        block=F.call_function("div", offset, F.lit(block_offsets)),
        row=F.struct(offset, "logged_at"),
        is_uniform=F.count("*") == F.max(offset) - F.min(offset) + 1,
    )
    return (
        scan_groups(
            spans, ["log_partition"], ["first"], before=max_preceding(F.col("last"))
        )
        .selectExpr(
            "log_partition",
            "before.log_offset + 1 AS first_missing",
            "first.log_offset - 1 AS last_missing",
            "first.log_offset - before.log_offset - 1 AS missing_records",
            "before.logged_at AS logged_before",
            "first.logged_at AS logged_after",
        )
        .where("missing_records > 0")
    )


def redeliveries(records: DataFrame) -> DataFrame:
    """Find duplicate event IDs in the log. A single payload version indicates plain retries.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    deliveries = with_event(records, ["meta.id"]).select(
        field("meta.id").alias("event_id"),
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        "log_partition",
        "logged_at",
    )
    return (
        deliveries.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("log_partition").alias("partition_count"),
            F.count_distinct("digest").alias("payload_versions"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .where(F.col("deliveries") > 1)
    )


def reconcile(records: DataFrame, writes: DataFrame) -> DataFrame:
    """Compare each logged page with the store and label it missing, different or same.

    Records logged after the store's last write are excluded, as they are not expected there yet.
    The store has far more history than the log, so only the hours found in the log are shuffled.
    """
    last_written_at = writes.agg(F.max("written_at")).scalar()
    expected = logged_pages(records.where(F.col("logged_at") <= last_written_at))
    logged = materialize(
        expected.select(*PAGE_KEY, "log_partition", "log_offset", *_RECONCILED_COLUMNS)
    )
    logged_hours = logged.select("event_hour").distinct()
    recent_writes = lookup_join(writes, logged_hours, ["event_hour"], "left_semi")
    stored = get_current_pages(recent_writes).select(
        *PAGE_KEY, F.struct(*_RECONCILED_COLUMNS).alias("stored")
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("stored") == F.struct(*_RECONCILED_COLUMNS), "same")
        .otherwise("different")
    )
    return logged.join(stored, list(PAGE_KEY), "left").select(
        "created_at", "page_id", "log_partition", "log_offset", status.alias("status")
    )
