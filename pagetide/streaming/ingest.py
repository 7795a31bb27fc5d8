"""Streaming queries that relay feed events to the log and ingest the log into the page store."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.clock import epoch_micros
from pagetide.ingest.events import latest_event_per_page
from pagetide.ingest.feed import feed_messages
from pagetide.ingest.intake import ParsedBatch, take_in, with_validation_results
from pagetide.plans.parallel import run_in_parallel
from pagetide.sources.event_log import (
    LIVE_BATCH_RECORDS,
    EventLog,
    StartPosition,
    read_start_positions,
)
from pagetide.sources.external import ExternalTable
from pagetide.sources.inputs import literal_rows
from pagetide.store.page_store import LOGGED_UNTIL, PROGRESS_SCHEMA, PageStore
from pagetide.streaming.batches import (
    LIVE,
    Batch,
    Trigger,
    start_foreach_batch,
    start_stream,
    get_writer_id,
)

logger = logging.getLogger(__name__)


def start_relay(
    lines: DataFrame, log: EventLog, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Publish well-formed payloads from a stream of feed lines and dead-letter malformed ones."""
    publisher = log.publisher(
        feed_messages(lines), get_writer_id(lines.sparkSession, checkpoint)
    )
    return start_stream(publisher, checkpoint, trigger)


def start_ingest(
    log: EventLog,
    store: PageStore,
    checkpoint: str,
    start: StartPosition = "earliest",
    batch_records: int | None = LIVE_BATCH_RECORDS,
    trigger: Trigger = LIVE,
) -> StreamingQuery:
    """Stream the log into the page store, in batches of at most ``batch_records`` records.

    Invalid records are quarantined without affecting other records. A failed write stops the
    query before the batch is committed, so a restart retries the same batch.
    """
    records = with_validation_results(
        log.stream(store.spark, checkpoint, start, batch_records)
    )
    return start_foreach_batch(
        records, lambda batch: _store_batch(batch, store), checkpoint, trigger
    )


def start_external_ingest(
    spark: SparkSession,
    log: EventLog,
    table: ExternalTable,
    checkpoint: str,
    start: StartPosition = "earliest",
    batch_records: int | None = LIVE_BATCH_RECORDS,
    trigger: Trigger = LIVE,
) -> StreamingQuery:
    """Upsert accepted events from the log stream directly into an external page table.

    A failed write stops the query before the batch is committed, so a restart retries it.
    Pages are versioned by log position, which makes batch writes idempotent.
    """
    version_columns = [
        epoch_micros(F.col("logged_at")),
        F.col("log_partition"),
        F.col("log_offset"),
    ]

    def write_batch(batch: Batch) -> None:
        with take_in(batch.rows) as parsed:
            if parsed.total("accepted"):
                table.upsert(latest_event_per_page(parsed.accepted()), version_columns)
        _log_batch(batch, parsed)

    records = with_validation_results(
        log.stream(spark, checkpoint, start, batch_records)
    )
    return start_foreach_batch(
        records.drop("payload"), write_batch, checkpoint, trigger
    )


def _store_batch(batch: Batch, store: PageStore) -> None:
    """Write a batch's pages, quarantined records and progress metrics, skipping empty outputs."""
    with take_in(batch.rows) as parsed:
        progress_rows = [(batch.number, *stats) for stats in parsed.tallies]
        outputs = [
            (store.writes, store.as_writes(parsed.accepted()), "accepted"),
            (store.quarantine, parsed.quarantined(), "quarantined"),
            (
                store.progress,
                literal_rows(store.spark, PROGRESS_SCHEMA, progress_rows).coalesce(1),
                "records",
            ),
        ]
        non_empty_outputs = [
            (table, df) for table, df, metric in outputs if parsed.total(metric)
        ]
        log_timestamps = [
            store.logged_until(),
            *(stats.last_logged_at for stats in parsed.tallies),
        ]
        watermarks = {LOGGED_UNTIL: max(filter(None, log_timestamps), default=None)}
        run_in_parallel(
            store.spark,
            (
                partial(batch.append_to, *output, watermarks)
                for output in non_empty_outputs
            ),
        )
    _log_batch(batch, parsed)


def _log_batch(batch: Batch, parsed: ParsedBatch) -> None:
    totals = map(parsed.total, ("records", "accepted", "rejected"))
    logger.info("batch %d: %d records, %d stored, %d rejected", batch.number, *totals)


def get_partition_progress(store: PageStore, checkpoint: str) -> DataFrame:
    """Return the initially skipped backlog and the ingestion progress for each log partition."""
    consumed = (
        store.progress.read()
        .groupBy("log_partition")
        .agg(
            F.sum("records").alias("consumed"),
            F.sum("accepted").alias("accepted"),
            F.max("last_offset").alias("last_offset"),
        )
    )
    return (
        read_start_positions(store.spark, checkpoint)
        .join(consumed, "log_partition", "full")
        .fillna(0, ["skipped", "consumed", "accepted"])
    )
