"""Shared helpers for starting streaming queries and writing micro-batches exactly once.

Spark replays failed or interrupted batches. To keep writes idempotent, each table commit records
the batch ID as a watermark, and a replayed batch skips the tables it has already committed to.
"""

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.plans.lineage import materialize
from pagetide.session import with_settings
from pagetide.sources.day_table import DayTable, Watermarks
from pagetide.sources.files import Folder

logger = logging.getLogger(__name__)

# A trigger is a processing-time interval, or AVAILABLE_NOW to process all available data and stop.
Trigger = str | None
LIVE: Trigger = "10 seconds"
AVAILABLE_NOW: Trigger = None

STATE_SETTINGS = {
    # Keep state on disk in RocksDB rather than on the heap, and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A no-data micro-batch would only evict state, which the next batch with data does anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_WRITER_ID_FILE = "writer.json"


@dataclass(frozen=True)
class Batch:
    """A micro-batch with its batch ID and writer ID."""

    rows: DataFrame
    number: int
    writer: str

    @property
    def mark(self) -> Watermarks:
        """The batch ID watermark to commit with this batch's rows."""
        return {self.writer: self.number}

    def is_in(self, table: DayTable) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return table.marks().get(self.writer, -1) >= self.number

    def append_to(
        self, table: DayTable, df: DataFrame, watermarks: Watermarks | None = None
    ) -> None:
        """Append ``df`` to ``table`` unless this batch has already been committed to it."""
        if not self.is_in(table):
            table.append(df, {**self.mark, **(watermarks or {})})


def start_stream(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint`` if it has saved progress."""
    trigger_options = (
        {"availableNow": True}
        if trigger is AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler``."""
    writer_id = get_writer_id(stream.sparkSession, checkpoint)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        lambda df, batch_id: handler(Batch(df, batch_id, writer_id))
    )
    return start_stream(writer, checkpoint, trigger)


def start_stateful(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a stateful streaming query using :func:`start_foreach_batch`.

    Each batch is materialized exactly once, which commits its state, so ``handler`` may read its
    rows repeatedly or not at all. ``STATE_SETTINGS`` supplies defaults for unset session configs.
    """

    def materialize_and_handle(batch: Batch) -> None:
        handler(replace(batch, rows=materialize(batch.rows)))

    spark = stream.sparkSession
    missing_settings = {
        k: v for k, v in STATE_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    with with_settings(spark, missing_settings):
        return start_foreach_batch(
            stream, materialize_and_handle, checkpoint, trigger, output_mode
        )


def aggregate_keyed_state(
    stream: DataFrame, key: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key across batches, tagging rows to distinguish new from earlier ones.

    Aggregates may reference ``batch_time``, the timestamp of the batch a row arrived in. In update
    mode, the result has one row per key in the current batch, with that batch's timestamp in ``now``.
    """
    with_batch_time = stream.withColumn("batch_time", F.current_timestamp())
    return (
        with_batch_time.groupBy(*key)
        .agg(*aggregates)
        .withColumn("now", F.current_timestamp())
    )


def is_new_key() -> Column:
    """Return an aggregate for :func:`aggregate_keyed_state` that flags keys new in this batch."""
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")


def get_writer_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create the ID that keys a stream's watermarks. Like batch IDs, it is per checkpoint."""
    checkpoint_dir = Folder(spark, checkpoint)
    if not checkpoint_dir.has(_WRITER_ID_FILE):
        checkpoint_dir.create_json(_WRITER_ID_FILE, f"stream-{uuid.uuid4().hex}")
    return checkpoint_dir.read_json(_WRITER_ID_FILE)


def has_committed_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the checkpoint contains at least one committed batch."""
    return bool(Folder(spark, f"{checkpoint}/commits").names("[0-9]*"))


def run_with_restarts(
    start_query: Callable[[], StreamingQuery],
    attempts: int = 3,
    pause_seconds: float = 5.0,
) -> StreamingQuery:
    """Run a streaming query until it terminates, restarting on failure to retry the batch.

    Re-raises after ``attempts`` consecutive failures, leaving the batch pending in the checkpoint.
    """
    consecutive_failures = 0
    while True:
        query = start_query()
        try:
            query.awaitTermination()
            return query
        except StreamingQueryException:
            made_progress = any(
                progress.numInputRows for progress in query.recentProgress
            )
            consecutive_failures = 1 if made_progress else consecutive_failures + 1
            if consecutive_failures >= attempts:
                raise
            logger.exception("stream failed; restarting in %s s", pause_seconds)
            time.sleep(pause_seconds)
