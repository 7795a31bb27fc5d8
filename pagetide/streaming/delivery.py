"""Reconcile the feed and log streams to measure delivery latency and detect lost events.

A stream-stream join would match every line of a duplicated event with every record of it, and
would drop rows behind its watermark. Instead, both streams are unioned into one timeline of
observations per event ID, and each line is matched to the next log record. Timelines are bucketed
into ten-minute slots, so a batch reads only the observations close in time to its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.clock import floor_to, micros_between, minutes, timestamp_lit
from pagetide.ingest.events import field, with_event
from pagetide.ingest.feed import payload_lines
from pagetide.operators.ordered import Scanner, run_with_skew_handling, min_following
from pagetide.sources.day_table import DayTable
from pagetide.streaming.batches import (
    LIVE,
    Batch,
    Trigger,
    aggregate_keyed_state,
    start_stateful,
)

DELIVERY_TIMEOUT_MINUTES = 10

_DELIVERY_SCHEMA = "line_id bigint, event_id string, received_at timestamp_ntz, logged_at timestamp_ntz"
_LOG_HIGH_WATERMARK = "log_front"
_TIMELINE_KEY = ("event_id", "slot")


class DeliveryTable:
    """Feed line delivery results: one row when a line is seen, plus one per improved match."""

    def __init__(self, spark: SparkSession, path: str):
        self.findings = DayTable(spark, path, _DELIVERY_SCHEMA, "received_at")

    def read(self) -> DataFrame:
        """Return one row per line with its lag and status: ``delivered``, ``lost`` or ``pending``."""
        high_watermark = self.findings.time_mark(_LOG_HIGH_WATERMARK)
        received_at = F.col("received_at")
        logged_at = F.col("logged_at")
        is_overdue = (
            _deadline(received_at) <= timestamp_lit(high_watermark)
            if high_watermark
            else F.lit(False)
        )
        status = (
            F.when(logged_at.isNotNull(), "delivered")
            .when(is_overdue, "lost")
            .otherwise("pending")
        )
        return (
            self.findings.read()
            .groupBy("line_id", "event_id", "received_at")
            .agg(F.min(logged_at).alias("logged_at"))
            .withColumn(
                "lag_ms", F.floor(micros_between(received_at, logged_at) / 1000)
            )
            .withColumn("status", status)
        )


def start_delivery_watch(
    lines: DataFrame,
    records: DataFrame,
    table: DeliveryTable,
    checkpoint: str,
    trigger: Trigger = LIVE,
) -> StreamingQuery:
    """Update ``table`` from streams of feed lines and log records. Either may lag the other."""
    event_id = field("meta.id").alias("event_id")
    feed_events = with_event(
        payload_lines(lines), ["meta.id"], F.col("message")
    ).select(
        event_id,
        F.col("received_at").alias("seen_at"),
        F.lit(False).alias("in_log"),
        "line_id",
    )
    log_events = with_event(records, ["meta.id"]).select(
        event_id, F.col("logged_at").alias("seen_at"), F.lit(True).alias("in_log")
    )
    timelines = _build_timelines(
        feed_events.unionByName(log_events, allowMissingColumns=True)
    )

    def write_batch(batch: Batch) -> None:
        if batch.is_in(table.findings):
            return
        max_logged = batch.rows.agg(F.max("log_front")).first()[0]
        high_watermark = max(
            filter(None, [max_logged, table.findings.time_mark(_LOG_HIGH_WATERMARK)]),
            default=None,
        )
        timeline = batch.rows.select(*_TIMELINE_KEY, "now", F.inline("sightings"))
        timeline = timeline.withColumn("is_fresh", F.col("batch_time") == F.col("now"))
        deliveries = run_with_skew_handling(
            timeline.drop("now", "batch_time"), _TIMELINE_KEY, _match_deliveries
        )
        batch.append_to(
            table.findings, deliveries, {_LOG_HIGH_WATERMARK: high_watermark}
        )

    return start_stateful(timelines, write_batch, checkpoint, trigger)


def _build_timelines(observations: DataFrame) -> DataFrame:
    """Return the observations accumulated in state for each event ID and slot updated by a batch.

    Log records are also added to the preceding slot, as they may still match its feed lines.
    Records without an ID only advance the log's high watermark.
    """
    slot_start = floor_to(F.col("seen_at"), DELIVERY_TIMEOUT_MINUTES * 60)
    slots = F.array_compact(
        F.array(
            slot_start,
            F.when(F.col("in_log"), slot_start - minutes(DELIVERY_TIMEOUT_MINUTES)),
        )
    )
    observation = F.struct("seen_at", "in_log", "line_id", "batch_time")
    return aggregate_keyed_state(
        observations.withColumn("slot", F.explode(slots)),
        _TIMELINE_KEY,
        F.collect_set(F.when(F.isnotnull("event_id"), observation)).alias("sightings"),
        F.max(F.when(F.col("in_log"), F.col("seen_at"))).alias("log_front"),
    )


def _match_deliveries(timeline: DataFrame, scan: Scanner) -> DataFrame:
    """Match feed lines to the next log record, returning new lines and lines with a new match."""
    log_record = F.when(F.col("in_log"), F.struct("seen_at", "is_fresh"))
    # Sort feed lines before log records on ties, so a record with the same timestamp can match.
    order_by = ["seen_at", "in_log", "line_id"]
    with_next_record = scan(
        timeline, _TIMELINE_KEY, order_by, next=min_following(log_record)
    )
    is_match = F.col("next.seen_at") <= _deadline(F.col("seen_at"))
    return with_next_record.where(
        ~F.col("in_log") & (F.col("is_fresh") | (is_match & F.col("next.is_fresh")))
    ).select(
        "line_id",
        "event_id",
        F.col("seen_at").alias("received_at"),
        F.when(is_match, F.col("next.seen_at")).alias("logged_at"),
    )


def _deadline(received_at: Column) -> Column:
    return received_at + minutes(DELIVERY_TIMEOUT_MINUTES)
