"""Sessionize each author's page creations from the stream of store writes.

Spark's built-in session windows send all of an author's rows to one task, and a single
future-dated event can advance the watermark and close every session. This module uses keyed state
only to deduplicate creations, pre-aggregates them into one interval per author and 30-minute
bucket, and then merges the intervals into sessions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.clock import floor_to, hours, minutes
from pagetide.sources.day_table import DayTable
from pagetide.store.pages import has_author
from pagetide.streaming.batches import (
    LIVE,
    Batch,
    Trigger,
    is_new_key,
    aggregate_keyed_state,
    start_stateful,
)

GAP_MINUTES = 30
LATENESS_HOURS = 6

_CREATION_COLUMNS = ("user_id", "created_at", "page_id")
_SESSION_COLUMNS = ("user_id", "session_start", "session_end", "page_count")
_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, page_count bigint"


class SessionTable:
    """Append-only table of partial sessions, so a batch's cost depends only on its own rows.

    A session spanning several batches has a partial session from each. These are merged on read,
    so any session can still grow or merge with another. :meth:`compact` persists the merged result.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.pieces = DayTable(spark, path, _SCHEMA, "session_end")

    def read(self) -> DataFrame:
        """Return all current sessions, including open ones."""
        return join_spans(self.pieces.read())

    def compact(self, before: date) -> None:
        """Merge and rewrite the partial sessions that end before the given date."""
        self.pieces.compact(before, join_spans)


def start_sessions(
    writes: DataFrame, sessions: SessionTable, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Update ``sessions`` from a stream of store writes. A gap over 30 minutes ends a session."""
    is_on_time = F.col("written_at") <= F.col("created_at") + hours(LATENESS_HOURS)
    creations = aggregate_keyed_state(
        writes.where(has_author() & is_on_time), _CREATION_COLUMNS, is_new_key()
    )

    def process_batch(batch: Batch) -> None:
        batch.append_to(sessions.pieces, join_spans(_spans(batch.rows)))

    return start_stateful(creations.where("is_new"), process_batch, checkpoint, trigger)


def join_spans(spans: DataFrame) -> DataFrame:
    """Merge each author's intervals that overlap or are at most ``GAP_MINUTES`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", F.col("session_start") > prev_max_end + minutes(GAP_MINUTES)
        )
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("page_count").alias("page_count"),
        )
        .select(*_SESSION_COLUMNS)
    )


def _spans(creations: DataFrame) -> DataFrame:
    """Aggregate creations by author and gap-sized time bucket, which never spans two sessions."""
    return (
        creations.groupBy("user_id", floor_to(F.col("created_at"), GAP_MINUTES * 60))
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            F.count("*").alias("page_count"),
        )
        .select(*_SESSION_COLUMNS)
    )
