"""Deduplicate log events by event ID, keeping the first delivery.

``dropDuplicates`` keeps an arbitrary duplicate within a batch. To keep the earliest, this module
stores the log position of each ID's first delivery in state. Payloads bypass the aggregation and
are joined to its output on log position. This keeps them out of the state store and avoids
sending every duplicate of a hot key to one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.ingest.events import accepted_events, field
from pagetide.operators.joins import lookup_join
from pagetide.schemas import LOG_ORDER, LOG_POSITION
from pagetide.sources.day_table import DayTable
from pagetide.streaming.batches import (
    LIVE,
    Trigger,
    is_new_key,
    aggregate_keyed_state,
    start_stateful,
)

DEDUPLICATED_SCHEMA = f"{LOG_POSITION}, event_id string, page_id bigint, created_at timestamp_ntz, payload binary"


def open_deduplicated_events(spark: SparkSession, path: str) -> DayTable:
    """Open the deduplicated events table at ``path``."""
    return DayTable(spark, path, DEDUPLICATED_SCHEMA, "logged_at", day="log_date")


def start_dedup(
    records: DataFrame, output_table: DayTable, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Write the first accepted record for each event ID, with its payload, to ``output_table``.

    IDs are never evicted from state. Records without an ID are not deduplicated.
    """
    payloads = accepted_events(records).select(*LOG_ORDER, "payload")
    combined = _deduplicate_events(records).unionByName(
        payloads, allowMissingColumns=True
    )
    return start_stateful(
        combined,
        lambda batch: batch.append_to(output_table, _join_payloads(batch.rows)),
        checkpoint,
        trigger,
    )


def _deduplicate_events(records: DataFrame) -> DataFrame:
    """Return the first delivery of each event ID not seen in an earlier batch."""
    event_id = field("meta.id")
    fallback_key = F.when(event_id.isNull(), F.struct("log_partition", "log_offset"))
    first_deliveries = aggregate_keyed_state(
        accepted_events(records),
        [event_id.alias("event_id"), fallback_key.alias("stand_in")],
        is_new_key(),
        F.min(F.struct(*LOG_ORDER, "page_id", "created_at")).alias("first"),
    )
    return first_deliveries.where("is_new").select("event_id", "first.*")


def _join_payloads(batch_df: DataFrame) -> DataFrame:
    """Join a batch's first deliveries to their payloads on log position."""
    payloads = batch_df.dropna(subset="payload").select(*LOG_ORDER, "payload")
    return lookup_join(
        payloads, batch_df.where(F.isnull("payload")).drop("payload"), LOG_ORDER
    )
