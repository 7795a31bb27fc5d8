"""Backfill the event log from the captured feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.ingest.events import field, with_event
from pagetide.ingest.feed import payload_lines
from pagetide.operators.ordered import running_sum, scan_groups
from pagetide.operators.ranking import last_per_key
from pagetide.plans.lineage import materialize
from pagetide.sources.event_log import TOPIC, FolderLog


def refill_log(lines: DataFrame, log: FolderLog) -> DataFrame:
    """Append feed events that have no parseable log record, and return the appended records.

    Events are deduplicated by ID, keeping the latest feed line. New records are hash-partitioned
    across the log's partitions and continue their offsets without gaps. The append is atomic, so
    a run can be retried at any point and only appends what is still missing.
    """
    records = log.read(lines.sparkSession)
    max_offsets = sorted(
        records.groupBy("log_partition").agg(F.max("log_offset")).collect()
    ) or [(0, -1)]
    partitions, last_offsets = (
        F.lit(list(values)).cast("array<bigint>") for values in zip(*max_offsets)
    )

    missing = materialize(_missing_events(lines, records))
    bucketed = missing.withColumn("slot", F.pmod(F.hash("event_id"), len(max_offsets)))
    numbered = scan_groups(
        bucketed, ["slot"], ["received_at", "line_id"], place=running_sum(F.lit(1))
    )
    new_records = numbered.select(
        "event_id",
        "line_id",
        F.get(partitions, F.col("slot")).alias("log_partition"),
        (F.get(last_offsets, F.col("slot")) + F.col("place")).alias("log_offset"),
        F.col("received_at").alias("logged_at"),
        F.col("message").cast("binary").alias("payload"),
        F.lit(TOPIC).alias("topic"),
    )
    if not missing.isEmpty():
        log.append(new_records.drop("event_id"))
    return new_records


def _missing_events(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest feed line for each event ID that is missing from the log.

    Ranking log records above feed lines deduplicates and anti-joins in a single shuffle.
    """
    event_id = field("meta.id").alias("event_id")
    feed_events = with_event(
        payload_lines(lines), ["meta.id"], F.col("message")
    ).select(event_id, "received_at", "line_id", "message")
    logged_ids = with_event(records, ["meta.id"]).select(
        event_id, F.lit(True).alias("in_log")
    )
    combined = feed_events.unionByName(logged_ids, allowMissingColumns=True).dropna(
        subset="event_id"
    )
    latest = last_per_key(combined, ["event_id"], ["in_log", "received_at", "line_id"])
    return latest.where(F.isnull("in_log")).drop("in_log")
