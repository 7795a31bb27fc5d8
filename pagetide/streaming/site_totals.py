"""Incrementally maintain the site list and per-site page totals so lookups avoid a scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide.ingest.events import accepted_events
from pagetide.plans.lineage import materialize
from pagetide.sources.day_table import DayTable
from pagetide.store.pages import has_site
from pagetide.streaming.batches import (
    LIVE,
    Batch,
    Trigger,
    is_new_key,
    aggregate_keyed_state,
    start_stateful,
)

TOTALS_SCHEMA = (
    "domain string, page_count bigint, deliveries bigint, "
    "first_logged_at timestamp_ntz, last_created_at timestamp_ntz"
)


def open_site_totals(spark: SparkSession, path: str) -> DayTable:
    """Open the site totals table at ``path``, partitioned by the day each site was first logged."""
    return DayTable(spark, path, TOTALS_SCHEMA, "first_logged_at")


def start_site_totals(
    records: DataFrame, totals: DayTable, checkpoint: str, trigger: Trigger = LIVE
) -> StreamingQuery:
    """Merge each batch of log records into the site totals, counting duplicate pages once.

    Spark's keyed state holds one entry per page for deduplication and one per site for the other
    metrics. Events are counted no matter how late they arrive, so state never expires.
    """
    page_and_site_keys = F.explode(
        F.array(F.struct("page_id", "created_at"), F.lit(None))
    )
    metrics = aggregate_keyed_state(
        accepted_events(records)
        .where(has_site())
        .withColumn("page", page_and_site_keys),
        ["domain", "page"],
        is_new_key(),
        F.count("*").alias("deliveries"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("created_at").alias("last_created_at"),
    )
    is_site = F.isnull("page")
    is_new = F.col("is_new")
    changes = metrics.where(is_site | is_new).withColumn(
        "page_count", (~is_site).cast("bigint")
    )

    def process_batch(batch: Batch) -> None:
        if batch.is_in(totals):
            return
        batch_totals = materialize(_aggregate_totals(batch.rows))
        matched_totals = totals.read().join(batch_totals, "domain", "left_semi")
        affected_days = totals.days_of(batch_totals.union(matched_totals))
        totals.rewrite(
            affected_days,
            lambda existing: _aggregate_totals(batch_totals.union(existing)),
            batch.mark,
        )

    return start_stateful(
        changes.select(totals.columns), process_batch, checkpoint, trigger
    )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    """Aggregate by site, treating ``page_count`` as a delta and ``deliveries`` as cumulative."""
    return df.groupBy("domain").agg(
        F.sum("page_count").alias("page_count"),
        F.max("deliveries").alias("deliveries"),
        F.min("first_logged_at").alias("first_logged_at"),
        F.max("last_created_at").alias("last_created_at"),
    )
