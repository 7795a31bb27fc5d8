"""Republish stored pages as events, to backfill an expired log or bootstrap a new consumer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.clock import format_instant
from pagetide.ingest.events import validate_records, raw_field
from pagetide.plans.lineage import materialize
from pagetide.schemas import PAGE_COLUMNS


def as_messages(pages: DataFrame) -> DataFrame:
    """Serialize each page as a single-line JSON event that parses back to the same page."""
    event = F.struct(
        F.struct("domain", F.col("event_id").alias("id")).alias("meta"),
        "page_id",
        F.col("title").alias("page_title"),
        format_instant(F.col("created_at")).alias("rev_timestamp"),
        F.struct(
            "user_id",
            F.col("user_name").alias("user_text"),
            F.col("is_bot").alias("user_is_bot"),
        ).alias("performer"),
    )
    return pages.select(F.to_json(event).alias("message"))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a JSON Lines directory and return each ``message`` with its parsed page columns."""
    lines = spark.read.text(folder, lineSep="\n").toDF("message")
    validated = validate_records(
        lines.withColumn("payload", F.col("message").cast("binary"))
    )
    return validated.select("message", raw_field("rev_timestamp"), *PAGE_COLUMNS)


def republish(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to a new JSON Lines directory, then read back, verify and return them."""
    pages = materialize(pages.select(*PAGE_COLUMNS))
    as_messages(pages).write.text(folder)
    published = materialize(read_messages(pages.sparkSession, folder))
    if _table_checksum(published) != _table_checksum(pages):
        raise RuntimeError(f"the events in {folder} do not give back the pages")
    return published


def _table_checksum(pages: DataFrame) -> tuple:
    """Return the row count and sum of row hashes, to compare tables without shuffling rows."""
    null_flags = [F.isnull(column) for column in PAGE_COLUMNS]
    row_hash = F.xxhash64(*PAGE_COLUMNS, *null_flags).cast("decimal(38,0)")
    return tuple(pages.agg(F.count("*"), F.sum(row_hash)).first())
