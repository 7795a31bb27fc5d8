"""Archive of complete events with a typed, nested schema, kept beyond the log's retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.ingest.events import EVENT_FIELDS, typed_event, with_event
from pagetide.schemas import LOG_RECORDS
from pagetide.sources.day_table import DayTable
from pagetide.sources.inputs import literal_rows

_LOG_POSITION_COLUMNS = ["log_partition", "log_offset"]


def open_archive(spark: SparkSession, path: str) -> DayTable:
    """Open the archive at ``path``, partitioned by log date."""
    schema = parse_full_events(literal_rows(spark, LOG_RECORDS)).schema.toNullable()
    return DayTable(spark, path, schema.toDDL(), "logged_at", day="log_date")


def parse_full_events(records: DataFrame) -> DataFrame:
    """Parse all declared fields into the ``event`` struct, keeping only JSON object records."""
    parsed_df = with_event(records, EVENT_FIELDS).where(F.col("event").isNotNull())
    return parsed_df.select(
        *_LOG_POSITION_COLUMNS, "logged_at", typed_event().alias("event")
    )


def archive_events(records: DataFrame, archive: DayTable) -> None:
    """Append new records to the archive, filtering out already archived ones before parsing."""
    if archive.days():
        archived_offsets = archive.read(archive.days_of(records)).select(
            _LOG_POSITION_COLUMNS
        )
        records = records.join(archived_offsets, _LOG_POSITION_COLUMNS, "left_anti")
    archive.append(parse_full_events(records))
