"""Export tables as plain Parquet files for downstream systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pagetide.schemas import PAGE_COLUMNS
from pagetide.session import with_settings
from pagetide.sources.external import ExternalTable

# Spark's default Parquet timestamp type (INT96) has no statistics for data skipping.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def export_table(
    df: DataFrame, path: str, column_mapping: Mapping[str, str] | None = None
) -> ExternalTable:
    """Write rows with unique keys to a new directory and return it as an external table."""
    table = ExternalTable("parquet", {"path": path}, column_mapping or {})
    with with_settings(df.sparkSession, _TIMESTAMP_PUSHDOWN_SETTINGS):
        table.append(df)
    return table


def export_pages(pages: DataFrame, path: str) -> ExternalTable:
    """Export current pages, sorted by hour in each file, with ``created_at`` as ``timestamp``."""
    sorted_pages = pages.select(*PAGE_COLUMNS).sortWithinPartitions("event_hour")
    return export_table(sorted_pages, path, {"created_at": "timestamp"})
