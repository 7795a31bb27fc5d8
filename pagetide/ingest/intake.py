"""Validate a batch of log records for the page store and quarantine invalid records."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.ingest.events import field, validate_records
from pagetide.schemas import LOG_ORDER, PAGE_COLUMNS
from pagetide.sources.day_table import DayTable

logger = logging.getLogger(__name__)


def with_validation_results(records: DataFrame) -> DataFrame:
    """Return log positions, page columns and validation results for batch or streaming records.

    Payloads dominate record size, so they are kept only for the few records to be quarantined.
    """
    is_invalid = F.col("reason").isNotNull()
    return validate_records(records).select(
        *_position_columns(records),
        *PAGE_COLUMNS,
        "reason",
        "rejected",
        F.when(is_invalid, field("meta.id")).alias("faulty_id"),
        F.when(is_invalid, F.col("payload")).alias("payload"),
    )


class ParsedBatch:
    """A batch of log records, parsed once and reused for counts, storage and quarantine."""

    def __init__(self, verdicts: DataFrame):
        self._verdicts = verdicts
        # One row per log partition.
        self.tallies = (
            verdicts.groupBy("log_partition")
            .agg(
                F.count("*").alias("records"),
                F.count_if(~F.col("rejected")).alias("accepted"),
                F.count_if("rejected").alias("rejected"),
                F.count("reason").alias("quarantined"),
                F.max("log_offset").alias("last_offset"),
                F.max("logged_at").alias("last_logged_at"),
            )
            .collect()
        )

    def total(self, metric: str) -> int:
        """Sum ``records``, ``accepted``, ``rejected`` or ``quarantined`` across log partitions."""
        return sum(stats[metric] for stats in self.tallies)

    def accepted(self) -> DataFrame:
        """Return the accepted events with their log positions."""
        accepted = self._verdicts.where(~F.col("rejected"))
        return accepted.select(*_position_columns(accepted), *PAGE_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the invalid records with their failure reasons and raw payloads."""
        invalid = self._verdicts.where(F.col("reason").isNotNull())
        event_id = F.col("faulty_id").alias("event_id")
        return invalid.select(*LOG_ORDER, "reason", "rejected", event_id, "payload")


@contextmanager
def take_in(verdicts: DataFrame) -> Iterator[ParsedBatch]:
    """Yield :func:`with_validation_results` output as a persisted batch; unpersist it on exit."""
    try:
        yield ParsedBatch(verdicts.persist())
    finally:
        verdicts.unpersist()


def quarantine_invalid_records(records: DataFrame, quarantine: DayTable) -> None:
    """Quarantine invalid records. Raise if accepted plus rejected differs from the input count."""
    with take_in(with_validation_results(records).drop(*PAGE_COLUMNS)) as batch:
        accepted = batch.total("accepted")
        rejected = batch.total("rejected")
        if accepted + rejected != (expected := records.count()):
            raise RuntimeError(
                f"{accepted} accepted and {rejected} rejected of {expected} records"
            )
        quarantine.upsert(batch.quarantined())
    logger.info("%d records: %d accepted, %d rejected", expected, accepted, rejected)


def _position_columns(records: DataFrame) -> list[str]:
    """Return the log position column names, including ``line_id`` if a relay recorded it."""
    return [name for name in (*LOG_ORDER, "line_id") if name in records.columns]
