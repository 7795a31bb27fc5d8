"""On-disk page store with append-only writes and merge-on-read deduplication."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.joins import lookup_join
from pagetide.operators.ranking import last_per_key
from pagetide.operators.skew import estimate_tasks_per_key
from pagetide.schemas import LOG_ORDER, LOG_POSITION, PAGE, PAGE_KEY, PAGE_ORDER
from pagetide.sources.day_table import Transform, DayTable

WRITES_SCHEMA = f"write_id bigint, written_at timestamp_ntz, {PAGE}, {LOG_POSITION}"
QUARANTINE_SCHEMA = (
    f"{LOG_POSITION}, reason string, rejected boolean, event_id string, payload binary"
)
PROGRESS_SCHEMA = (
    "batch_id bigint, log_partition bigint, records bigint, accepted bigint, rejected bigint, "
    "quarantined bigint, last_offset bigint, last_logged_at timestamp_ntz"
)

# Sort order for a page's writes. Bulk-loaded rows have no log position, so logged events take
# precedence. Relayed events use their feed line ID as ``write_id``, which breaks timestamp ties.
WRITE_ORDER = ("logged_at", "write_id", "log_partition", "log_offset")

LOGGED_UNTIL = "logged_until"
_COMPACTED_BY_SITE = "compacted_by_site"


class PageStore:
    """A keyed page table, plus the ingestion quarantine and progress tables.

    Upserts are append-only, so their cost scales with the batch size, not the store size. Reads
    select the latest write per key, and :meth:`compact` removes superseded writes. Ordering depends
    only on a write's own columns, so replays and batch boundaries do not affect the result.

    Pass ``SITE_PAGE_KEY`` as ``key`` to prevent key collisions between sites.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = PAGE_KEY):
        self.spark = spark
        self.key = key
        self.writes = DayTable(
            spark, f"{path}/pages", WRITES_SCHEMA, "event_hour", day="event_date"
        )
        self.quarantine = DayTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, "logged_at", LOG_ORDER
        )
        self.progress = DayTable(
            spark, f"{path}/progress", PROGRESS_SCHEMA, "last_logged_at"
        )

    def tables(self) -> tuple[DayTable, ...]:
        """Return all tables in the store."""
        return self.writes, self.quarantine, self.progress

    def pages(self, hours: Collection[datetime] | None = None) -> DataFrame:
        """Return the current pages for the given event hours, or for all hours if None.

        Only date partitions modified since their last compaction require a shuffle.
        """
        if hours is None:
            return self.pages_of_days(None)
        return self._resolved(partial(self.writes.read_times, hours), self.latest)

    def pages_of_days(self, days: Collection[date] | None) -> DataFrame:
        """Return the current pages for the given days, or for all days if None."""
        return self._resolved(partial(self.writes.read, days), self.latest)

    def pages_where(self, condition: Column) -> DataFrame:
        """Return current pages matching ``condition``, shuffling only keys with a matching write."""

        def deduplicate_candidates(writes: DataFrame) -> DataFrame:
            candidate_keys = writes.where(condition).select(*PAGE_KEY).distinct()
            return self.latest(
                lookup_join(writes, candidate_keys, PAGE_KEY, "left_semi")
            )

        return self._resolved(
            partial(self.writes.read, None), deduplicate_candidates
        ).where(condition)

    def latest(self, writes: DataFrame) -> DataFrame:
        """Return the latest write for each page."""
        return last_per_key(writes, self.key, WRITE_ORDER)

    def as_writes(self, events: DataFrame) -> DataFrame:
        """Convert accepted events to writes, using ``logged_at`` as a replay-stable write time."""
        line_id = (
            F.col("line_id")
            if "line_id" in events.columns
            else F.lit(None).cast("bigint")
        )
        return events.withColumns(
            {"write_id": line_id, "written_at": F.col("logged_at")}
        )

    def load(self, page_rows: DataFrame) -> None:
        """Bulk-load writes from an existing store, preserving their values."""
        self.writes.append(self.writes.padded(page_rows))

    def import_pages(self, pages: DataFrame) -> None:
        """Import another system's current pages, taking precedence over earlier loads and imports."""
        max_write_id = self.writes.read().agg(F.max("write_id")).first()[0] or 0
        write_columns = {
            "write_id": F.lit(max_write_id + 1).cast("bigint"),
            "written_at": F.col("created_at"),
        }
        self.load(pages.withColumns(write_columns))

    def upsert(self, events: DataFrame) -> DataFrame:
        """Upsert accepted events by page key and return the written rows."""
        return self.writes.append(self.as_writes(events))

    def hours_written_since(self, version: int) -> list[datetime]:
        """Return the event hours that may have changed since the given version of ``writes``."""
        hours = self.writes.read_since(version).select("event_hour").distinct()
        return [hour for (hour,) in hours.collect()]

    def last_write(self) -> datetime | None:
        """Return the latest write time, or None if the store is empty. Earlier days are closed."""
        return self.writes.read().agg(F.max("written_at")).first()[0]

    def logged_until(self) -> datetime | None:
        """Return the ``logged_at`` high watermark committed with the last ingested batch."""
        return self.writes.time_mark(LOGGED_UNTIL)

    def compact(self, before: date) -> list[date]:
        """Compact partitions earlier than ``before`` to one row per page and return their dates.

        Each output file covers a narrow time range, so hour filters skip most files in a partition.
        Small files in the quarantine and progress tables are also compacted.
        """
        for table in (self.quarantine, self.progress):
            table.compact(before, lambda df: df.hint("rebalance"))
        watermarks = {_COMPACTED_BY_SITE: 1} if "domain" in self.key else None
        return self.writes.compact(before, self._latest_by_time, watermarks)

    def _resolved(
        self, read: Callable[..., DataFrame], deduplicate: Transform
    ) -> DataFrame:
        """Read and deduplicate writes.

        Partitions compacted with a site-scoped key can still contain duplicates for a key without
        ``domain``, so in that case compacted partitions are deduplicated too.
        """
        if "domain" not in self.key and _COMPACTED_BY_SITE in self.writes.marks():
            return deduplicate(read())
        return read(deduplicate)

    def _latest_by_time(self, writes: DataFrame) -> DataFrame:
        """Deduplicate writes and range-partition them by time in a single shuffle.

        Hot keys are deduplicated first, as the shuffle sends all writes for a key to one task.
        """
        if (tasks_per_key := estimate_tasks_per_key(writes, PAGE_KEY)) is not None:
            writes = writes.where(tasks_per_key == 1).union(
                self.latest(writes.where(tasks_per_key > 1))
            )
        return self.latest(writes.repartitionByRange(*PAGE_ORDER))
