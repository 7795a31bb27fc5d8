"""A Parquet table partitioned by day, with atomic commits.

Overwriting a partition in place loses data if the job fails midway, and breaks concurrent
readers. Instead, every change is an ordinary Spark write to a new directory, followed by one
small commit file that lists the active revisions of each partition::

    <path>/revision=<id>/<day column>=2025-03-28/part-....parquet
    <path>/_commits/0000000007.json

A commit also stores watermarks (``marks``), such as a stream's last batch ID, so that a job's
output and progress are saved atomically. Files are never deleted; see ``unused_folders``.
"""

import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.functions.clock import (
    timestamp_isin,
    epoch_hours,
    hour_of,
    hours_since_epoch,
)
from pagetide.operators.joins import lookup_join
from pagetide.plans.lineage import materialize
from pagetide.sources.files import Folder
from pagetide.sources.inputs import literal_rows

Watermarks = Mapping[str, int | str | datetime | None]
Transform = Callable[[DataFrame], DataFrame]
Revisions = dict[str, list[str]]

# A live stream appends thousands of times a day. Compact a partition's appends at this threshold.
APPENDS_PER_GATHER = 100

# Spark can skip Parquet row groups on an integer predicate, but not on a TIMESTAMP_NTZ one.
_HOUR = "_hour"

# On a local file system, rename overwrites an existing file, so commits must be serialized.
_COMMIT_LOCK = threading.Lock()


class ConcurrentChangeError(RuntimeError):
    """Another job modified the same partition first. Nothing was committed; retry the job."""


class DayTable:
    """A table with ``schema`` at ``path``, partitioned by the date of the ``time`` column.

    If ``key`` is set, it must include ``time``, and rows that share a key are replaced together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        key: Sequence[str] = (),
        day: str = "day",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.time = time
        self.key = list(key)
        self.day = day
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._known = {"number": 0, "days": {}, "marks": {}}

    def days(self) -> list[date]:
        """Return the sorted dates of the non-empty partitions."""
        return sorted(map(date.fromisoformat, self.revisions()))

    def revisions(self, days: Iterable[date] | None = None) -> Revisions:
        """Return the active revisions for each of ``days`` (default: all partitions)."""
        active = self._latest()["days"]
        return (
            active
            if days is None
            else {str(day): active.get(str(day), []) for day in days}
        )

    def version(self) -> int:
        """Return the table version, which is the number of commits so far."""
        return self._latest()["number"]

    def marks(self) -> Watermarks:
        """Return the latest value of every watermark."""
        return self._latest()["marks"]

    def time_mark(self, name: str) -> datetime | None:
        """Return the latest value of a timestamp watermark, or None if it is unset."""
        value = self.marks().get(name)
        return datetime.fromisoformat(str(value)) if value else None

    def read(
        self, days: Iterable[date] | None = None, cleanup: Transform | None = None
    ) -> DataFrame:
        """Read a snapshot of ``days`` (default: all partitions); later commits are not visible.

        ``cleanup`` is applied only to partitions that were appended to since their last rewrite.
        """
        return self._tidied(self.revisions(days), self._read, cleanup)

    def read_times(
        self, times: Collection[datetime], cleanup: Transform | None = None
    ) -> DataFrame:
        """Read the rows whose timestamp is in ``times``, pruning other days and hours."""

        def read_filtered(days: Revisions) -> DataFrame:
            df = self._read(days, f"{self.schema}, {_HOUR} bigint")
            if times:
                min_hour, max_hour = map(hours_since_epoch, (min(times), max(times)))
                df = df.where(F.col(_HOUR).between(min_hour, max_hour))
            return df.where(timestamp_isin(self.time, times)).drop(_HOUR)

        return self._tidied(
            self.revisions({time.date() for time in times}), read_filtered, cleanup
        )

    def read_since(self, version: int) -> DataFrame:
        """Read the rows that were appended or rewritten after the given table version."""
        baseline = (
            self._commits.read_json(_commit_file_name(version))["days"]
            if version
            else {}
        )
        new_revisions = {
            day: [
                revision
                for revision in revisions
                if revision not in baseline.get(day, [])
            ]
            for day, revisions in self.revisions().items()
        }
        return self._read(new_revisions)

    def days_of(self, rows: DataFrame) -> list[date]:
        """Return the distinct partition dates in ``rows``."""
        return [
            day for (day,) in rows.select(F.to_date(self.time)).distinct().collect()
        ]

    def padded(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with any missing table columns added as nulls."""
        return rows.unionByName(self.read([]), allowMissingColumns=True)

    def append(self, rows: DataFrame, marks: Watermarks | None = None) -> DataFrame:
        """Append rows and return them as stored. In a keyed table, their keys must be new."""
        added = self._write(rows, "append")
        self._commit({}, added, marks)
        self._gather(added)
        return self._read(added)

    def rewrite(
        self,
        days: Iterable[date] | None,
        transform: Transform,
        marks: Watermarks | None = None,
    ) -> DataFrame:
        """Rewrite ``days`` (all partitions if None) with ``transform`` and return the new rows.

        Concurrent appends are preserved. In a keyed table they could introduce duplicate keys,
        so the rewrite fails instead.
        """
        replaced = self.revisions(days)
        added = self._write(transform(self._read(replaced)), "rewrite")
        self._commit(replaced, added, marks, alone=bool(self.key))
        return self._read(added)

    def replace_all(self, rows: DataFrame, marks: Watermarks | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self.rewrite(None, lambda _: rows, marks)

    def replace_times(
        self,
        times: Collection[datetime],
        rows: DataFrame,
        marks: Watermarks | None = None,
    ) -> None:
        """Replace all rows whose timestamp is in ``times`` with ``rows``, which may be empty."""
        self.rewrite(
            {time.date() for time in times},
            lambda df: df.where(~timestamp_isin(self.time, times)).union(
                rows.select(self.columns)
            ),
            marks,
        )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert rows, replacing existing rows with the same key, and return the upserted rows."""
        if not self.revisions():
            return self.rewrite([], lambda _: rows)
        rows = materialize(rows.select(self.columns))
        keys_df = rows.select(self.key).distinct()
        self.rewrite(
            self.days_of(rows),
            lambda df: lookup_join(df, keys_df, self.key, "left_anti").unionByName(
                rows
            ),
        )
        return rows

    def merge(
        self, rows: DataFrame, combine: Transform, marks: Watermarks | None = None
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the new and existing rows."""
        days = []
        if self.revisions():
            rows = materialize(rows)
            days = self.days_of(rows)
        self.rewrite(days, lambda df: combine(rows.unionByName(df)), marks)

    def compact(
        self, before: date, transform: Transform, marks: Watermarks | None = None
    ) -> list[date]:
        """Rewrite partitions older than ``before`` that have new appends; return their dates."""
        days = sorted(
            date.fromisoformat(day)
            for day, revisions in self.revisions().items()
            if day < str(before) and _has_appends(revisions)
        )
        if days:
            self.rewrite(days, transform, marks)
        return days

    def unused_folders(self) -> list[str]:
        """List orphaned directories, which were either replaced or never committed.

        They are safe to delete while no job is reading or writing the table.
        """
        existing_paths = [
            f"{self.path}/{revision}/{day}"
            for revision in Folder(self.spark, self.path).names("revision=*")
            for day in Folder(self.spark, f"{self.path}/{revision}").names(
                f"{self.day}=*"
            )
        ]
        return sorted(set(existing_paths) - set(self._folders(self.revisions())))

    @staticmethod
    def _tidied(
        days: Revisions,
        read: Callable[[Revisions], DataFrame],
        cleanup: Transform | None,
    ) -> DataFrame:
        dirty = {
            day: names for day, names in days.items() if cleanup and _has_appends(names)
        }
        clean = {
            day: names for day, names in days.items() if names and day not in dirty
        }
        if not dirty:
            return read(clean)
        return (
            cleanup(read(dirty)).unionByName(read(clean))
            if clean
            else cleanup(read(dirty))
        )

    def _gather(self, days: Iterable[str]) -> None:
        """Compact a partition's accumulated appends into one revision, at most once per row."""
        active = self.revisions()
        appends = {
            day: [r for r in active.get(day, []) if r.startswith("append")]
            for day in days
        }
        to_compact = {
            day: names
            for day, names in appends.items()
            if len(names) >= APPENDS_PER_GATHER
        }
        if to_compact:
            # A conflict means that another job has just rewritten these appends.
            with suppress(ConcurrentChangeError):
                self._commit(
                    to_compact, self._write(self._read(to_compact), "gather"), None
                )

    def _folders(self, revisions: Revisions) -> list[str]:
        return [
            f"{self.path}/revision={revision}/{self.day}={day}"
            for day, names in revisions.items()
            for revision in names
        ]

    def _read(self, revisions: Revisions, schema: str | None = None) -> DataFrame:
        schema = schema or self.schema
        paths = self._folders(revisions)
        if not paths:
            return literal_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, kind: str) -> Revisions:
        revision = f"{kind}-{uuid.uuid4().hex}"
        output_dir = f"{self.path}/revision={revision}"
        time_col = F.col(self.time)
        layout_cols = {
            self.day: F.to_date(time_col),
            _HOUR: epoch_hours(hour_of(time_col)),
        }
        rows = rows.select(self.columns).withColumns(layout_cols)
        if self.key and kind == "rewrite":
            # Rebalance so a partition's file count depends on its size, not on the task count.
            rows = rows.hint("rebalance", self.day)
        rows.sortWithinPartitions(self.day, _HOUR).write.partitionBy(self.day).parquet(
            output_dir
        )
        partition_dirs = Folder(self.spark, output_dir).names(f"{self.day}=*")
        return {name.partition("=")[2]: [revision] for name in partition_dirs}

    def _commit(
        self,
        replaced: Revisions,
        added: Revisions,
        marks: Watermarks | None,
        alone: bool = False,
    ) -> None:
        """Atomically swap the ``replaced`` revisions for the ``added`` ones.

        Raises ``ConcurrentChangeError`` if a replaced revision is no longer active or, when
        ``alone`` is set, if an affected partition contains any other revision.
        """
        with _COMMIT_LOCK:
            while True:
                latest = self._latest()
                days = dict(latest["days"])
                for day in {*replaced, *added}:
                    active, expected = days.get(day, []), set(replaced.get(day, []))
                    remaining = [
                        revision for revision in active if revision not in expected
                    ]
                    if not expected.issubset(active) or (alone and remaining):
                        raise ConcurrentChangeError(f"{self.path} has changed on {day}")
                    days[day] = remaining + added.get(day, [])
                commit = {
                    "number": latest["number"] + 1,
                    "days": {
                        day: revisions for day, revisions in days.items() if revisions
                    },
                    "marks": {**latest["marks"], **(marks or {})},
                }
                if self._commits.create_json(
                    _commit_file_name(commit["number"]), commit
                ):
                    self._known = commit
                    return

    def _latest(self) -> dict:
        """Return the latest commit.

        Commit numbers are contiguous, so an exponential search avoids listing the directory.
        """
        commit = self._known
        version, step = commit["number"], 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != commit["number"]:
            commit = self._known = self._commits.read_json(_commit_file_name(version))
        return commit


def _has_appends(revisions: list[str]) -> bool:
    return not all(name.startswith("rewrite") for name in revisions)


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"
