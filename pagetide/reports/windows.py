"""Six-hour sliding report windows with a one-hour slide.

A window is identified by its start time. Windows are hour-aligned, so rows are pre-aggregated
per hour and only the partial aggregates are exploded into the six overlapping windows.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import (
    timestamp_isin,
    as_utc,
    hour_of,
    hours,
    timestamp_lit,
)

WINDOW_HOURS = 6
# Delay between a window's end and its report, to allow for late-arriving pages.
GRACE_PERIOD_HOURS = 1
DUE_AFTER_HOURS = WINDOW_HOURS + GRACE_PERIOD_HOURS

HOUR = timedelta(hours=1)
SPAN_COLUMNS = ("first_start", "last_start")

WindowStarts = Collection[datetime] | None


def window_due_at(clock: datetime) -> datetime:
    """Return the start of the window due for a run or request at ``clock``."""
    return (
        as_utc(clock).replace(minute=0, second=0, microsecond=0)
        - DUE_AFTER_HOURS * HOUR
    )


def windows_due_between(
    first_run_time: datetime, last_run_time: datetime
) -> list[datetime]:
    """Return the starts of all windows due for hourly runs in the given time range."""
    return hour_range(window_due_at(first_run_time), window_due_at(last_run_time))


def hour_range(start: datetime, end: datetime) -> list[datetime]:
    """Return every hour from ``start`` to ``end``, inclusive."""
    return [start + offset * HOUR for offset in range((end - start) // HOUR + 1)]


def hours_in_windows(starts: Iterable[datetime]) -> set[datetime]:
    """Return the hours covered by any of the given windows."""
    return {start + offset * HOUR for start in starts for offset in range(WINDOW_HOURS)}


def windows_containing(event_hours: Iterable[datetime]) -> set[datetime]:
    """Return the starts of the windows that contain any of the given hours."""
    return {
        hour - offset * HOUR for hour in event_hours for offset in range(WINDOW_HOURS)
    }


def with_window_bounds(df: DataFrame, start: Column) -> DataFrame:
    """Add ``time_start`` and ``time_end`` for the window that begins at ``start``."""
    return df.withColumns(
        {"time_start": start, "time_end": start + hours(WINDOW_HOURS)}
    )


def with_due_window(df: DataFrame, clock: str) -> DataFrame:
    """Add the bounds of the window due at the timestamp in column ``clock``."""
    return with_window_bounds(df, hour_of(F.col(clock)) - hours(DUE_AFTER_HOURS))


def explode_hours(
    df: DataFrame, output_column: str, start_column: str = "time_start"
) -> DataFrame:
    """Explode each row into six consecutive hours, beginning at ``start_column``."""
    exploded = df.withColumn("_step", F.explode(F.lit(list(range(WINDOW_HOURS)))))
    return exploded.withColumn(
        output_column, F.col(start_column) + hours(F.col("_step"))
    ).drop("_step")


def explode_windows(df: DataFrame, hour_column: str) -> DataFrame:
    """Explode each row into the six windows that contain the hour in ``hour_column``."""
    first_window_df = df.withColumn(
        "time_start", F.col(hour_column) - hours(WINDOW_HOURS - 1)
    )
    return with_window_bounds(
        explode_hours(first_window_df, "time_start"), F.col("time_start")
    )


@dataclass(frozen=True)
class WindowedPages:
    """Pages with their assigned windows.

    Each row in ``rows`` belongs to the windows from its ``first_start`` to its ``last_start``,
    restricted to ``starts``. If ``starts`` is None, all windows are included.
    """

    rows: DataFrame
    starts: WindowStarts = None

    def where(self, condition: Column) -> Self:
        """Filter the pages by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def count(self, *group_by: str, **conditions: Column) -> DataFrame:
        """Compute ``page_count`` and a count for each condition, per window and ``group_by``."""
        counts = {"page_count": F.count("*")} | {
            k: F.count_if(v) for k, v in conditions.items()
        }
        first_start, last_start = map(F.col, SPAN_COLUMNS)
        if self.starts:
            # Clamp the range so hours in the same requested windows share one partial aggregate.
            first_start = F.greatest(
                first_start, timestamp_lit(min(self.starts))
            ).alias("first_start")
            last_start = F.least(last_start, timestamp_lit(max(self.starts))).alias(
                "last_start"
            )
        partials = self.rows.groupBy(first_start, last_start, *group_by).agg(
            *(v.alias(k) for k, v in counts.items())
        )
        totals = (
            explode_hours(partials, "time_start", "first_start")
            .where("time_start <= last_start")
            .where(
                F.lit(True)
                if self.starts is None
                else timestamp_isin("time_start", self.starts)
            )
            .groupBy("time_start", *group_by)
            .agg(*(F.sum(name).alias(name) for name in counts))
        )
        return with_window_bounds(totals, F.col("time_start"))


def assign_windows(pages: DataFrame, starts: WindowStarts = None) -> WindowedPages:
    """Assign each page to every window that contains its event hour."""
    if starts is not None:
        pages = pages.where(timestamp_isin("event_hour", hours_in_windows(starts)))
    hour = F.col("event_hour")
    span_columns = {"first_start": hour - hours(WINDOW_HOURS - 1), "last_start": hour}
    return WindowedPages(pages.withColumns(span_columns), starts)


def net_counts_per_window(
    changes: DataFrame, group_by: str, starts: WindowStarts = None
) -> DataFrame:
    """Compute net ``page_count`` per window and ``group_by`` from ``SPAN_COLUMNS`` and ``sign``."""
    counts = WindowedPages(changes, starts).count(
        group_by, taken_back=F.col("sign") < 0
    )
    net_count = F.col("page_count") - 2 * F.col("taken_back")
    return counts.withColumn("page_count", net_count).drop("taken_back")
