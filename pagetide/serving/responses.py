"""Build nested responses for the three report endpoints from the stored report tables.

Each report builder takes ``windows``, which has one row per requested window with its bounds,
and passes any extra columns through. Nothing is recomputed from pages.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import format_hour_minute, hours
from pagetide.operators.ranking import top_n_per_group
from pagetide.reports.definitions import TOP_USERS_LIMIT, top_users_order
from pagetide.reports.report_store import BOTS, HOURLY, ReportStore
from pagetide.reports.windows import (
    window_due_at,
    with_window_bounds,
    with_due_window,
    explode_hours,
)
from pagetide.schemas import WINDOW_BOUNDS
from pagetide.sources.inputs import literal_rows


def get_requested_windows(requests: DataFrame) -> DataFrame:
    """Return each requested window with its count of distinct ``requests``."""
    return (
        with_due_window(requests, "requested_at")
        .groupBy(*WINDOW_BOUNDS)
        .agg(F.count_distinct("request_id").alias("requests"))
    )


def build_hourly_report(windows: DataFrame, hourly_stats: DataFrame) -> DataFrame:
    """Return one row per window and stored hour, with a ``{domain: page_count}`` entry per domain."""
    domain_counts = F.sort_array(F.collect_list(F.struct("domain", "page_count")))
    statistics = F.transform(
        domain_counts, lambda entry: F.create_map(entry["domain"], entry["page_count"])
    )
    per_hour = hourly_stats.groupBy("hour_bucket").agg(statistics.alias("statistics"))
    hour = F.col("hour_bucket")
    return (
        explode_hours(windows, "hour_bucket")
        .join(per_hour, "hour_bucket")
        .select(
            F.col("time_end").alias("window_end"),
            hour,
            *_window_labels(hour, hour + hours(1)),
            "statistics",
            *_passthrough_columns(windows),
        )
    )


def build_bot_report(windows: DataFrame, bot_stats: DataFrame) -> DataFrame:
    """Return one row per window, with its bot-created page counts sorted by domain."""
    return _nest_by_window(
        windows,
        bot_stats,
        "statistics",
        "domain",
        F.struct("domain", "created_by_bots"),
    )


def build_top_users_report(windows: DataFrame, top_users: DataFrame) -> DataFrame:
    """Return one row per window, with its stored top users in rank order."""
    user_struct = F.struct("user_id", "user_name", "page_count", "page_titles")
    return _nest_by_window(
        windows, select_top_users(top_users), "top_users", "place", user_struct
    )


def select_top_users(top_users: DataFrame) -> DataFrame:
    """Keep the top 20 users per window, with the rank in ``place``. Reruns may have stored more."""
    return top_n_per_group(
        top_users, WINDOW_BOUNDS, top_users_order(), TOP_USERS_LIMIT, "place"
    )


def build_hourly_responses(windows: DataFrame, report: DataFrame) -> DataFrame:
    """Build each requested window's JSON body from :func:`build_hourly_report`, sorted by hour."""
    hour_struct = F.struct("time_start", "time_end", "statistics")
    bodies = report.groupBy("window_end").agg(
        _collect_sorted("hour_bucket", hour_struct).alias("hours")
    )
    return (
        windows.select(F.col("time_end").alias("window_end"))
        .join(bodies, "window_end", "left")
        .select("window_end", F.coalesce("hours", F.array()).alias("response"))
    )


def build_window_responses(report: DataFrame, items_col: str) -> DataFrame:
    """Build the JSON body for each bot or top users report row, using the array in ``items_col``."""
    return report.select(
        "window_end", F.struct("time_start", "time_end", items_col).alias("response")
    )


def build_response_at(
    store: ReportStore, report_name: str, requested_at: datetime
) -> DataFrame:
    """Return one row with the JSON body for a request at ``requested_at``, reading only its window."""
    start = window_due_at(requested_at)
    start_df = literal_rows(store.spark, "time_start timestamp_ntz", [(start,)])
    window = with_window_bounds(start_df, F.col("time_start"))
    stored_df = store.window(report_name, start)
    if report_name == HOURLY:
        return build_hourly_responses(window, build_hourly_report(window, stored_df))
    if report_name == BOTS:
        return build_window_responses(build_bot_report(window, stored_df), "statistics")
    return build_window_responses(
        build_top_users_report(window, stored_df), "top_users"
    )


def write_responses(responses: DataFrame, folder: str) -> None:
    """Write one JSON line per window to a new folder, including null fields."""
    responses.write.json(folder, ignoreNullFields=False)


def _nest_by_window(
    windows: DataFrame, df: DataFrame, output_col: str, order_by: str, item: Column
) -> DataFrame:
    per_window = df.groupBy(*WINDOW_BOUNDS).agg(
        _collect_sorted(order_by, item).alias(output_col)
    )
    return windows.join(per_window, list(WINDOW_BOUNDS), "left").select(
        F.col("time_end").alias("window_end"),
        *_window_labels(F.col("time_start"), F.col("time_end")),
        F.coalesce(output_col, F.array()).alias(output_col),
        *_passthrough_columns(windows),
    )


def _collect_sorted(order_by: str, item: Column) -> Column:
    """Collect items into an array sorted by ``order_by``. The items need not be orderable."""

    def compare(left: Column, right: Column) -> Column:
        return (left[order_by] > right[order_by]).cast("int") - (
            left[order_by] < right[order_by]
        ).cast("int")

    return F.array_sort(
        F.collect_list(F.struct(order_by, item.alias("item"))), compare
    )["item"]


def _window_labels(start: Column, end: Column) -> tuple[Column, Column]:
    return format_hour_minute(start).alias("time_start"), format_hour_minute(end).alias(
        "time_end"
    )


def _passthrough_columns(windows: DataFrame) -> list[str]:
    return [column for column in windows.columns if column not in WINDOW_BOUNDS]
