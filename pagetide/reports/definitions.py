"""Report definitions shared by hourly runs, backfills and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.joins import lookup_join
from pagetide.operators.ranking import top_n_per_group
from pagetide.reports.windows import SPAN_COLUMNS, WindowedPages, explode_hours
from pagetide.schemas import PAGE_ORDER, WINDOW_BOUNDS
from pagetide.store.pages import has_site

TOP_USERS_LIMIT = 20

TOP_USER_KEY = (*WINDOW_BOUNDS, "user_id")


def hourly_stats(pages: DataFrame) -> DataFrame:
    """Count pages per hour and domain."""
    return (
        pages.where(has_site())
        .groupBy(F.col("event_hour").alias("hour_bucket"), "domain")
        .agg(F.count("*").alias("page_count"))
    )


def bot_stats(pages: WindowedPages) -> DataFrame:
    """Count pages flagged as bot-created per window and domain."""
    counts = pages.where(F.col("is_bot") & has_site()).count("domain")
    return counts.select(
        *WINDOW_BOUNDS, "domain", F.col("page_count").alias("created_by_bots")
    )


def rank_top_users(pages: WindowedPages, limit: int = TOP_USERS_LIMIT) -> DataFrame:
    """Return each window's top users by page count, with ``user_rank``; lower IDs win ties."""
    return top_n_per_group(
        pages.count("user_id"), ["time_start"], top_users_order(), limit, "user_rank"
    )


def top_users(pages: WindowedPages, limit: int = TOP_USERS_LIMIT) -> DataFrame:
    """Build the top users report in its storage format. Pages should be stored or materialized."""
    return enrich_top_users(rank_top_users(pages, limit), pages.rows)


def enrich_top_users(ranked_users: DataFrame, pages: DataFrame) -> DataFrame:
    """Return a summary row per top user with their latest name, plus one row per title.

    A single user may create a third of all pages, so titles are never collected into an array
    for storage.
    """
    user_pages = _explode_top_user_windows(pages, ranked_users)
    summaries = user_pages.groupBy(*TOP_USER_KEY, "user_rank", "page_count").agg(
        latest("user_name").alias("user_name"),
        F.array().cast("array<string>").alias("page_titles"),
    )
    titles = user_pages.select(*TOP_USER_KEY, "title").dropna(subset="title")
    return summaries.unionByName(titles, allowMissingColumns=True)


def without_titles(stored_df: DataFrame) -> DataFrame:
    """Return only the per-user summary rows of a stored top users report."""
    return stored_df.where(F.isnull("title")).drop("title")


def with_title_lists(stored_df: DataFrame) -> DataFrame:
    """Collect each top user's titles into a sorted array, for consumers that need a single row.

    Spark limits a row to about 2 GB. Titles that were loaded as an array are returned unchanged.
    """
    aggregates = (
        F.max(name).alias(name) for name in ("user_rank", "user_name", "page_count")
    )
    titles = F.concat(F.max("page_titles"), F.sort_array(F.collect_list("title")))
    return stored_df.groupBy(*TOP_USER_KEY).agg(
        *aggregates, titles.alias("page_titles")
    )


def get_top_user_pages(pages: WindowedPages, limit: int = TOP_USERS_LIMIT) -> DataFrame:
    """Return the top users report with one row per page instead of an array of titles."""
    return _explode_top_user_windows(pages.rows, rank_top_users(pages, limit)).select(
        *TOP_USER_KEY, "user_rank", "page_count", *PAGE_ORDER, "domain", "title"
    )


def top_users_order() -> list[Column]:
    """Return the sort order used to rank users."""
    return [F.desc("page_count"), F.asc("user_id")]


def latest(column: Column | str) -> Column:
    """Return an aggregate that takes ``column`` from the latest page, even if it is null."""
    return F.max_by(column, F.struct(*PAGE_ORDER))


def _explode_top_user_windows(pages: DataFrame, ranked_users: DataFrame) -> DataFrame:
    """Explode each page into the assigned windows in which its author is a top user."""
    joined = lookup_join(
        pages, explode_hours(ranked_users, "event_hour"), ["user_id", "event_hour"]
    )
    return joined.where(F.col("time_start").between(*map(F.col, SPAN_COLUMNS)))
