"""Single-request queries for the five lookup endpoints. See ``bulk`` for tables of requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import hour_of, timestamp_lit
from pagetide.operators.ordered import running_sum, scan_groups
from pagetide.schemas import PAGE_ORDER
from pagetide.store.pages import has_named_author

LOOKUP_ARGUMENTS = {
    "domains": (),
    "pages_by_user": ("user_id",),
    "domain_count": ("domain",),
    "page_detail": ("page_id",),
    "active_users": ("start_time", "end_time"),
}

PAGE_SUMMARY_COLUMNS = ("page_id", "title", "domain", "created_at")
PAGE_DETAIL_COLUMNS = (
    "domain",
    "is_bot",
    "created_at",
    "title",
    "user_id",
    "user_name",
)


def get_domains(pages: DataFrame) -> DataFrame:
    """Return the distinct non-null domains, numbered from 1 in code point order."""
    domains = pages.select("domain").where(F.col("domain").isNotNull()).distinct()
    numbered = scan_groups(domains, [], ["domain"], sort_position=running_sum(F.lit(1)))
    return numbered.orderBy("domain")


def get_user_pages(pages: DataFrame, user_id: int) -> DataFrame:
    """Return a user's pages, oldest first."""
    return (
        pages.where(F.col("user_id") == user_id)
        .select(*PAGE_SUMMARY_COLUMNS)
        .orderBy(*PAGE_ORDER)
    )


def count_domain_pages(pages: DataFrame, domain: str) -> DataFrame:
    """Return one row with the domain's page count, which is 0 for an unknown domain."""
    return pages.where(F.col("domain") == domain).agg(F.count("*").alias("page_count"))


def get_page_by_id(pages: DataFrame, page_id: int) -> DataFrame:
    """Return the earliest page with this ID, if any. Page IDs are not unique across domains."""
    matches = pages.where(F.col("page_id") == page_id)
    return (
        matches.orderBy("created_at").select("page_id", *PAGE_DETAIL_COLUMNS).limit(1)
    )


def get_users_active_between(
    pages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the named users who created pages between ``start`` and ``end``, inclusive."""
    start_ts = timestamp_lit(start)
    end_ts = timestamp_lit(end)
    in_time_range = F.col("created_at").between(start_ts, end_ts)
    in_hour_range = F.col("event_hour").between(hour_of(start_ts), end_ts)
    return (
        pages.where(in_time_range & in_hour_range & has_named_author())
        .groupBy("user_id")
        .agg(*user_activity_aggregates())
    )


def user_activity_aggregates() -> tuple[Column, Column]:
    """Return aggregate expressions for the user name on the earliest page and the page count."""
    earliest_name = F.min_by("user_name", F.struct(*PAGE_ORDER))
    return earliest_name.alias("user_name"), F.count("*").alias("page_count")
