"""Bulk lookups that each serve a table of requests in one pass over the store's writes.

Requests and pages both grow and have heavily skewed keys, so they are combined only through
size-checked joins or ordered scans.

Deduplicating writes into current pages requires a full shuffle. Callers running several lookups
can do this once and pass the materialized result as ``current_pages``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import hour_of
from pagetide.operators.joins import LookupTable, lookup_join
from pagetide.operators.ordered import running_sum, scan_groups
from pagetide.operators.ranking import first_per_key
from pagetide.plans.lineage import materialize
from pagetide.serving.lookups import (
    PAGE_DETAIL_COLUMNS,
    PAGE_SUMMARY_COLUMNS,
    user_activity_aggregates,
)
from pagetide.store.history import site_count_changes
from pagetide.store.pages import get_current_pages, has_named_author

_RANGE_COLUMNS = ("start_time", "end_time")


def get_pages_for_users(
    requests: DataFrame, writes: DataFrame, current_pages: DataFrame | None = None
) -> DataFrame:
    """Return all pages for each distinct requested user."""
    if current_pages is None:
        current_pages = get_current_pages(writes)
    pages = current_pages.select("user_id", *PAGE_SUMMARY_COLUMNS)
    user_ids = requests.select("user_id").distinct()
    return lookup_join(pages, user_ids, ["user_id"], "left_semi", stored=writes)


def count_pages_for_domains(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the page count for each request's domain, or 0 if the domain is unknown or null."""
    counts = get_current_pages(writes).groupBy("domain").count()
    distinct_requests = requests.select("request_id", "domain").distinct()
    return lookup_join(distinct_requests, counts, ["domain"], "left").select(
        "request_id", "domain", F.zeroifnull("count").alias("page_count")
    )


def count_pages_for_domains_as_of(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the page count for each request's domain as of the request time.

    Count deltas and requests are unioned into one timeline per domain, and a running sum gives
    the count at each request.
    """
    distinct_requests = requests.select(
        "request_id", F.col("requested_at").alias("at"), "domain"
    ).distinct()
    timeline = site_count_changes(writes).unionByName(
        distinct_requests, allowMissingColumns=True
    )
    # Deltas have a null request_id, so they sort before requests with the same timestamp.
    order_by = ["at", "request_id"]
    totals = scan_groups(
        timeline, ["domain"], order_by, total=running_sum(F.col("change"))
    )
    return totals.where(F.col("request_id").isNotNull()).select(
        "request_id",
        F.col("at").alias("requested_at"),
        "domain",
        F.zeroifnull("total").alias("page_count"),
    )


def get_earliest_pages(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the earliest current page for each requested page ID."""
    # page_id is part of the key, so the writes can be filtered before deduplication.
    matching_writes = lookup_join(
        writes, requests.select("page_id").distinct(), ["page_id"], "left_semi"
    )
    return first_per_key(
        matching_writes, ["page_id"], ["created_at", F.desc("write_id")]
    )


def get_page_details(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the earliest page for each request's page ID, with ``found`` false if none exists."""
    earliest = get_earliest_pages(requests, writes)
    distinct_requests = requests.select("request_id", "page_id").distinct()
    joined = lookup_join(
        distinct_requests,
        earliest.select("page_id", *PAGE_DETAIL_COLUMNS),
        ["page_id"],
        "left",
    )
    found = F.col("created_at").isNotNull().alias("found")
    return joined.select("request_id", "page_id", found, *PAGE_DETAIL_COLUMNS)


def active_users(
    requests: DataFrame, writes: DataFrame, current_pages: DataFrame | None = None
) -> DataFrame:
    """Return the named users who created pages in each requested time range (inclusive).

    Only writes in the requested hours are deduplicated, and each page is joined only to the
    ranges that overlap its hour.
    """
    ranges = requests.select(*_RANGE_COLUMNS).where("start_time <= end_time").distinct()
    range_hours = LookupTable(materialize(_expand_to_stored_hours(ranges, writes)))
    if current_pages is None:
        current_pages = get_current_pages(
            range_hours.join_to(writes, ["event_hour"], "left_semi")
        )
    pages = current_pages.where(has_named_author())
    return (
        range_hours.join_to(pages, ["event_hour"], stored=writes)
        .where(F.col("created_at").between(*map(F.col, _RANGE_COLUMNS)))
        .groupBy(*_RANGE_COLUMNS, "user_id")
        .agg(*user_activity_aggregates())
    )


def _expand_to_stored_hours(ranges: DataFrame, writes: DataFrame) -> DataFrame:
    """Explode each range into only the hours that have pages, since a range may span centuries."""
    hours = materialize(writes.select("event_hour").distinct())
    hours = hours.withColumn("day", F.to_date("event_hour"))
    first_day = F.greatest(F.to_date("start_time"), hours.agg(F.min("day")).scalar())
    last_day = F.least(F.to_date("end_time"), hours.agg(F.max("day")).scalar())
    return (
        ranges.withColumns({"first_day": first_day, "last_day": last_day})
        .where("first_day <= last_day")
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .join(hours, "day")
        .where(
            F.col("event_hour").between(hour_of(F.col("start_time")), F.col("end_time"))
        )
        .select(*_RANGE_COLUMNS, "event_hour")
    )
