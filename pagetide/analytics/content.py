"""Analytics on event fields that are not persisted in the store, read directly from the log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.clock import hours
from pagetide.ingest.events import (
    accepted_events,
    validate_records,
    latest_event_per_page,
    logged_pages,
    raw_field,
)
from pagetide.operators.ordered import group_sum, running_sum, scan_groups

# A hashtag starts with a letter and appears at the start of the comment or after a space or "(".
HASHTAG_PATTERN = r"(?:\A|[ (])#([A-Za-z][A-Za-z0-9_]*)"

# Exclusive upper bound of each account age band, in hours.
AGE_BANDS = {"negative": 0, "hour": 1, "day": 24, "month": 30 * 24}


def namespace_stats(records: DataFrame) -> DataFrame:
    """Return page, redirect and bot page counts and total and median size per site and namespace.

    The median is exact. It is computed from a size histogram, so no task holds all of a site's pages.
    """
    group_keys = ["domain", "page_namespace"]
    pages = logged_pages(
        records,
        page_namespace="page_namespace",
        is_redirect="page_is_redirect",
        size="rev_len",
    )
    histogram = pages.groupBy(*group_keys, "size").agg(
        F.count("*").alias("pages"),
        F.count("size").alias("sized"),
        F.count_if("is_redirect").alias("redirects"),
        F.count_if("is_bot").alias("bots"),
    )
    size, size_count = F.col("size"), F.col("sized")
    return (
        scan_groups(
            histogram,
            group_keys,
            ["size"],
            up_to=running_sum(size_count),
            total=group_sum(size_count),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("pages").alias("page_count"),
            F.sum("redirects").alias("redirects"),
            F.sum("bots").alias("created_by_bots"),
            F.sum(size.cast("decimal(20,0)") * size_count)
            .try_cast("bigint")
            .alias("total_bytes"),
            F.min(F.when(2 * F.col("up_to") >= F.col("total"), size)).alias(
                "median_bytes"
            ),
        )
    )


def user_groups(records: DataFrame) -> DataFrame:
    """Count pages per site and user group. Authors with no group are counted under null."""
    groups = F.array_distinct(F.array_compact("groups"))
    return (
        logged_pages(records, groups="performer.user_groups")
        .withColumn("user_group", F.explode_outer(groups))
        .groupBy("domain", "user_group")
        .agg(*_page_and_author_counts(), F.count_if("is_bot").alias("created_by_bots"))
    )


def account_age_distribution(records: DataFrame) -> DataFrame:
    """Count pages per site by the author's account age at page creation."""
    age = F.col("created_at") - F.col("registered_at")
    age_band = F.when(age.isNull(), "unknown")
    for name, upper_bound in AGE_BANDS.items():
        age_band = age_band.when(age < hours(upper_bound), name)
    site_total = F.sum("page_count").over(Window.partitionBy("domain"))
    return (
        logged_pages(records, registered_at="performer.user_registration_dt")
        .groupBy("domain", age_band.otherwise("older").alias("age_band"))
        .agg(*_page_and_author_counts())
        .withColumn("page_share", F.col("page_count") / site_total)
    )


def comment_hashtag_stats(records: DataFrame) -> DataFrame:
    """Count pages, authors, sites and bot pages per hashtag in creation comments."""
    tags = F.array_distinct(
        F.transform(F.regexp_extract_all("comment", F.lit(HASHTAG_PATTERN)), F.lower)
    )
    # Extract tags before deduplicating events to avoid shuffling the comment text.
    tagged_events = accepted_events(records, comment="comment").withColumn("tags", tags)
    return (
        latest_event_per_page(tagged_events)
        .withColumn("tag", F.explode("tags"))
        .groupBy("tag")
        .agg(
            *_page_and_author_counts(),
            F.count_distinct("domain").alias("domains"),
            F.count_if("is_bot").alias("created_by_bots"),
        )
    )


def anonymous_share(records: DataFrame) -> DataFrame:
    """Compute each site's daily share of pages with no author id, which all reports exclude."""
    events = (
        validate_records(records)
        .dropna(subset=["page_id", "created_at"])
        .withColumn("is_anonymous", raw_field("performer.user_id").isNull())
    )
    return (
        latest_event_per_page(events)
        .groupBy(F.to_date("created_at").alias("event_date"), "domain")
        .agg(
            F.count("*").alias("page_count"),
            F.count_if("is_anonymous").alias("anonymous_pages"),
        )
        .withColumn("anonymous_share", F.col("anonymous_pages") / F.col("page_count"))
    )


def _page_and_author_counts() -> tuple[Column, Column]:
    return F.count("*").alias("page_count"), F.count_distinct("user_id").alias(
        "authors"
    )
