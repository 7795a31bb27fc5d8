"""Approximate author metrics using sketches whose size is bounded regardless of cardinality."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.reports.windows import explode_windows
from pagetide.schemas import WINDOW_BOUNDS
from pagetide.sources.day_table import DayTable
from pagetide.store.pages import has_author, has_site

SUMMARY_SCHEMA = "event_hour timestamp_ntz, scope string, domain string, page_count bigint, sketch binary"

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14


def open_author_summaries(spark: SparkSession, path: str) -> DayTable:
    """Open the table of hourly author summaries at ``path``."""
    return DayTable(spark, path, SUMMARY_SCHEMA, "event_hour")


def author_summaries(pages: DataFrame) -> DataFrame:
    """Compute hourly page counts and HyperLogLog author sketches, per site and overall."""
    per_site = (
        pages.where(has_author())
        .groupBy("event_hour", "domain")
        .agg(
            F.count("*").alias("page_count"),
            F.hll_sketch_agg("user_id", SKETCH_LOG_REGISTERS).alias("sketch"),
        )
    )
    return (
        per_site.groupingSets(
            [["event_hour", "domain"], ["event_hour"]], "event_hour", "domain"
        )
        .agg(
            F.when(F.grouping("domain") == 1, "all").otherwise("domain").alias("scope"),
            F.sum("page_count").alias("page_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .where((F.col("scope") == "all") | has_site())
    )


def estimate_window_authors(summaries: DataFrame) -> DataFrame:
    """Merge hourly summaries into page counts and approximate distinct authors per window."""
    return (
        explode_windows(summaries, "event_hour")
        .groupBy(*WINDOW_BOUNDS, "scope", "domain")
        .agg(
            F.sum("page_count").alias("page_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
        )
    )


def heavy_hitter_authors(pages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the authors who created at least ``min_share`` of each day's pages.

    Every author at or above ``min_share`` is returned, and none below half of it. A
    frequent-items sketch with ``n`` counters has a maximum error of ``3.5 / n`` of the day's
    pages. The error is kept well under a quarter of ``min_share`` and the threshold is
    midway between the two bounds, so both are guaranteed.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(40 / min_share)
    top_authors = F.call_function(
        "approx_top_k", F.col("user_id"), F.lit(top_k), F.lit(num_counters)
    )
    return (
        pages.groupBy(F.to_date("created_at").alias("event_date"))
        .agg(top_authors.alias("frequent"), F.count("*").alias("day_pages"))
        .select(
            "event_date",
            F.inline("frequent").alias("user_id", "estimated_pages"),
            "day_pages",
        )
        .where(F.col("estimated_pages") >= 0.75 * min_share * F.col("day_pages"))
    )
