"""Author profiles and activity metrics.

Window functions here only run after an author's pages are aggregated by day, hour or timestamp.
Calculations that need every page in order use an ordered scan, which splits skewed author keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.clock import MICROS_PER_SECOND, epoch_micros, epoch_hours
from pagetide.operators.joins import lookup_join
from pagetide.operators.ordered import (
    Scanner,
    run_with_skew_handling,
    max_preceding,
    group_max,
    group_sum,
    min_following,
    running_sum,
    scan_groups,
)
from pagetide.operators.ranking import most_frequent
from pagetide.operators.spans import collapse_to_spans
from pagetide.plans.lineage import materialize
from pagetide.reports.definitions import rank_top_users
from pagetide.reports.windows import assign_windows
from pagetide.schemas import PAGE_ORDER
from pagetide.store.pages import has_human_author, has_author, has_named_author


def author_overview(pages: DataFrame) -> DataFrame:
    """Return each author's latest name, page and site counts, active days and overall rank."""
    name_record = F.when(has_named_author(), F.struct(*PAGE_ORDER, "user_name"))
    daily_site_stats = (
        pages.where(has_author())
        .groupBy("user_id", "domain", F.to_date("created_at").alias("day"))
        .agg(
            F.max(name_record).alias("naming"),
            F.count("*").alias("pages"),
            F.count_if("is_bot").alias("bots"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
        # Each author now has one row per site and day, so the remaining steps can share a shuffle.
        .repartition("user_id")
        .withColumn(
            "site_pages", F.sum("pages").over(Window.partitionBy("user_id", "domain"))
        )
    )
    authors = materialize(
        daily_site_stats.groupBy("user_id").agg(
            F.max("naming")["user_name"].alias("user_name"),
            F.sum("pages").alias("page_count"),
            F.sum("bots").alias("bot_pages"),
            F.size(F.collect_set("domain")).cast("bigint").alias("domains"),
            most_frequent("domain", "site_pages").alias("main_domain"),
            F.size(F.collect_set("day")).cast("bigint").alias("active_days"),
            F.min("first").alias("first_created_at"),
            F.max("last").alias("last_created_at"),
        )
    )
    ranked_authors = lookup_join(authors, _rank_page_counts(authors), ["page_count"])
    return ranked_authors.select(*authors.columns, "overall_rank")


def _rank_page_counts(authors: DataFrame) -> DataFrame:
    """Rank distinct page counts instead of authors, since rank depends only on the count."""
    histogram = authors.groupBy("page_count").count()
    count = F.col("count")
    cumulative = scan_groups(
        histogram, [], ["page_count"], up_to=running_sum(count), total=group_sum(count)
    )
    return cumulative.select(
        "page_count", (F.col("total") - F.col("up_to") + 1).alias("overall_rank")
    )


def name_history(pages: DataFrame) -> DataFrame:
    """Return one row per run of consecutive pages that an author created under the same name.

    Renames are rare, so each day with a single name is first collapsed into one span. A run starts
    at a span whose name differs from the previous span's, and ends where the next run starts.
    """
    user_name = F.col("user_name")
    spans = collapse_to_spans(
        materialize(
            pages.where(has_named_author()).select("user_id", *PAGE_ORDER, user_name)
        ),
        ["user_id"],
        block=F.to_date("created_at"),
        row=F.struct(*PAGE_ORDER, user_name),
        is_uniform=F.min(user_name) == F.max(user_name),
    )
    return run_with_skew_handling(spans, ["user_id"], _merge_name_spans)


def _merge_name_spans(spans: DataFrame, scan: Scanner) -> DataFrame:
    span_size, last_row = F.col("size"), F.col("last")
    spans_with_totals = scan(
        spans,
        ["user_id"],
        ["first"],
        so_far=running_sum(span_size),
        total=group_sum(span_size),
        latest=group_max(last_row["created_at"]),
        previous=max_preceding(last_row),
    )
    run_starts = spans_with_totals.where(
        "previous.user_name IS DISTINCT FROM first.user_name"
    )
    runs = scan(
        run_starts.withColumn("before", F.col("so_far") - span_size),
        ["user_id"],
        ["first"],
        name_number=running_sum(F.lit(1)),
        next_run=min_following(F.struct("before", "previous")),
    )
    return runs.select(
        "user_id",
        "name_number",
        "first.user_name",
        F.col("first.created_at").alias("first_seen"),
        F.coalesce("next_run.previous.created_at", "latest").alias("last_seen"),
        (F.coalesce("next_run.before", "total") - F.col("before")).alias("page_count"),
        F.isnull("next_run").alias("is_current"),
    )


def leaderboard_streaks(pages: DataFrame) -> DataFrame:
    """Return each streak of consecutive windows in which an author ranked among the top users."""
    author_window = Window.partitionBy("user_id").orderBy("time_start")
    # Gaps and islands: hour minus row number is constant within a streak, so it serves as its id.
    streak_id = epoch_hours(F.col("time_start")) - F.row_number().over(author_window)
    return (
        rank_top_users(assign_windows(pages))
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            F.min("time_start").alias("first_start"),
            F.max("time_start").alias("last_start"),
            F.count("*").alias("window_count"),
            F.min("user_rank").alias("best_rank"),
            F.max("page_count").alias("peak_pages"),
        )
        .drop("streak")
    )


def unflagged_burst_authors(
    pages: DataFrame, seconds: int = 60, min_pages: int = 5
) -> DataFrame:
    """Find authors who created at least ``min_pages`` pages within ``seconds`` without a bot flag.

    Timestamps are grouped into buckets of that length. A sliding window starting at a timestamp
    covers the rest of its bucket and the next bucket up to the same offset, so each window
    partition only needs the distinct timestamps of two buckets.
    """
    bucket_width = seconds * MICROS_PER_SECOND
    micros = epoch_micros(F.col("created_at"))
    timestamp_counts = (
        pages.where(has_human_author()).groupBy("user_id", "created_at").count()
    )
    bucketed_counts = (
        timestamp_counts.withColumn("offset", F.pmod(micros, bucket_width))
        .withColumn("is_own", F.explode(F.lit([True, False])))
        .withColumn(
            "slot",
            micros
            - F.col("offset")
            - F.when(F.col("is_own"), 0).otherwise(bucket_width),
        )
    )
    bucket_window = Window.partitionBy("user_id", "slot")
    own_bucket_count = F.when(F.col("is_own"), F.col("count"))
    net_change = F.sum(F.coalesce(-own_bucket_count, "count")).over(
        bucket_window.orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    )
    bucket_total = F.sum(own_bucket_count).over(bucket_window)
    return (
        bucketed_counts.withColumn(
            "in_span", bucket_total + F.coalesce(net_change, F.lit(0))
        )
        .where("is_own")
        .groupBy("user_id")
        .agg(
            F.max("in_span").alias("peak_pages"),
            most_frequent("created_at", "in_span").alias("peak_start"),
            F.sum("count").alias("page_count"),
        )
        .where(F.col("peak_pages") >= min_pages)
    )


def retention(pages: DataFrame) -> DataFrame:
    """Compute day-N retention for author cohorts defined by their first active day."""
    day = F.to_date("created_at").alias("day")
    daily_counts = pages.where(has_author()).groupBy("user_id", day).count()
    cohorts = (
        daily_counts.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date",
            F.datediff("day", "cohort_date").cast("bigint").alias("days_later"),
        )
        .agg(F.count("*").alias("active_authors"), F.sum("count").alias("page_count"))
    )
    # Every author in a cohort is active on day 0, so the maximum equals the cohort size.
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_date"))
    return cohorts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.col("active_authors") / F.col("cohort_size")
    )
