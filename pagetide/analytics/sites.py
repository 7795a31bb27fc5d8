"""Site comparisons and activity trends.

Pages are aggregated before any window function is applied, so a window partition holds at most
one row per site or per hour, regardless of how many pages a site has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.clock import epoch_hours, hours
from pagetide.operators.ranking import most_frequent, top_n_per_group
from pagetide.plans.lineage import materialize
from pagetide.reports.definitions import TOP_USERS_LIMIT, top_users_order, latest
from pagetide.reports.windows import WINDOW_HOURS, assign_windows
from pagetide.schemas import WINDOW_BOUNDS
from pagetide.store.pages import has_human_author, has_author, has_site


def site_overview(pages: DataFrame) -> DataFrame:
    """Return each site's page count, bot share, author count, time range and top author."""
    author_stats = pages.groupBy("domain", "user_id").agg(
        F.count("*").alias("pages"),
        F.count_if("is_bot").alias("bots"),
        F.count_if(F.isnull("is_bot")).alias("unknown"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
    )
    site_stats = materialize(
        author_stats.groupBy("domain").agg(
            F.sum("pages").alias("page_count"),
            F.sum("bots").alias("created_by_bots"),
            F.sum("unknown").alias("unknown_flag"),
            F.count("*").alias("authors"),
            F.min("first").alias("first_created_at"),
            F.max("last").alias("last_created_at"),
            most_frequent("user_id", "pages").alias("top_user_id"),
            F.max("pages").alias("top_user_pages"),
        )
    )
    return site_stats.select(
        "domain",
        "page_count",
        "created_by_bots",
        "unknown_flag",
        (F.col("created_by_bots") / F.col("page_count")).alias("bot_share"),
        (F.col("page_count") / site_stats.agg(F.sum("page_count")).scalar()).alias(
            "page_share"
        ),
        "authors",
        "first_created_at",
        "last_created_at",
        "top_user_id",
        "top_user_pages",
    )


def window_trends(pages: DataFrame) -> DataFrame:
    """Return each site's rank per window and its growth relative to the preceding six hours."""
    counts = assign_windows(pages.where(has_site())).count(
        "domain", bots=F.col("is_bot")
    )
    previous_window = (
        Window.partitionBy("domain")
        .orderBy(epoch_hours(F.col("time_start")))
        .rangeBetween(-WINDOW_HOURS, -WINDOW_HOURS)
    )
    rank_window = Window.partitionBy("time_start").orderBy(F.desc("page_count"))
    return counts.select(
        *WINDOW_BOUNDS,
        "domain",
        "page_count",
        (F.col("bots") / F.col("page_count")).alias("bot_share"),
        F.rank().over(rank_window).cast("bigint").alias("domain_rank"),
        F.coalesce(F.sum("page_count").over(previous_window), F.lit(0)).alias(
            "previous_count"
        ),
    ).withColumn("growth", F.try_divide("page_count", "previous_count"))


def daily_totals(pages: DataFrame) -> DataFrame:
    """Count pages, bot pages and distinct authors by day and site, by day, by site and overall."""
    event_date = F.to_date("created_at").alias("event_date")
    author_stats = pages.groupBy(event_date, "domain", "user_id").agg(
        F.count("*").alias("pages"), F.count_if("is_bot").alias("bots")
    )
    grains = F.lit(["day_domain", "day", "domain", "all"])
    return (
        author_stats.cube("event_date", "domain")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("pages").alias("page_count"),
            F.sum("bots").alias("created_by_bots"),
            F.count_distinct(F.when(has_author(), F.col("user_id"))).alias("authors"),
        )
        .select(
            "grain", "event_date", "domain", "page_count", "created_by_bots", "authors"
        )
    )


def daily_top_non_bot_authors(
    pages: DataFrame, limit: int = TOP_USERS_LIMIT
) -> DataFrame:
    """Return the top authors by page count per site and day, excluding those flagged as bots."""
    group_keys = ["event_date", "domain"]
    author_stats = materialize(
        pages.where(has_site() & has_human_author())
        .groupBy("user_id", F.to_date("created_at").alias("event_date"), "domain")
        .agg(latest("user_name").alias("user_name"), F.count("*").alias("page_count"))
    )
    totals = author_stats.groupBy(*group_keys).agg(F.sum("page_count").alias("total"))
    page_share = (F.col("page_count") / F.col("total")).alias("page_share")
    return (
        top_n_per_group(author_stats, group_keys, top_users_order(), limit, "user_rank")
        .join(totals, group_keys)
        .select(
            *group_keys, "user_rank", "user_id", "user_name", "page_count", page_share
        )
    )


def hourly_spikes(
    pages: DataFrame, min_pages: int = 5, factor: int = 4, baseline_hours: int = 24
) -> DataFrame:
    """Find hours when a site's page count is at least ``factor`` times its trailing hourly mean."""
    hourly_stats = (
        pages.where(has_site())
        .groupBy(F.col("event_hour").alias("hour_bucket"), "domain", "user_id")
        .agg(F.count("*").alias("pages"), F.count_if("is_bot").alias("bots"))
        .groupBy("hour_bucket", "domain")
        .agg(
            F.sum("pages").alias("page_count"),
            F.sum("bots").alias("created_by_bots"),
            F.count("*").alias("authors"),
            most_frequent("user_id", "pages").alias("top_user_id"),
        )
    )
    baseline_window = (
        Window.partitionBy("domain")
        .orderBy(epoch_hours(F.col("hour_bucket")))
        .rangeBetween(-baseline_hours, -1)
    )
    page_count = F.col("page_count")
    baseline_total = F.col("previous_pages")
    return (
        hourly_stats.withColumn(
            "previous_pages",
            F.coalesce(F.sum(page_count).over(baseline_window), F.lit(0)),
        )
        .where(
            (page_count >= min_pages)
            & (page_count * baseline_hours >= baseline_total * factor)
        )
        .select(
            "hour_bucket",
            "domain",
            page_count,
            baseline_total,
            "created_by_bots",
            "authors",
            "top_user_id",
        )
    )


def activity_gaps(pages: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between pages, per site and for the whole feed.

    Such gaps always cross an hour boundary, so only each hour's first and last page are needed.
    """
    hourly_bounds = pages.groupBy("domain", "event_hour").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    scoped_bounds = (
        hourly_bounds.groupingSets(
            [["domain", "event_hour"], ["event_hour"]], "domain", "event_hour"
        )
        .agg(
            F.when(F.grouping("domain") == 1, "feed")
            .otherwise("domain")
            .alias("scope"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .where((F.col("scope") == "feed") | has_site())
    )
    scope_window = Window.partitionBy("scope", "domain").orderBy("event_hour")
    hour = epoch_hours(F.col("event_hour"))
    return scoped_bounds.select(
        "scope",
        "domain",
        F.lag("last").over(scope_window).alias("silent_from"),
        F.col("first").alias("silent_until"),
        (hour - F.lag(hour).over(scope_window) - 1).alias("empty_hours"),
    ).where(F.col("silent_until") > F.col("silent_from") + hours(1))
