"""Entry points that run the analytics queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import authors, content, lateness, links, sites, sketches
from pagetide.analytics.campaigns import detect_campaigns
from pagetide.session import new_work_folder
from pagetide.sources.inputs import read_table
from pagetide.store.pages import read_pages


def domain_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's page count, bot share, author count, time range and top author."""
    return sites.site_overview(read_pages(spark, data_dir))


def window_domain_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's rank per six-hour window and its growth over the preceding six hours."""
    return sites.window_trends(read_pages(spark, data_dir))


def daily_creation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, bot pages and authors per day and site, with subtotals and a grand total."""
    return sites.daily_totals(read_pages(spark, data_dir))


def top_authors_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily top 20 authors, excluding bots, which dominate the overall list."""
    return sites.daily_top_non_bot_authors(read_pages(spark, data_dir))


def domain_hour_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly spikes in each site's page count, with the top author of each spike."""
    return sites.hourly_spikes(read_pages(spark, data_dir))


def domain_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity gaps longer than an hour, to distinguish inactive sites from feed outages."""
    return sites.activity_gaps(read_pages(spark, data_dir))


def author_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's current name, page and site counts, active days and rank."""
    return authors.author_overview(read_pages(spark, data_dir))


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's user names, numbered chronologically."""
    return authors.name_history(read_pages(spark, data_dir))


def top_user_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's streaks of consecutive windows in the top 20."""
    return authors.leaderboard_streaks(read_pages(spark, data_dir))


def unflagged_fast_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors with bot-like creation rates but no bot flag, whom the bot report misses."""
    return authors.unflagged_burst_authors(read_pages(spark, data_dir))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new authors."""
    return authors.retention(read_pages(spark, data_dir))


def recreated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles created more than once on a site, a sign that deleted pages were recreated."""
    return links.recreations(read_pages(spark, data_dir))


def recreation_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by creating the same titles."""
    return links.recreation_rings(read_pages(spark, data_dir))


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each new redirect to its final target, exposing double redirects and loops."""
    return links.redirect_chains(read_table(spark, data_dir, "log_records"))


def domain_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by PageRank over author transitions between them."""
    return links.site_pagerank(read_pages(spark, data_dir))


def domain_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the author overlap between pairs of sites."""
    return links.author_overlap(read_pages(spark, data_dir))


def title_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mass-creation campaigns by title pattern, and group them into families by shape."""
    return detect_campaigns(read_pages(spark, data_dir))


def namespace_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's new pages by namespace, with redirects, bot pages and sizes."""
    return content.namespace_stats(read_table(spark, data_dir, "log_records"))


def user_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's new pages by the user groups of their authors."""
    return content.user_groups(read_table(spark, data_dir, "log_records"))


def account_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's new pages by author account age, to detect surges of new accounts."""
    return content.account_age_distribution(read_table(spark, data_dir, "log_records"))


def comment_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per tool or campaign, identified by hashtags in creation comments."""
    return content.comment_hashtag_stats(read_table(spark, data_dir, "log_records"))


def anonymous_creation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily share of pages excluded from reports for having no author."""
    return content.anonymous_share(read_table(spark, data_dir, "log_records"))


def watermark_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the writes a streaming report would treat as late for each of five watermark delays."""
    return lateness.watermark_losses(read_table(spark, data_dir, "page_rows"))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of ingestion latency per site."""
    return lateness.arrival_lag(read_table(spark, data_dir, "page_rows"))


def approx_window_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly author sketches, and use them to estimate distinct authors per window."""
    summaries = sketches.open_author_summaries(
        spark, new_work_folder(spark, "author-summaries")
    )
    summaries.replace_all(sketches.author_summaries(read_pages(spark, data_dir)))
    return sketches.estimate_window_authors(summaries.read())


def approx_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter authors using bounded memory."""
    return sketches.heavy_hitter_authors(read_pages(spark, data_dir))
