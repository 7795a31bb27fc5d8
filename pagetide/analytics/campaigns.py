"""Detect mass-creation campaigns: pages whose titles follow the same pattern.

``File:Harbour_view_1957_003.jpg`` matches three patterns: the *series* ``harbour view # #``, in
which only numbers vary, and ``harbour * # #`` and ``* view # #``, which keep just one word. A
*campaign* is the set of pages sharing a pattern. Campaigns with the same shape, here ``* * # #``,
form a *family*, which contains no words and so spans languages and scripts. Detection relies on
grouping, with no pairwise title comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions import titles
from pagetide.operators.joins import LookupTable, lookup_join
from pagetide.operators.ranking import most_frequent
from pagetide.plans.lineage import evaluate_once, materialize
from pagetide.store.pages import has_title

# A *burst* is an hour in which one pattern reaches both this count and share of an author's pages.
MIN_BURST_PAGES = 5
MIN_BURST_SHARE = 0.25

_AUTHOR_HOUR_KEYS = ("user_id", "event_hour")
_GROUP_KEYS = ["scope", "family", "pattern"]


def detect_campaigns(pages: DataFrame, min_pages: int = 10) -> DataFrame:
    """Return one row per campaign (at least ``min_pages`` pages) or family, labeled by ``scope``.

    Each row has page, author and site counts, the scripts, the top author and two sample titles.
    """
    candidates = materialize(_with_patterns(pages))
    contributions = materialize(
        _with_best_pattern(candidates, min_pages)
        .groupBy("pattern", *_AUTHOR_HOUR_KEYS, "domain")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("is_bot").alias("bots"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
            F.min("title").alias("first_title"),
            F.max("title").alias("last_title"),
        )
    )
    campaign_patterns = _select_campaign_patterns(contributions, candidates, min_pages)
    return _summarize_campaigns(
        lookup_join(contributions, campaign_patterns, ["pattern"])
    )


def _with_patterns(pages: DataFrame) -> DataFrame:
    """Keep pages whose title has a variable part, and add ``series``, ``head`` and ``tail``."""
    normalized_title, shape, words = map(F.col, ("bare", "shape", "words"))
    parsed_pages = evaluate_once(
        pages.where(has_title()), bare=titles.normalize_title(F.col("title"))
    )
    parsed_pages = evaluate_once(
        parsed_pages,
        shape=titles.shape(normalized_title),
        words=titles.words(normalized_title),
    )
    has_number = shape.contains(titles.NUMBER_PLACEHOLDER)
    is_multiword = F.size(words) > 1
    return parsed_pages.where(has_number | is_multiword).select(
        F.when(has_number, titles.mask_numbers(normalized_title)).alias("series"),
        F.when(is_multiword, titles.with_first_word(shape, words[0])).alias("head"),
        F.when(
            is_multiword, titles.with_last_word(shape, F.element_at(words, -1))
        ).alias("tail"),
        *(*_AUTHOR_HOUR_KEYS, "title", "domain", "is_bot", "created_at"),
    )


def _with_best_pattern(candidates: DataFrame, min_pages: int) -> DataFrame:
    """Assign each page its series if frequent enough, else the more frequent of head and tail."""
    pattern_columns = ("series", "head", "tail")
    patterns = candidates.select(
        F.explode(F.array_compact(F.array(*pattern_columns))).alias("pattern")
    )
    frequent_patterns = materialize(
        patterns.groupBy("pattern").count().where(F.col("count") >= min_pages)
    )
    for name in pattern_columns:
        candidates = LookupTable(frequent_patterns.toDF(name, f"{name}_pages")).join_to(
            candidates, [name], "left"
        )
    series_count, head_count, tail_count = (
        F.zeroifnull(f"{name}_pages") for name in pattern_columns
    )
    best_pattern = (
        F.when(series_count > 0, F.col("series"))
        .when(tail_count > head_count, F.col("tail"))
        .when(head_count > 0, F.col("head"))
    )
    return candidates.withColumn("pattern", best_pattern).dropna(subset="pattern")


def _select_campaign_patterns(
    contributions: DataFrame, candidates: DataFrame, min_pages: int
) -> DataFrame:
    """Return the patterns that qualify as campaigns, with their ``family`` and ``script``.

    Titles can share a word or be purely numeric by chance, so any pattern other than a named series
    qualifies only if most of its pages were created in bursts. Single-title patterns are excluded.
    """
    hourly_counts = candidates.groupBy(*_AUTHOR_HOUR_KEYS).agg(
        F.count("*").alias("all_pages")
    )
    pattern = F.col("pattern")
    page_count = F.col("pages")
    is_burst = (page_count >= MIN_BURST_PAGES) & (
        page_count >= MIN_BURST_SHARE * F.col("all_pages")
    )
    is_named_series = pattern.rlike(titles.WORD_PATTERN) & ~pattern.contains(
        titles.WORD_PLACEHOLDER
    )
    return (
        lookup_join(contributions, hourly_counts, _AUTHOR_HOUR_KEYS)
        .groupBy(pattern)
        .agg(
            F.sum(page_count).alias("pages"),
            F.sum(F.when(is_burst, page_count).otherwise(0)).alias("run_pages"),
            (F.min("first_title") != F.max("last_title")).alias("varies"),
        )
        .where((page_count >= min_pages) & F.col("varies"))
        .where(is_named_series | (2 * F.col("run_pages") > page_count))
        .select(pattern, titles.shape(pattern), titles.detect_script(pattern))
        .toDF("pattern", "family", "script")
    )


def _summarize_campaigns(contributions: DataFrame) -> DataFrame:
    pattern_by_scope = F.create_map(
        F.lit("campaign"), "campaign", F.lit("family"), "family"
    )
    scoped_contributions = contributions.withColumnRenamed(
        "pattern", "campaign"
    ).select("*", F.explode(pattern_by_scope).alias("scope", "pattern"))
    pattern_stats = scoped_contributions.groupBy(*_GROUP_KEYS).agg(
        F.count_distinct("campaign").alias("campaigns"),
        F.sum("pages").alias("page_count"),
        F.sum("bots").alias("created_by_bots"),
        F.count_distinct("domain").alias("domains"),
        F.sort_array(F.collect_set("script")).alias("scripts"),
        F.min("first").alias("first_created_at"),
        F.max("last").alias("last_created_at"),
        F.min("first_title").alias("first_title"),
        F.max("last_title").alias("last_title"),
    )
    author_stats = (
        scoped_contributions.groupBy(*_GROUP_KEYS, "user_id")
        .agg(F.sum("pages").alias("pages"))
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("authors"),
            most_frequent("user_id", "pages").alias("top_user_id"),
            F.max("pages").alias("top_user_pages"),
        )
    )
    return pattern_stats.join(author_stats, _GROUP_KEYS)
