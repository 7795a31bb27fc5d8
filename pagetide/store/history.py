"""Derive page versions, key collisions and point-in-time state from the store's write history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.joins import LookupTable, lookup_join
from pagetide.operators.ordered import (
    Scanner,
    run_with_skew_handling,
    max_preceding,
    min_following,
    running_sum,
    scan_groups,
)
from pagetide.operators.ranking import last_per_key
from pagetide.plans.lineage import materialize
from pagetide.schemas import PAGE_KEY, PAGE_VALUES, SITE_PAGE_KEY
from pagetide.store.pages import get_current_pages


def build_page_versions(writes: DataFrame) -> DataFrame:
    """Build SCD Type 2 page history with version numbers, changed columns and validity ranges."""
    projected = writes.select(*PAGE_KEY, "write_id", "written_at", *PAGE_VALUES)
    return run_with_skew_handling(projected, PAGE_KEY, _compute_versions)


def _compute_versions(writes: DataFrame, scan: Scanner) -> DataFrame:
    content = F.struct(*PAGE_VALUES)
    prev_content = F.col("previous.content")
    write_struct = F.struct("write_id", content.alias("content"))
    diff_exprs = (
        F.when(~prev_content[name].eqNullSafe(F.col(name)), name)
        for name in PAGE_VALUES
    )
    changed_cols = F.when(prev_content.isNull(), F.array()).otherwise(
        F.array_compact(F.array(*diff_exprs))
    )
    # A replayed write matches its predecessor, so it is filtered out like any other no-op write.
    changes = (
        scan(writes, PAGE_KEY, ["write_id"], previous=max_preceding(write_struct))
        .where(~prev_content.eqNullSafe(content))
        .withColumn("changed_columns", changed_cols)
        .drop("previous")
    )
    versions = scan(
        changes,
        PAGE_KEY,
        ["write_id"],
        version=running_sum(F.lit(1)),
        successor=min_following(F.struct("write_id", "written_at")),
    )
    return versions.select(
        "created_at",
        "page_id",
        "version",
        "write_id",
        *PAGE_VALUES,
        "changed_columns",
        F.col("written_at").alias("valid_from"),
        F.col("successor.written_at").alias("valid_to"),
    )


def find_key_collisions(writes: DataFrame) -> DataFrame:
    """Find pages overwritten by another site's page with the same page ID and creation time."""
    colliding_keys = (
        writes.groupBy(*PAGE_KEY).agg(_has_multiple_sites()).where("has_moved")
    )
    colliding_writes = lookup_join(
        writes, colliding_keys.select(*PAGE_KEY), PAGE_KEY, "left_semi"
    )
    latest_per_site = materialize(
        last_per_key(colliding_writes, SITE_PAGE_KEY, ["write_id"]).select(
            *PAGE_KEY, "write_id", "domain", "title", "user_id"
        )
    )
    current_pages = get_current_pages(latest_per_site).select(
        *PAGE_KEY,
        F.col("write_id").alias("kept_write_id"),
        F.col("domain").alias("kept_domain"),
    )
    return (
        # Each join key has at most one row per site, so the join is not skewed.
        latest_per_site.join(current_pages, list(PAGE_KEY))
        .where(F.col("write_id") != F.col("kept_write_id"))
        .select(
            F.col("write_id").alias("lost_write_id"),
            "created_at",
            "page_id",
            F.col("domain").alias("lost_domain"),
            F.col("title").alias("lost_title"),
            F.col("user_id").alias("lost_user_id"),
            "kept_write_id",
            "kept_domain",
        )
    )


def site_count_changes(writes: DataFrame) -> DataFrame:
    """Compute the page count delta (``change``) per site and write timestamp (``at``).

    A page that never changes site counts once, at its first write, however often it is
    rewritten. Only the writes of the few pages that do change site need sorting.
    """
    pages = writes.groupBy(*PAGE_KEY).agg(
        _has_multiple_sites(),
        F.min("domain").alias("domain"),
        F.min("written_at").alias("at"),
    )
    moved_page_key = F.when(F.col("has_moved"), F.struct(*PAGE_KEY)).alias("mover")
    insert_counts = materialize(
        pages.groupBy("domain", "at", moved_page_key).agg(F.count("*").alias("change"))
    )
    moved_pages = LookupTable(
        insert_counts.where("mover IS NOT NULL").select("mover.*")
    )
    projected = writes.select(*PAGE_KEY, "write_id", "written_at", "domain")
    intervals = scan_groups(
        moved_pages.join_to(projected, PAGE_KEY, "left_semi").distinct(),
        PAGE_KEY,
        ["write_id"],
        hidden_at=min_following(F.col("written_at")),
    )
    deltas = F.explode(F.create_map(F.lit(1), "written_at", F.lit(-1), "hidden_at"))
    return (
        intervals.where(_ever_visible("written_at"))
        .select("domain", deltas.alias("change", "at"))
        .unionByName(insert_counts.where("mover IS NULL").drop("mover"))
        .dropna()
        .groupBy("domain", "at")
        .agg(F.sum("change").alias("change"))
    )


def filter_visible_writes(writes: DataFrame, first_snapshot: Column) -> DataFrame:
    """Keep the writes that are a page's latest in at least one of its few snapshots.

    ``first_snapshot`` is the earliest snapshot that includes a write, or null if none does. A
    write is visible during ``[visible_at, hidden_at)``. Only the latest write per snapshot is
    shuffled, so a task holds at most one row per page and snapshot.
    """
    candidates = writes.withColumn("visible_at", first_snapshot).where(
        F.col("visible_at").isNotNull()
    )
    later_writes_window = (
        Window.partitionBy(*PAGE_KEY)
        .orderBy(F.desc("write_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        last_per_key(candidates, [*PAGE_KEY, "visible_at"], ["write_id"])
        .withColumn("hidden_at", F.min("visible_at").over(later_writes_window))
        .where(_ever_visible("visible_at"))
    )


def _ever_visible(start_col: str) -> Column:
    """Build a predicate that excludes out-of-order writes, already superseded when stored."""
    return F.col("hidden_at").isNull() | (F.col(start_col) < F.col("hidden_at"))


def _has_multiple_sites() -> Column:
    """Build an aggregate that checks whether a page's writes span multiple sites.

    The domain is wrapped in a struct so that null counts as a distinct site.
    """
    site = F.struct("domain")
    return (F.min(site) != F.max(site)).alias("has_moved")
