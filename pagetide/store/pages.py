"""Derive current page state from store writes using row-level last-write-wins semantics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.ranking import last_per_key
from pagetide.schemas import PAGE_COLUMNS, PAGE_KEY, PAGE_VALUES
from pagetide.sources.inputs import read_table


def get_current_pages(writes: DataFrame) -> DataFrame:
    """Return the latest write per page. Column pruning and time filter pushdown still apply."""
    return last_per_key(writes, PAGE_KEY, ["write_id"])


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current pages from a directory of input tables."""
    return get_current_pages(read_table(spark, data_dir, "page_rows"))


def pages_with_write_counts(writes: DataFrame) -> DataFrame:
    """Return the current pages with their distinct write count and first write time."""
    summary = writes.groupBy(*PAGE_KEY).agg(
        F.max(F.struct("write_id", *PAGE_VALUES)).alias("last"),
        F.count_distinct("write_id").alias("writes"),
        F.min("written_at").alias("first_written_at"),
    )
    return summary.select("*", "last.*").select(
        *PAGE_COLUMNS, "write_id", "writes", "first_written_at"
    )


def has_site() -> Column:
    """Return a predicate for pages with a non-null domain. The empty string is a valid site."""
    return F.col("domain").isNotNull()


def has_title() -> Column:
    """Return a predicate for pages with a non-null, non-empty title."""
    return F.col("title") != ""


def has_author() -> Column:
    """Return a predicate for pages with a known author. Imported and hidden authors share ID 0."""
    return F.col("user_id") != 0


def has_named_author() -> Column:
    """Return a predicate for pages whose author is known and has a non-null, non-empty name."""
    return has_author() & (F.col("user_name") != "")


def has_human_author() -> Column:
    """Return a predicate for pages whose author is known and not flagged as a bot."""
    return has_author() & ~F.col("is_bot").eqNullSafe(True)
