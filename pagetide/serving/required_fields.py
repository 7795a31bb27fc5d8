"""Check stored tables for nulls in required response fields."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.schemas import PAGE_KEY
from pagetide.store.pages import get_current_pages

ANY_COLUMN = "*"

# The columns of each table that clients expect to be non-null.
REQUIRED_COLUMNS = {
    "page_rows": (
        "page_id",
        "domain",
        "is_bot",
        "created_at",
        "title",
        "user_id",
        "user_name",
    ),
    "stored_hourly_stats": ("page_count",),
    "stored_bot_stats": ("created_by_bots",),
    "stored_top_users": ("user_name", "page_count", "page_titles"),
}


def count_null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked and null rows per table, for each required column and for any of them (``*``).

    For ``page_rows``, only the latest write of each page is checked. Non-key values are replaced
    with presence flags before deduplication to avoid shuffling text.
    """
    value_columns = [
        name for name in REQUIRED_COLUMNS["page_rows"] if name not in PAGE_KEY
    ]
    presence_flags = {name: F.when(F.isnotnull(name), True) for name in value_columns}
    tables_to_check = {
        **tables,
        "page_rows": get_current_pages(tables["page_rows"].withColumns(presence_flags)),
    }
    return reduce(
        DataFrame.unionByName,
        (_count_nulls(name, df) for name, df in tables_to_check.items()),
    )


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(or_, map(F.isnull, columns), F.lit(False))


def _count_nulls(table: str, df: DataFrame) -> DataFrame:
    null_checks = {column: F.isnull(column) for column in REQUIRED_COLUMNS[table]}
    null_checks[ANY_COLUMN] = any_null(REQUIRED_COLUMNS[table])
    counts = F.map_from_arrays(
        F.lit(list(null_checks)), F.array(*map(F.count_if, null_checks.values()))
    )
    return (
        df.agg(F.count("*").alias("checked_rows"), counts.alias("counts"))
        .select("checked_rows", F.explode("counts").alias("column_name", "null_rows"))
        .select(
            F.lit(table).alias("table_name"), "column_name", "checked_rows", "null_rows"
        )
    )
