"""Page store state, history and maintenance queries over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.ranking import last_per_key
from pagetide.schemas import PAGE_COLUMNS, SITE_PAGE_KEY
from pagetide.session import new_work_folder
from pagetide.sources.inputs import read_table
from pagetide.store.history import find_key_collisions, build_page_versions
from pagetide.store.page_store import PageStore
from pagetide.store.pages import pages_with_write_counts


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest write for each page, with its write count and first write time."""
    return pages_with_write_counts(read_table(spark, data_dir, "page_rows"))


def compact_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the writes into a new store, compact its closed days, and return all remaining rows."""
    store = PageStore(spark, new_work_folder(spark, "compaction"))
    store.load(read_table(spark, data_dir, "page_rows"))
    first_open_day = (store.last_write() or datetime.min).date()
    store.compact(before=first_open_day)
    event_date = F.to_date("event_hour")
    return store.writes.read().select(
        event_date.alias("event_date"),
        (event_date < F.lit(str(first_open_day)).cast("date")).alias("is_closed"),
        "write_id",
        "written_at",
        *PAGE_COLUMNS,
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages overwritten because two sites used the same page ID and creation time."""
    return find_key_collisions(read_table(spark, data_dir, "page_rows"))


def site_keyed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current pages using a site-scoped key, which avoids cross-site collisions."""
    writes = read_table(spark, data_dir, "page_rows")
    return last_per_key(writes, SITE_PAGE_KEY, ["write_id"]).select(*PAGE_COLUMNS)


def page_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each page with its validity interval."""
    return build_page_versions(read_table(spark, data_dir, "page_rows"))
