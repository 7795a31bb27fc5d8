"""Merge a backlog of log records into the page store in one batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.ingest.intake import take_in, with_validation_results
from pagetide.schemas import PAGE_COLUMNS, PAGE_KEY
from pagetide.store.page_store import WRITE_ORDER, PageStore


def merge_backlog(records: DataFrame, store: PageStore) -> DataFrame:
    """Upsert accepted records and quarantine invalid ones.

    Returns the merged pages with the merge ``action`` for each. The merge is idempotent and
    can be retried at any point, since a replayed record only overwrites its own earlier write.
    """
    with take_in(with_validation_results(records)) as batch:
        affected_days = store.writes.days_of(batch.accepted())
        unaffected_pages = store.pages_of_days(
            set(store.writes.days()) - set(affected_days)
        )
        existing = _to_sortable_versions(store.pages_of_days(affected_days), store.key)
        store.quarantine.upsert(batch.quarantined())
        upserted = _to_sortable_versions(
            store.latest(store.upsert(batch.accepted())), store.key
        )

    old = F.col("old.version")
    new = F.col("new.version")
    latest_page = F.greatest(old, new)["page"]
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(latest_page == old["page"], "unchanged")
        .otherwise("updated")
    )
    return (
        existing.alias("old")
        .join(
            upserted.alias("new"),
            [_join_key_equals(column) for column in store.key],
            "full",
        )
        .select(latest_page.alias("page"), action.alias("action"))
        .select("page.*", "action")
        .union(unaffected_pages.select(*PAGE_COLUMNS, F.lit("kept")))
    )


def _to_sortable_versions(writes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Pack each write into a ``version`` struct, so that later writes compare greater."""
    version = F.struct(*WRITE_ORDER, F.struct(*PAGE_COLUMNS).alias("page"))
    return writes.select(*key_columns, version.alias("version"))


def _join_key_equals(column: str) -> Column:
    """Build the join condition for one key column, using null-safe equality only where needed.

    Plain equality lets the join reuse the partitioning of both sides.
    """
    old = F.col(f"old.{column}")
    new = F.col(f"new.{column}")
    return old == new if column in PAGE_KEY else old.eqNullSafe(new)
