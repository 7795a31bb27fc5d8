"""Maintain the exact top-N authors per window without ranking every author in every batch.

Each batch provides updated totals for its authors, which are merged into the window's *shortlist*
of top candidates. The best sort key ever evicted is stored as the *cutoff* (the ``bar`` column).
No author outside the shortlist ranks above the cutoff, so the top N are exact unless one ranks
below it. The window is recomputed only when page updates lower the counts enough to cause that.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.clock import timestamp_isin
from pagetide.operators.joins import LookupTable
from pagetide.operators.ranking import top_n_per_group
from pagetide.plans.lineage import materialize
from pagetide.reports.definitions import TOP_USERS_LIMIT, top_users_order
from pagetide.reports.windows import (
    hours_in_windows,
    net_counts_per_window,
    with_window_bounds,
)
from pagetide.sources.day_table import DayTable
from pagetide.streaming.batches import Batch
from pagetide.streaming.page_changes import window_changes

SHORTLIST_SIZE = 2 * TOP_USERS_LIMIT

_KEY_COLUMNS = ["time_start", "user_id"]
_SCHEMA = (
    "time_start timestamp_ntz, user_id bigint, user_rank bigint, page_count bigint, "
    "bar struct<shortfall: bigint, user_id: bigint>"
)


class Shortlist:
    """Per-window top author candidates, stored at ``path``, for the page writes in ``pages``."""

    def __init__(self, pages: DayTable, path: str):
        self._pages = pages
        self._table = DayTable(pages.spark, path, _SCHEMA, "time_start", _KEY_COLUMNS)

    def take_in(self, batch: Batch, totals: DataFrame) -> list[datetime]:
        """Merge a batch's ``totals`` into the shortlists and return the affected window starts.

        The batch's pages must already be stored.
        """
        window_starts = _collect_window_starts(totals)
        if not batch.is_in(self._table):
            candidates = materialize(
                _update_candidates(self._table.read_times(window_starts), totals)
            )
            shortlist = materialize(_truncate_to_shortlist(candidates))
            if recount_starts := _collect_window_starts(
                shortlist.where(
                    _is_top_user() & (_leaderboard_sort_key() > F.col("bar"))
                )
            ):
                shortlist = shortlist.where(
                    ~timestamp_isin("time_start", recount_starts)
                )
                shortlist = shortlist.unionByName(
                    _truncate_to_shortlist(self._recount(recount_starts))
                )
            self._table.replace_times(window_starts, shortlist, batch.mark)
        return window_starts

    def leaders(self, window_starts: Collection[datetime]) -> DataFrame:
        """Return the top users of the given windows with their ranks and page counts."""
        top_users = self._table.read_times(window_starts).where(
            _is_top_user() & (F.col("page_count") > 0)
        )
        return with_window_bounds(top_users, F.col("time_start")).drop("bar")

    def _recount(self, window_starts: Collection[datetime]) -> DataFrame:
        changes = window_changes(
            self._pages.read_times(hours_in_windows(window_starts)), ["user_id"]
        )
        counts = net_counts_per_window(changes, "user_id", window_starts)
        return self._table.padded(counts.drop("time_end"))


def _update_candidates(shortlist: DataFrame, totals: DataFrame) -> DataFrame:
    """Update the shortlisted authors' totals and add new candidates from the batch."""
    # A new author ranked lower than this within the batch can't be shortlisted or set the cutoff.
    batch_top = top_n_per_group(
        totals, ["time_start"], top_users_order(), SHORTLIST_SIZE + 1, "place"
    ).drop("place")
    matched_totals = LookupTable(shortlist.select(_KEY_COLUMNS)).join_to(
        totals, _KEY_COLUMNS, "left_semi"
    )
    updates = batch_top.unionByName(matched_totals).withColumnRenamed(
        "page_count", "total"
    )
    combined = shortlist.unionByName(updates, True)
    page_count = F.coalesce(F.max("total"), F.max("page_count")).alias("page_count")
    return combined.groupBy(_KEY_COLUMNS).agg(page_count, F.min("bar").alias("bar"))


def _truncate_to_shortlist(counts: DataFrame) -> DataFrame:
    """Keep each window's top ``SHORTLIST_SIZE`` authors. The best evicted may raise the cutoff."""
    ranked = top_n_per_group(
        counts, ["time_start"], top_users_order(), SHORTLIST_SIZE + 1, "user_rank"
    )
    cutoffs = counts.groupBy("time_start").agg(F.min("bar").alias("bar"))
    is_evicted = F.col("user_rank") > SHORTLIST_SIZE
    best_evicted_key = F.min(F.when(is_evicted, _leaderboard_sort_key())).over(
        Window.partitionBy("time_start")
    )
    with_cutoff = (
        ranked.drop("bar")
        .join(cutoffs, "time_start")
        .withColumn("bar", F.least("bar", best_evicted_key))
    )
    return with_cutoff.where(~is_evicted)


def _leaderboard_sort_key() -> Column:
    """Return an author's leaderboard sort key. Smaller keys rank higher."""
    return F.struct((-F.col("page_count")).alias("shortfall"), "user_id")


def _is_top_user() -> Column:
    return F.col("user_rank") <= TOP_USERS_LIMIT


def _collect_window_starts(df: DataFrame) -> list[datetime]:
    return [start for (start,) in df.select("time_start").distinct().collect()]
