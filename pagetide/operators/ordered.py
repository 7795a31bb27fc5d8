"""Running totals and lag/lead values over groups that are too large for one task.

A window function sends each group to a single task. ``scan_groups`` instead range-partitions
the rows by group and sort order into *slices* of roughly equal size, so a large group spans
many slices however its rows are distributed over time. Each slice is scanned independently,
and the result is combined with a *carry*: the same aggregate over the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.skew import estimate_tasks_per_key
from pagetide.plans.lineage import materialize

# A function with the same signature as ``scan_groups``.
Scanner = Callable[..., DataFrame]

_SLICE = "_slice"
_PREVIOUS_ROW = -1
_GROUP_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Scan:
    """A window aggregate of ``value`` from one end of the group to the row offset ``reach``.

    ``combine`` merges the aggregate within a slice with the carry from other slices.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    reach: int
    backwards: bool = False

    def within(self, group: Sequence[str], order: Sequence[str]) -> Column:
        """Return the scan as a plain window function, which processes each group in one task."""
        return self._over(self.value, group, order, self.reach)

    def across_slices(self, partial_agg: Column, group: Sequence[str]) -> Column:
        """Compute the carry from partial aggregates, given one row per group and slice."""
        end = _GROUP_END if self.reach == _GROUP_END else _PREVIOUS_ROW
        return self._over(partial_agg, group, [_SLICE], end)

    def _over(
        self, value: Column, keys: Sequence[str], order: Sequence[str], end: int
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.backwards else F.asc, order)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )


def running_sum(value: Column) -> Scan:
    """Return a scan for the group's cumulative sum, including the current row."""
    return Scan(value, F.sum, _add_carry, Window.currentRow)


def group_sum(value: Column) -> Scan:
    """Return a scan for the sum over the whole group."""
    return Scan(value, F.sum, _prefer_carry, _GROUP_END)


def group_max(value: Column) -> Scan:
    """Return a scan for the maximum over the whole group."""
    return Scan(value, F.max, _prefer_carry, _GROUP_END)


def max_preceding(value: Column) -> Scan:
    """Return a scan for the maximum over preceding rows.

    Acts like ``lag`` for a struct whose leading fields are the sort key.
    """
    return Scan(value, F.max, F.greatest, _PREVIOUS_ROW)


def min_following(value: Column) -> Scan:
    """Return a scan for the minimum over following rows.

    Acts like ``lead`` for a struct whose leading fields are the sort key.
    """
    return Scan(value, F.min, F.least, _PREVIOUS_ROW, backwards=True)


def scan_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan. If ``group`` is empty, all rows form a single group.

    ``order`` should be unique within a group, since tied rows land in the same slice. Each
    output partition is one slice, that is, a contiguous range of groups.
    """
    partitioned = rows.repartitionByRange(*group, *order)
    # Range boundaries are sampled, so materialize to give both passes the same slices.
    sliced = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
    n_slices = max(sliced.rdd.getNumPartitions(), 1)
    scanned = _scan_unsliced(
        sliced.repartitionById(n_slices, _SLICE), [*group, _SLICE], order, **scans
    )
    if n_slices > 1:
        # Only a slice's first and last groups can span slices, so it has at most two carries.
        carries = F.broadcast(_compute_carries(sliced, group, scans))
        carry = F.col("_carry")
        combined = {
            name: scan.combine(F.col(name), carry[name]) for name, scan in scans.items()
        }
        keyed = scanned.withColumn("_piece", F.struct(_SLICE, *group))
        scanned = keyed.join(carries, "_piece", "left").withColumns(combined)
    return scanned.select(*rows.columns, *scans)


def run_with_skew_handling(
    rows: DataFrame,
    group: Sequence[str],
    job: Callable[[DataFrame, Scanner], DataFrame],
    has_copies: bool = True,
) -> DataFrame:
    """Run ``job`` over stored rows, range-partitioning only the skewed groups.

    ``job`` receives complete groups and the scanner to use on them. Unskewed groups use plain
    window functions, so any number of scans over them share a single shuffle. Range partitioning
    cannot split identical rows, so skewed groups are deduplicated: duplicates must not affect
    the result of ``job``. Deduplication costs a shuffle and is skipped if ``has_copies`` is false.
    """
    tasks_per_key = estimate_tasks_per_key(rows, group)
    if tasks_per_key is None:
        return job(rows.repartition(*group), _scan_unsliced)
    unskewed_out = job(
        rows.where(tasks_per_key == 1).repartition(*group), _scan_unsliced
    )
    skewed = rows.where(tasks_per_key > 1)
    return unskewed_out.unionByName(
        job(skewed.distinct() if has_copies else skewed, scan_groups)
    )


def _scan_unsliced(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    return rows.withColumns(
        {name: scan.within(group, order) for name, scan in scans.items()}
    )


def _compute_carries(
    sliced: DataFrame, group: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute the carry per group and slice, for groups that span multiple slices."""
    partial_aggs = sliced.groupBy(*group, _SLICE).agg(
        *(scan.aggregate(scan.value).alias(name) for name, scan in scans.items())
    )
    carries = [
        scan.across_slices(F.col(name), group).alias(name)
        for name, scan in scans.items()
    ]
    return (
        partial_aggs.select(
            F.struct(_SLICE, *group).alias("_piece"),
            F.struct(*carries).alias("_carry"),
            F.count("*").over(Window.partitionBy(*group)).alias("_pieces"),
        )
        .where(F.col("_pieces") > 1)
        .drop("_pieces")
    )


def _add_carry(within: Column, carry: Column) -> Column:
    return F.coalesce(within + carry, within, carry)


def _prefer_carry(within: Column, carry: Column) -> Column:
    return F.coalesce(carry, within)
