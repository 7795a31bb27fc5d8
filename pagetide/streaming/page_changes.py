"""Convert a stream of store writes into signed deltas for the report counts.

An update retracts the page's previous contribution. To support this, the state store holds each
write that was a page's latest at the end of some batch, and a batch looks up only its own pages.
However many times a batch writes a page, each task emits only its latest write per set of
windows, and the page's state grows by at most one such write. Both aggregations are keyed only
by page, so they share one shuffle.

Lateness is determined by each write's ``written_at`` rather than by a watermark, so the deltas
sum to the same totals regardless of arrival order and batch boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import ceil_to_hour, hour_of, hours
from pagetide.plans.lineage import evaluate_once
from pagetide.reports.windows import DUE_AFTER_HOURS, WINDOW_HOURS
from pagetide.schemas import PAGE_KEY
from pagetide.streaming.batches import aggregate_keyed_state

# Required when starting a change stream. Spark's correctness check flags chained aggregations, as
# updates could be double-counted or fall behind a watermark. Disabling it is safe here because only
# rows new in the current batch are emitted, and there is no watermark.
CHAINED_STATEFUL_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def is_on_time() -> Column:
    """Return a predicate for writes stored by the deadline of their event hour's last window."""
    return F.col("written_at") <= F.col("event_hour") + hours(DUE_AFTER_HOURS)


def hourly_changes(writes: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return each updated page's latest values with ``sign`` 1 and its previous values with -1."""
    changes = _signed_changes(writes, [F.max(_write(value_columns))])
    return changes.select(*PAGE_KEY, "sign", F.inline(F.array(F.array_max("writes"))))


def window_changes(writes: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return deltas like :func:`hourly_changes`, per range of windows with the same latest write.

    Static input is treated like a stream's first batch, yielding each page's state in its windows.
    """
    event_hour = F.col("event_hour")
    earliest_start = event_hour - hours(WINDOW_HOURS - 1)
    window_starts = [
        earliest_start,
        *(hour_of(event_hour) - hours(offset) for offset in range(WINDOW_HOURS - 1)),
    ]
    first_open_start = ceil_to_hour(F.col("written_at")) - hours(DUE_AFTER_HOURS)
    with_first_start = writes.withColumn(
        "first_start", F.greatest(first_open_start, earliest_start)
    )

    def get_latest_write(start: Column) -> Column:
        write = F.when(F.col("first_start") == start, _write(value_columns))
        return F.max(write).withField("first_start", start)

    def make_on_time_filter(offset: Column) -> Callable[[Column], Column]:
        return lambda write: write["first_start"] <= event_hour - hours(offset)

    latest_per_window = F.transform(
        F.lit(list(reversed(range(WINDOW_HOURS)))),
        lambda offset: F.array_max(F.filter("writes", make_on_time_filter(offset))),
    )
    distinct_latest = F.when(
        F.size("writes") > 1, F.array_distinct(F.array_compact(latest_per_window))
    )
    changes = _signed_changes(
        with_first_start, [get_latest_write(start) for start in window_starts]
    )
    visible_writes = evaluate_once(
        changes, seen=distinct_latest.otherwise(F.col("writes"))
    ).drop("writes")
    next_start = F.get("seen", F.col("place") + 1)["first_start"]
    return visible_writes.select(
        "*", F.posexplode("seen").alias("place", "write")
    ).select(
        *PAGE_KEY,
        "sign",
        *(F.col("write")[name].alias(name) for name in (*value_columns, "first_start")),
        F.coalesce(next_start - hours(1), event_hour).alias("last_start"),
    )


def _write(value_columns: Sequence[str]) -> Column:
    return F.struct("write_id", *value_columns, "batch_time")


def _signed_changes(writes: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Return each changed page's selected ``writes``: all with ``sign`` 1, any earlier ones with -1.

    Each expression in ``aggregates`` selects at most one of a page's writes.
    """
    on_time_writes = writes.where(is_on_time())
    aggregated = aggregate_keyed_state(
        on_time_writes, PAGE_KEY, F.array(aggregates).alias("picks")
    )
    latest_writes = aggregated.withColumn("write", F.explode("picks"))
    new_writes = latest_writes.where(F.col("write.batch_time") == F.col("now"))
    page_state = aggregate_keyed_state(
        new_writes, PAGE_KEY, F.collect_set("write").alias("so_far")
    )
    previous_writes = F.filter(
        "so_far", lambda write: write["batch_time"] != F.col("now")
    )
    signed_writes = F.stack(
        F.lit(2), F.lit(1), "so_far", F.lit(-1), previous_writes
    ).alias("sign", "writes")
    return page_state.select(*PAGE_KEY, signed_writes).where(F.size("writes") > 0)
