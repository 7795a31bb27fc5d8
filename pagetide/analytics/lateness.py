"""Ingestion latency metrics for tuning report delays and watermarks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import MICROS_PER_SECOND, micros_between, minutes
from pagetide.operators.joins import lookup_join
from pagetide.operators.ordered import max_preceding, scan_groups
from pagetide.operators.ranking import first_per_key
from pagetide.schemas import PAGE_KEY

WATERMARK_DELAY_MINUTES = (1, 10, 60, 360, 1440)
QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}


def arrival_lag(writes: DataFrame, relative_error: float = 0.0005) -> DataFrame:
    """Return each site's min, max and quantiles of seconds from page creation to first write."""
    lag_seconds = (
        micros_between(F.col("created_at"), F.col("written_at")) / MICROS_PER_SECOND
    )
    approx_quantiles = F.percentile_approx(
        "lag", list(QUANTILES.values()), int(1 / relative_error)
    )
    return (
        first_per_key(writes, PAGE_KEY, ["write_id"])
        .withColumn("lag", lag_seconds)
        .groupBy("domain")
        .agg(
            F.count("*").alias("page_count"),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def watermark_losses(
    writes: DataFrame, delay_minutes: Sequence[int] = WATERMARK_DELAY_MINUTES
) -> DataFrame:
    """Count the writes that a watermark would have dropped, per day and delay threshold.

    As in Structured Streaming, a batch's watermark is based on the max event time of earlier batches.
    """
    batch_max_times = writes.groupBy("batch_id").agg(
        F.max("created_at").alias("newest")
    )
    prior_max_times = scan_groups(
        batch_max_times, [], ["batch_id"], front=max_preceding(F.col("newest"))
    )
    distinct_writes = writes.select(
        "write_id", "batch_id", "written_at", "created_at"
    ).distinct()
    lateness = F.col("front") - F.col("created_at")
    delay_stats = [
        F.struct(
            F.lit(delay).cast("bigint").alias("allowance_minutes"),
            F.count("*").alias("writes"),
            F.count_if(lateness > minutes(delay)).alias("late_writes"),
        )
        for delay in delay_minutes
    ]
    return (
        lookup_join(distinct_writes, prior_max_times.drop("newest"), ["batch_id"])
        .groupBy(F.to_date("written_at").alias("write_date"))
        .agg(F.array(*delay_stats).alias("losses"))
        .select("write_date", F.inline("losses"))
        .withColumn("late_share", F.col("late_writes") / F.col("writes"))
    )
