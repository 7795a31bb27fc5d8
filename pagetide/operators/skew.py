"""Detect skewed keys by sampling, without shuffling the full dataset."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower bound on the skew threshold in rows, however small the average task is.
TASK_ROWS_SETTING = "spark.pagetide.minTaskRows"
DEFAULT_TASK_ROWS = 10_000

_BUCKETS_PER_TASK = 64
# Sampling this many rows of the smallest skewed key estimates its size to within about 10%.
_ROWS_TO_COUNT = 100


def estimate_tasks_per_key(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Estimate the number of tasks each key needs, or return None if no key is skewed.

    Keys are hashed into buckets. A bucket is *skewed* if it exceeds the target row count per
    task, and is then given enough tasks to meet that target. Sizes are estimates, but they
    affect only partitioning, never the result.
    """
    conf = df.sparkSession.conf
    n_tasks = int(conf.get("spark.sql.shuffle.partitions"))
    min_task_rows = int(conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    fraction = _ROWS_TO_COUNT / max(min_task_rows, _ROWS_TO_COUNT)
    bucket = F.pmod(F.xxhash64(*key), n_tasks * _BUCKETS_PER_TASK)
    sampled = df.select(bucket.alias("bucket")).sample(fraction=fraction, seed=0)
    bucket_counts = sampled.rollup("bucket").count()
    # The grand total sorts first, and fewer than n_tasks buckets can be skewed.
    top_buckets = dict(bucket_counts.orderBy(F.desc("count"), "bucket").take(n_tasks))
    target = max(top_buckets.pop(None, 0) / n_tasks, min_task_rows * fraction)
    skewed = [
        f"{index}L, {math.ceil(n / target)}"
        for index, n in top_buckets.items()
        if n > target
    ]
    if not skewed:
        return None
    return F.coalesce(
        F.try_element_at(F.expr(f"map({', '.join(skewed)})"), bucket), F.lit(1)
    )
