"""Select the top N rows per group.

Spark turns a filter on a row number into a limit that every map task applies before the
shuffle. Each task therefore shuffles at most ``limit`` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order``, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row by ``order`` for each key."""
    return top_n_per_group(df, key, order, 1, "_rank").drop("_rank")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each key, treating nulls as the lowest value."""
    return first_per_key(df, key, [F.desc(column) for column in order])


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    candidate = F.when(
        F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)
    )
    return F.min(candidate)[value_col]
