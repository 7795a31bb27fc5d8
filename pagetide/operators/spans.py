"""Pre-aggregate ordered rows into spans before searching for rare change points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.joins import LookupTable
from pagetide.plans.lineage import materialize

_SPAN_COLUMNS = ("first", "last", "size")


def collapse_to_spans(
    df: DataFrame, group: Sequence[str], block: Column, row: Column, is_uniform: Column
) -> DataFrame:
    """Collapse stored rows into *spans* with a group, ``first`` and ``last`` rows and ``size``.

    ``row`` is a struct whose leading fields are the sort key, and ``block`` buckets that order
    into contiguous ranges. A block that satisfies the aggregate predicate ``is_uniform`` is
    collapsed into one span before any shuffle. In other blocks, each row becomes its own span.
    """
    key = [*group, "_block"]
    row_spans = df.withColumns(
        {"_block": block, "first": row, "last": row, "size": F.lit(1)}
    )
    blocks = materialize(
        row_spans.groupBy(*key).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("size").alias("size"),
            is_uniform.alias("is_uniform"),
        )
    )
    non_uniform = LookupTable(blocks.where("NOT is_uniform").select(*key)).join_to(
        row_spans, key, "left_semi"
    )
    return (
        blocks.where("is_uniform")
        .select(*group, *_SPAN_COLUMNS)
        .union(non_uniform.select(*group, *_SPAN_COLUMNS))
    )
