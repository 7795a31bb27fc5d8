"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.llm.texts import TextBuffer, iter_text_chunks
from pagetide.operators.joins import LookupTable
from pagetide.operators.skew import estimate_tasks_per_key
from pagetide.plans.lineage import stage
from pagetide.plans.names import unique_column_name

_BLOCK_VALUES = 1 << 14
_TASKS_PER_SUM = 256


def row_key() -> Column:
    """Build the ``row`` join key from the document id and text hash, so ids need not be unique."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("hash")
    ).alias("row")


def join_results(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join materialized results, one per ``row``; documents shuffle only if the results are large."""
    join_key = unique_column_name("row", docs, results_df)
    keyed_df = docs.withColumn(join_key, row_key()).drop(
        *results_df.drop("row").columns
    )
    lookup = LookupTable(results_df.withColumnRenamed("row", join_key))
    # The row key can only be skewed if doc_id is, and ids are far cheaper to scan than texts.
    skip_skew_check = (
        lookup.is_small or estimate_tasks_per_key(docs, ["doc_id"]) is None
    )
    return lookup.join_to(
        keyed_df, [join_key], how, stored=lookup.rows if skip_skew_check else keyed_df
    ).drop(join_key)


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join the documents against ``excluded_df`` on the ``row`` key."""
    return join_results(docs, stage(excluded_df.select("row")), "left_anti")


def deterministic_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Reproducibly sample at most ``size`` rows of a materialized DataFrame by content hash.

    A prefilter passes only about ``2 * size`` rows to the sort, regardless of the partition count.
    """
    sample_key = F.xxhash64(F.lit(seed), *df.columns) / 2.0**64 + 0.5
    return (
        df.where(sample_key <= 2 * size / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(size)
    )


def with_text_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[[TextBuffer], pa.StructArray],
    lower: bool = False,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of texts."""
    output_schema = StructType.fromDDL(schema)

    @F.arrow_udf(output_schema)
    def compute_columns(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts) for _, texts in iter_text_chunks(column, lower)]
        )

    # Unlike a projection, a generator is not inlined into downstream filters, so the UDF runs once.
    return docs.drop(*output_schema.names).select(
        "*", F.inline_outer(F.array(compute_columns("text")))
    )


def sum_over_tasks(
    docs: DataFrame,
    size: int,
    compute: Callable[[Iterator[TextBuffer]], np.ndarray],
    lower: bool = False,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``compute`` returns for each partition's texts.

    Vectors are split into blocks and summed in a two-level tree aggregation, so the driver collects
    only the total.
    """

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            texts
            for batch in batches
            for _, texts in iter_text_chunks(batch["text"], lower)
        )
        vector = compute(chunks).astype(np.float32)
        for start in range(0, size, _BLOCK_VALUES):
            block = vector[start : start + _BLOCK_VALUES]
            if block.any():
                yield pa.record_batch({"start": [start], "block": [block.tobytes()]})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.float64(0)
        for batch in batches:
            for block in batch["block"]:
                total = total + np.frombuffer(block.as_buffer(), np.float32)
        block = total.astype(np.float32).tobytes()
        yield pa.record_batch({"start": batch["start"][:1], "block": [block]})

    schema = "start bigint, block binary"
    blocks_df = docs.select("text").mapInArrow(compute_blocks, schema)
    task_groups_df = blocks_df.withColumn(
        "team", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    )
    subtotals_df = task_groups_df.groupBy("start", "team").applyInArrow(
        sum_blocks, schema
    )
    total = np.zeros(size)
    for start, block in (
        subtotals_df.groupBy("start").applyInArrow(sum_blocks, schema).collect()
    ):
        total[start : start + _BLOCK_VALUES] = np.frombuffer(block, np.float32)
    return total


def merge_spans(
    spans_col: str, should_merge: Callable[[Column, Column], Column] | None = None
) -> Column:
    """Merge consecutive spans in an array where both ``start`` and ``end`` are in ascending order.

    Spans merge when ``should_merge(previous, current)`` is true; by default, when they touch or
    overlap.
    """
    spans = F.col(spans_col)

    def is_boundary(previous: Column, current: Column) -> Column:
        mergeable = (
            should_merge(previous, current)
            if should_merge
            else current["start"] <= previous["end"]
        )
        return ~mergeable.eqNullSafe(True)

    first_spans = F.filter(
        spans, lambda span, index: is_boundary(F.get(spans, index - 1), span)
    )
    last_spans = F.filter(
        spans, lambda span, index: is_boundary(span, F.get(spans, index + 1))
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def span(start: Column, end: Column) -> Column:
    """Build a span struct with an inclusive ``start`` and an exclusive ``end``."""
    return F.struct(start.alias("start"), end.alias("end"))


def total_length(spans_col: str) -> Column:
    """Sum the lengths of the spans in an array column."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def or_empty(array_col: str) -> Column:
    """Coalesce a null array to an empty array."""
    return F.coalesce(array_col, F.array())
