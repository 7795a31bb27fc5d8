"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is a fixed number of consecutive bytes of one text. No single task can sort the suffixes
of a whole corpus, so windows are first partitioned into small buckets that co-locate equal windows:

1. Each window's *anchor* is its half-length substring with the minimum hash. A window with a unique
   anchor cannot be a duplicate, which filters out most text without shuffling it.
2. Every other window is assigned to its anchor's *home*, a short block of one text that contains
   the anchor. Adjacent windows usually share a home and are shuffled as one passage. Identical
   passages are shuffled once, with a copy count.
3. A suffix array is built for each bucket, in which equal windows are adjacent.

Skew can make a bucket too large for a task, e.g. when a third of all texts contain the same passage
in different contexts. Its passages are then rebucketed by a longer anchor, at most until the anchor
is the whole window. Hashes are only used for partitioning, so the result is exact.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    HASH_INCREMENT,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    chunk_slices,
    concat_ranges,
    run_bounds,
    true_runs,
    sliding_argmin,
)
from pagetide.llm.frames import (
    join_results,
    merge_spans,
    or_empty,
    row_key,
    span,
    with_text_columns,
)
from pagetide.llm.suffix_array import SENTINEL, suffix_arrays
from pagetide.llm.texts import TextBuffer, iter_text_chunks
from pagetide.operators.joins import LookupTable, salted_join
from pagetide.plans.lineage import evaluate_once, stage

# A home is a block of 2 ** 10 bytes; a text has at most 2 ** 21 blocks.
_HOME_BITS, _BLOCK_BITS = 10, 21
# An anchor that occurs more often than this gets its own bucket.
_FREQUENT_ANCHOR_THRESHOLD = 16
# Each rebucketing pass divides the number of candidate anchors per window by this factor.
_NARROWING_FACTOR = 5
_MAX_RUN_LENGTH = 256
# A task sorts this many bytes at a time, and needs about fifty times as much memory.
_SORT_BYTES = 1 << 21
_COMPARE_BYTES = 1 << 19
_SEPARATOR = SENTINEL + 1
_FIRST_BYTE = SENTINEL + 2


def remove_repeats(
    docs: DataFrame, window: int = 200, bucket_bytes: int = 1 << 16
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Adds ``removed_spans``, the maximal removed ranges of the text's UTF-8 bytes, and ``kept``, the
    remaining bytes. ``kept`` is binary because a span boundary may split a multi-byte character.

    All occurrences are removed, including overlapping ones and those within one text; a match never
    spans two texts. Duplicate rows count as copies of each other. Nothing is removed from null,
    empty or short texts. Buckets over ``bucket_bytes`` are split, which never changes the result.
    """
    if window < 1:
        raise ValueError("a window must hold at least one byte")
    candidates = _find_candidate_ranges(docs, window)
    sources = docs.select(row_key(), F.col("text").cast("binary")).join(
        candidates.hint("merge"), "row"
    )
    sources = sources.withColumns(
        {"start": F.lit(0), "copies": F.lit(1).cast("bigint")}
    )
    passages = _split_large_buckets(
        _extract_passages(sources, window), window, bucket_bytes
    )
    with_spans = join_results(
        docs,
        stage(
            _removed_spans(candidates, _unique_window_starts(passages, window), window)
        ),
    )
    with_spans = with_spans.withColumn("removed_spans", or_empty("removed_spans"))
    return with_spans.withColumn(
        "kept", F.arrow_udf(_remove_spans, "binary")("text", "removed_spans")
    )


def _find_candidate_ranges(docs: DataFrame, window: int) -> DataFrame:
    """Return each ``row``'s ranges of window starts with a repeated anchor, and their ``bucket``."""

    def find_runs(texts: TextBuffer) -> pa.StructArray:
        text_indices, *fields = _anchor_runs(
            texts, window, _initial_anchor_choices(window)
        )
        runs = pa.StructArray.from_arrays(
            fields, ["start", "end", "anchor", "occurrences"]
        )
        return to_struct_array(
            runs=to_list_array(runs, np.bincount(text_indices, minlength=len(texts)))
        )

    schema = (
        "runs array<struct<start: int, end: int, anchor: bigint, occurrences: int>>"
    )
    with_runs = with_text_columns(docs.select(row_key(), "text"), schema, find_runs)
    runs = stage(with_runs.drop("text")).select("row", F.inline("runs"))
    block_id = F.shiftleft(F.xxhash64("row"), _BLOCK_BITS) + F.shiftright(
        "start", _HOME_BITS
    )
    agg_exprs = F.sum("occurrences").alias("n"), F.min(block_id).alias("home")
    anchor_stats = runs.groupBy("anchor").agg(*agg_exprs)
    bucket = F.when(F.col("n") > _FREQUENT_ANCHOR_THRESHOLD, F.col("anchor")).otherwise(
        F.col("home")
    )
    anchor_buckets = stage(
        anchor_stats.where("n > 1").select("anchor", bucket.alias("bucket"))
    )
    runs_by_row = (
        salted_join(runs.drop("occurrences"), anchor_buckets, ["anchor"])
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "bucket"))).alias(
                "runs"
            )
        )
    )

    def can_merge(previous: Column, current: Column) -> Column:
        return (current["start"] == previous["end"]) & (
            current["bucket"] == previous["bucket"]
        )

    return stage(
        runs_by_row.select("row", merge_spans("runs", can_merge).alias("candidates"))
    )


def _initial_anchor_choices(window: int) -> int:
    return window // 2 + 1


def _anchor_runs(
    texts: TextBuffer, window: int, num_choices: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that share an anchor, given ``num_choices`` candidates per window.

    Returns each run's text index, start, end, anchor hash and number of distinct anchor positions.
    """
    anchor_length = window - num_choices + 1
    hashed_length = min(anchor_length, 8)
    hashes = texts.packed(slice(None), hashed_length) * HASH_INCREMENT
    while hashed_length < anchor_length:
        step = min(hashed_length, anchor_length - hashed_length)
        extended = hashes ^ (hashes >> 29)
        extended[:-step] += hashes[step:]
        extended *= HASH_INCREMENT
        hashes = extended
        hashed_length = hashed_length + step
    starts = concat_ranges(texts.starts, np.maximum(texts.lengths - window + 1, 0))
    anchor_positions = sliding_argmin(hashes, num_choices)[starts]
    changes = run_bounds(anchor_positions)
    anchors = hashes[anchor_positions[changes[:-1]]]
    text_indices = texts.owners(starts[changes[:-1]])
    bounds = run_bounds(anchors, text_indices)
    anchors = anchors[bounds[:-1]]
    text_indices = text_indices[bounds[:-1]]
    changes = changes[bounds]
    run_starts = (starts[changes[:-1]] - texts.starts[text_indices]).astype(np.int32)
    run_ends = run_starts + np.diff(changes).astype(np.int32)
    return (
        text_indices,
        run_starts,
        run_ends,
        anchors.view(np.int64),
        np.diff(bounds).astype(np.int32),
    )


def _extract_passages(sources: DataFrame, window: int) -> DataFrame:
    """Extract the ``candidates`` from each ``text``, located at offset ``start`` in its ``row``.

    Returns each bucket's distinct passages with their ``copies`` and, if unique, their position.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                text_indices, starts, ends, buckets = _flatten(
                    batch["candidates"][rows]
                )
                row, start, copies = (
                    batch[rows].select(["row", "start", "copies"]).take(text_indices)
                )
                offsets = texts.starts[text_indices]
                excerpts = texts.excerpts(offsets + starts, offsets + ends + window - 1)
                columns = [row, pc.add(start, starts), copies, buckets, excerpts]
                yield pa.record_batch(
                    columns, ["row", "start", "copies", "bucket", "text"]
                )

    schema = (
        f"{_row_key_ddl(sources)}, start int, copies bigint, bucket bigint, text binary"
    )
    passages = sources.select(
        "row", "start", "copies", "text", "candidates"
    ).mapInArrow(extract, schema)
    # Every window of a duplicated passage is a duplicate, so its position does not matter.
    position_aggs = (F.min(name).alias(name) for name in ("row", "start"))
    return stage(
        passages.groupBy("bucket", "text").agg(
            F.sum("copies").alias("copies"), *position_aggs
        )
    )


def _split_large_buckets(
    passages: DataFrame, window: int, limit_bytes: int
) -> DataFrame:
    """Split buckets over the size limit using longer anchors, preserving all windows."""
    within_limit = []
    num_choices = _initial_anchor_choices(window)
    while num_choices:
        sizes = passages.groupBy("bucket").agg(F.sum(F.length("text")).alias("size"))
        oversized = LookupTable(
            stage(sizes.where(F.col("size") > limit_bytes).select("bucket"))
        )
        if not oversized.size:
            break
        num_choices //= _NARROWING_FACTOR
        within_limit.append(oversized.join_to(passages, ["bucket"], "left_anti"))
        passages = _rebucket_by_anchor(
            oversized.join_to(passages, ["bucket"], "left_semi"),
            window,
            num_choices + 1,
        )
    return reduce(DataFrame.unionByName, within_limit, passages)


def _rebucket_by_anchor(
    passages: DataFrame, window: int, num_choices: int
) -> DataFrame:
    """Assign one bucket per anchor. Long runs are chunked, so periodic ones deduplicate."""

    def find_runs(texts: TextBuffer) -> pa.StructArray:
        text_indices, starts, ends, anchors, _ = _anchor_runs(
            texts, window, num_choices
        )
        num_chunks = -((starts - ends) // _MAX_RUN_LENGTH)
        starts = (
            starts.repeat(num_chunks) + _MAX_RUN_LENGTH * concat_ranges(0, num_chunks)
        ).astype(np.int32)
        ends = np.minimum(starts + _MAX_RUN_LENGTH, ends.repeat(num_chunks))
        runs = to_struct_array(
            start=starts, end=ends, bucket=anchors.repeat(num_chunks)
        )
        counts = np.bincount(text_indices.repeat(num_chunks), minlength=len(texts))
        return to_struct_array(candidates=to_list_array(runs, counts))

    schema = "candidates array<struct<start: int, end: int, bucket: bigint>>"
    return _extract_passages(
        stage(with_text_columns(passages, schema, find_runs)), window
    )


def _unique_window_starts(passages: DataFrame, window: int) -> DataFrame:
    """Return the ranges of start offsets whose window occurs only once in its bucket."""

    def find_unique_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            texts = TextBuffer(batch["text"].to_pylist())
            window_counts = texts.lengths - window + 1
            is_unique = np.zeros(len(texts.data), bool)
            is_unique[concat_ranges(texts.starts, window_counts)] = True
            is_unique[
                _repeated_window_starts(
                    texts, batch["bucket"].to_numpy(), is_unique, window
                )
            ] = False
            starts, ends = true_runs(is_unique)
            text_indices = texts.owners(starts)
            shift = batch["start"].to_numpy()[text_indices] - texts.starts[text_indices]
            positions = ((bounds + shift).astype(np.int32) for bounds in (starts, ends))
            ranges = pa.record_batch(
                [batch["row"].take(text_indices), *positions], ["row", "start", "end"]
            )
            yield ranges.filter(batch["copies"].to_numpy()[text_indices] == 1)

    # Batch buckets of similar size together so their suffix sorts finish at about the same step.
    bucket_size = F.sum(F.length("text")).over(Window.partitionBy("bucket"))
    ordered = passages.withColumn("size", bucket_size).sortWithinPartitions(
        F.desc("size"), "bucket"
    )
    return ordered.mapInArrow(
        find_unique_ranges, f"{_row_key_ddl(passages)}, start int, end int"
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that arrive grouped by bucket so that no bucket spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = run_bounds(rows["bucket"].to_numpy())
        chunks = chunk_slices(rows["size"].to_numpy()[bounds[:-1]], _SORT_BYTES)
        rebatched = [rows[bounds[chunk.start] : bounds[chunk.stop]] for chunk in chunks]
        yield from rebatched[:-1]
        pending = rebatched[-1:]
    yield from pending


def _repeated_window_starts(
    texts: TextBuffer, buckets: np.ndarray, is_start: np.ndarray, window: int
) -> np.ndarray:
    """Return the start offsets whose window equals an adjacent one in the bucket's suffix array."""
    # Each passage is prefixed with a separator, so a byte's symbol index is its offset plus one.
    symbols = np.empty(texts.ends[-1] + 1, np.int16)
    np.add(texts.data[: texts.ends[-1]], _FIRST_BYTE, out=symbols[1:], dtype=np.int16)
    symbols[texts.starts] = _SEPARATOR
    symbols[texts.starts[run_bounds(buckets)[:-1]]] = SENTINEL
    order = suffix_arrays(symbols) - 1
    order = order[is_start[order]]

    # Prefilter on trailing bytes: adjacent windows that differ usually differ at the end.
    tails = texts.packed(order + max(window - 8, 0), window)
    candidates = np.flatnonzero(tails[1:] == tails[:-1])
    windows = sliding_window_view(texts.data, window)
    is_duplicate = np.zeros(len(order), bool)
    for chunk in np.array_split(
        candidates, len(candidates) * window // _COMPARE_BYTES + 1
    ):
        matches = chunk[
            (windows[order[chunk]] == windows[order[chunk + 1]]).all(axis=1)
        ]
        is_duplicate[matches] = is_duplicate[matches + 1] = True
    return order[is_duplicate]


def _removed_spans(
    candidates: DataFrame, unique_ranges: DataFrame, window: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not unique.

    A unique window has a single position, so results never have to fan out to many duplicates.
    """
    gaps = unique_ranges.groupBy("row").agg(
        F.collect_list(F.struct("start", "end")).alias("gaps")
    )
    starts = F.sort_array(F.concat("candidates.start", or_empty("gaps.end")))
    ends = F.sort_array(F.concat("candidates.end", or_empty("gaps.start")))
    between_gaps = F.zip_with(
        starts, ends, lambda start, end: span(start, end + window - 1)
    )
    covered = F.filter(between_gaps, lambda run: run["end"] - run["start"] >= window)
    spans = evaluate_once(candidates.join(gaps, "row", "left"), covered=covered)
    return spans.select("row", merge_spans("covered").alias("removed_spans"))


def _remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for rows, texts in iter_text_chunks(column):
        text_indices, starts, ends = _flatten(spans[rows])
        keep_mask = np.ones(texts.ends[-1] + 1, bool)
        keep_mask[texts.ends] = keep_mask[
            concat_ranges(texts.starts[text_indices] + starts, ends - starts)
        ] = False
        lengths = texts.lengths - np.bincount(
            text_indices, ends - starts, len(texts)
        ).astype(np.int64)
        buffers = (
            counts_to_offsets(lengths).astype(np.int32),
            texts.data[: len(keep_mask)][keep_mask],
        )
        results.append(
            pa.Array.from_buffers(
                pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
            )
        )
    return pa.concat_arrays(results)


def _flatten(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into parent list indices, followed by one array per field."""
    fields = [pc.list_parent_indices(lists), *lists.flatten().flatten()]
    return [field.to_numpy() for field in fields]


def _row_key_ddl(df: DataFrame) -> str:
    return f"row {df.schema['row'].dataType.simpleString()}"
