"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

The word k-gram with the minimum hash in each window is a *fingerprint*. Selection depends only on
the window's words, so a window shared by a document and a benchmark item yields the same
fingerprint in both, and no shared span of at least one window is missed. The two sides are joined
on fingerprint, and each candidate match is extended word by word to check that it covers a window.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Match
extension compares the actual words, so hash collisions cannot cause false positives.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    to_list_array,
    to_struct_array,
    run_bounds,
    sliding_argmin,
)
from pagetide.llm.frames import (
    join_results,
    merge_spans,
    or_empty,
    row_key,
    span,
    total_length,
    with_text_columns,
    exclude_rows,
)
from pagetide.llm.texts import ALPHANUMERIC, TextBuffer, Words
from pagetide.operators.joins import LookupTable
from pagetide.plans.lineage import evaluate_once, stage

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FINGERPRINT_DTYPE = np.dtype(
    [("word", np.int64), ("window", np.int64), ("hash", np.int64)]
)
_FINGERPRINT_SCHEMA = """n_words bigint, fingerprints array<struct<
    fingerprint: bigint, window: bigint, position: bigint,
    before: binary, gram: binary, after: binary>>"""

# The prefilter bitmap targets 16 64-bit cells per fingerprint, capped at this many cells (16 MiB).
_MAX_BITMAP_SIZE = 1 << 21
_BITMAP_CELLS_PER_FINGERPRINT = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    ngram_size: int = 8,
    percent: int = 5,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` rows ``(item_id, text)``.

    A *window* is ``window_size`` consecutive words of an item, or all words of a shorter item. Adds
    ``n_words``; ``hit_spans``, the word ranges covered by matching windows; ``n_hit``, the number
    of words in those ranges; the sorted ``item_ids`` of matching items; and ``contaminated``,
    which is true if at least one word and at least ``percent`` percent of the words match.

    ``ngram_size`` only trades off fingerprint count against false candidate matches. Null and empty
    texts have no words. Rows that share an ``item_id`` count as one item; an item with a null id
    contributes matches but is omitted from ``item_ids``.
    """
    return join_results(
        docs, stage(_find_overlaps(docs, benchmark, window_size, ngram_size, percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    ngram_size: int = 8,
    percent: int = 5,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged."""
    overlaps_df = _find_overlaps(docs, benchmark, window_size, ngram_size, percent)
    return exclude_rows(docs, overlaps_df.where("contaminated"))


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    ngram_size: int,
    percent: int,
) -> DataFrame:
    if min(window_size, ngram_size) < 1:
        raise ValueError("window and gram must hold at least one word")
    item_fingerprints_df = _item_fingerprints(benchmark, window_size, ngram_size)
    doc_fingerprints_df = _document_fingerprints(docs, item_fingerprints_df, ngram_size)
    candidates_df = LookupTable(item_fingerprints_df).join_to(
        doc_fingerprints_df.select("row", F.inline("fingerprints")),
        ["fingerprint", "window"],
    )
    hit_positions = F.array_distinct(F.flatten(F.collect_set("positions")))
    matches_df = (
        _extend_matches(candidates_df)
        .groupBy("row")
        .agg(
            F.transform(
                F.sort_array(hit_positions), lambda pos: span(pos, pos + 1)
            ).alias("words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    matches_df = evaluate_once(matches_df, hit_spans=merge_spans("words")).drop("words")
    n_hit = F.col("n_hit")
    return (
        doc_fingerprints_df.select("row", "n_words")
        .distinct()
        .join(matches_df, "row", "left")
        .withColumns({name: or_empty(name) for name in ("item_ids", "hit_spans")})
        .withColumn("n_hit", total_length("hit_spans"))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))
        )
    )


def _item_fingerprints(
    benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    def compute_fingerprints(texts: TextBuffer) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC)
        window_sizes = np.minimum(words.counts, window_size)[words.owners]
        selected = _winnow(words, np.unique(window_sizes).tolist(), ngram_size)
        return _attach_context(
            texts,
            words,
            selected[selected["window"] == window_sizes[selected["word"]]],
            ngram_size,
        )

    items_df = with_text_columns(
        benchmark.select("item_id", "text"),
        _FINGERPRINT_SCHEMA,
        compute_fingerprints,
        True,
    )
    exploded_df = items_df.select("item_id", F.inline("fingerprints"))
    context_cols = (
        _extract_words(name).alias(f"item_{name}")
        for name in ("before", "gram", "after")
    )
    return stage(
        exploded_df.select("fingerprint", "window", "item_id", *context_cols).distinct()
    )


def _document_fingerprints(
    docs: DataFrame, item_fingerprints_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Return each document's word count and the fingerprints that may match a benchmark item.

    A size-capped bitmap filters out the other fingerprints within each task, before any shuffle.
    """
    counts_by_window = dict(item_fingerprints_df.groupBy("window").count().collect())
    n_cells = min(
        _BITMAP_CELLS_PER_FINGERPRINT << sum(counts_by_window.values()).bit_length(),
        _MAX_BITMAP_SIZE,
    )
    cell_index = F.shiftrightunsigned("fingerprint", 6).bitwiseAND(n_cells - 1)
    cells_df = item_fingerprints_df.groupBy(cell_index).agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))")
    )
    cell_indices, bits = (column.to_numpy() for column in cells_df.toArrow().columns)
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[cell_indices] = bits

    def compute_fingerprints(texts: TextBuffer) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC)
        selected = _winnow(words, sorted(counts_by_window), ngram_size)
        in_bitmap = (
            bitmap[(selected["hash"] >> 6) & (n_cells - 1)] >> (selected["hash"] & 63)
            & 1
        )
        return _attach_context(texts, words, selected[in_bitmap == 1], ngram_size)

    df = with_text_columns(
        docs.select(row_key(), "text"),
        _FINGERPRINT_SCHEMA,
        compute_fingerprints,
        lower=True,
    )
    return stage(df.drop("text"))


def _winnow(words: Words, window_sizes: Sequence[int], ngram_size: int) -> np.ndarray:
    """Select the winnowing fingerprints for each window size."""
    remaining = words.remaining()
    selected = [np.empty(0, _FINGERPRINT_DTYPE)]
    for window_size in window_sizes:
        k = min(ngram_size, window_size)
        hashes = words.grams(k)
        min_indices = sliding_argmin(hashes, window_size - k + 1)[
            remaining >= window_size
        ]
        min_indices = min_indices[run_bounds(min_indices)[:-1]]
        fields = (
            min_indices,
            np.full(len(min_indices), window_size),
            hashes[min_indices].view(np.int64),
        )
        selected.append(np.rec.fromarrays(fields, _FINGERPRINT_DTYPE))
    return np.concatenate(selected)


def _attach_context(
    texts: TextBuffer, words: Words, selected: np.ndarray, ngram_size: int
) -> pa.StructArray:
    """Attach enough left and right context to each fingerprint to cover any window containing it."""
    order = np.argsort(selected["word"], kind="stable")
    word_index, window_size, fingerprint = (
        selected[field][order] for field in _FINGERPRINT_DTYPE.names
    )
    k = np.minimum(window_size, ngram_size)
    position = words.positions()[word_index]
    first_word = word_index - np.minimum(window_size - k, position)
    last_word = word_index + np.minimum(window_size, words.remaining()[word_index]) - 1
    ngram_start = words.starts[word_index]
    ngram_end = words.ends[word_index + k - 1]
    fingerprints = to_struct_array(
        fingerprint=fingerprint,
        window=window_size,
        position=position,
        before=texts.excerpts(words.starts[first_word], ngram_start),
        gram=texts.excerpts(ngram_start, ngram_end),
        after=texts.excerpts(ngram_end, words.ends[last_word]),
    )
    return to_struct_array(
        n_words=words.counts,
        fingerprints=to_list_array(fingerprints, words.count(word_index)),
    )


def _extend_matches(candidates_df: DataFrame) -> DataFrame:
    """Add each candidate's matching word ``positions`` and keep matches that cover a full window."""
    left = _common_prefix_length(
        F.reverse(_extract_words("before")), F.reverse("item_before")
    )
    right = F.size("item_gram") + _common_prefix_length(
        _extract_words("after"), F.col("item_after")
    )
    extended_df = evaluate_once(
        candidates_df.where(_extract_words("gram") == F.col("item_gram")),
        positions=F.sequence(F.col("position") - left, F.col("position") + right - 1),
    )
    return extended_df.where(F.size("positions") >= F.col("window"))


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _extract_words(excerpt_col: str) -> Column:
    return F.regexp_extract_all(
        F.col(excerpt_col).cast("string"), F.lit(_WORD_PATTERN), 0
    )
