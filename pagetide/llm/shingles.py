"""Build the distinct word shingle sets of a corpus for a similarity join.

Text is split on whitespace, with A-Z lowercased. A shingle is a 64-bit hash of consecutive words.
A set is identified by its ``size`` and a 128-bit digest, ``low`` and ``high``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    run_bounds,
    mix64,
)
from pagetide.llm.frames import join_results, row_key, with_text_columns
from pagetide.llm.texts import TextBuffer, Words
from pagetide.operators.joins import salted_join
from pagetide.plans.lineage import stage

SET_KEYS = ["low", "high", "size"]

# Prefilter sampling rate, as a multiple of the fraction of unshared shingles a match can have.
_SCREEN_MARGIN = 1.5


def min_overlap(size: Column, threshold_pct: int) -> Column:
    """Return the minimum number of shingles a set of this size must share with any match."""
    return F.ceil(size * threshold_pct / 100)


def document_sets(docs: DataFrame, shingle_size: int, threshold_pct: int) -> DataFrame:
    """Return each ``row`` with its ``SET_KEYS`` and, as ``screen``, its lowest shingle hashes."""
    max_hash = np.uint64(
        min(int(_SCREEN_MARGIN * (100 - threshold_pct) / 100 * 2**64), 2**64 - 1)
    )

    def compute_signatures(texts: TextBuffer) -> pa.StructArray:
        shingles, text_indices = _extract_shingles(texts, shingle_size)
        sizes = np.bincount(text_indices, minlength=len(texts))
        low, high = (
            _segment_sums(values, sizes) for values in (shingles, mix64(shingles))
        )
        is_sampled = shingles <= max_hash
        counts = np.bincount(text_indices[is_sampled], minlength=len(texts))
        sample = to_list_array(shingles[is_sampled].view(np.int64), counts)
        return to_struct_array(low=low, high=high, size=sizes, screen=sample)

    schema = "low bigint, high bigint, size bigint, screen array<bigint>"
    signatures = with_text_columns(
        docs.select(row_key(), "text"), schema, compute_signatures, lower=True
    )
    return stage(signatures.drop("text"))


def candidate_sets(doc_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the sets that may have a match, each with an ``id`` and a representative ``row``.

    A set is pruned if its ``screen`` sample already has too many shingles found in no other set.
    This filter has no false negatives, and eliminates most of a corpus using only the sample.
    """
    shingle_digests = (
        doc_sets.select(*SET_KEYS, F.explode("screen").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("low").alias("low"),
            F.max("low").alias("other"),
            F.min("high").alias("high"),
        )
    )
    unshared_counts = (
        shingle_digests.where("low = other")
        .groupBy("low", "high")
        .agg(F.count("*").alias("alone"))
    )
    sets = doc_sets.where("size > 0").groupBy(*SET_KEYS).agg(F.min("row").alias("row"))
    max_unshared = F.col("size") - min_overlap(F.col("size"), threshold_pct)
    sets = sets.join(unshared_counts, ["low", "high"], "left").where(
        F.zeroifnull("alone") <= max_unshared
    )
    # Materialise before assigning ids so that a retried task reads the rows in the same order.
    return stage(
        stage(sets.drop("alone")).withColumn("id", F.monotonically_increasing_id())
    )


def ordered_sets(
    docs: DataFrame, candidates: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return sets with enough ``shared`` shingles, listing those in one global order, rarest first.

    ``rarity`` is the mean reciprocal frequency of a set's shingles. In a group of near-duplicates,
    the original has the lowest value.
    """

    def compute_shingles(texts: TextBuffer) -> pa.StructArray:
        shingles, text_indices = _extract_shingles(texts, shingle_size)
        sizes = np.bincount(text_indices, minlength=len(texts))
        return to_struct_array(shingles=to_list_array(shingles.view(np.int64), sizes))

    representatives = join_results(
        docs.select("doc_id", "text"), candidates.select("row", "id"), "inner"
    )
    texts = representatives.groupBy("id").agg(F.first("text").alias("text"))
    sets = with_text_columns(
        texts, "shingles array<bigint>", compute_shingles, lower=True
    )
    postings = stage(sets.drop("text")).select(
        "id", F.explode("shingles").alias("shingle")
    )
    frequencies = stage(postings.groupBy("shingle").count().where("count > 1"))
    shared = (
        salted_join(postings, frequencies, ["shingle"])
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            ),
            F.count("*").alias("n_shared"),
            F.sum(1 - 1 / F.col("count")).alias("commonness"),
        )
    )
    with_size = shared.join(candidates.select("id", "size"), "id")
    eligible = with_size.where(
        F.col("n_shared") >= min_overlap(F.col("size"), threshold_pct)
    )
    rarity = 1 - F.col("commonness") / F.col("size")
    return stage(eligible.select("id", "size", "shared", rarity.alias("rarity")))


def _extract_shingles(
    texts: TextBuffer, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and their text indices. A short text is one shingle."""
    words = Words(texts)
    is_start = (words.remaining() >= shingle_size) | (words.positions() == 0)
    shingles = words.grams(shingle_size)[is_start]
    text_indices = words.owners[is_start]
    for text_shingles in np.split(shingles, run_bounds(text_indices)[1:-1]):
        text_shingles.sort()
    distinct = run_bounds(shingles, text_indices)[:-1]
    return shingles[distinct], text_indices[distinct]


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    prefix_sums = np.append(np.uint64(0), values.cumsum())
    return np.diff(prefix_sums[counts_to_offsets(counts)]).view(np.int64)
