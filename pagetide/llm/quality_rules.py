"""Filter low-quality documents on text statistics, using two fixed rules and an isolation forest.

The forest detects outliers without supervision; labels are used only to tune the anomaly threshold.
Words are split on ASCII whitespace, and lines on line feeds.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import to_struct_array, run_bounds
from pagetide.llm.frames import (
    row_key,
    deterministic_sample,
    with_text_columns,
    exclude_rows,
)
from pagetide.llm.isolation_forest import IsolationForest, grow_forest
from pagetide.llm.texts import ALPHANUMERIC, NON_WHITESPACE, TextBuffer, Words
from pagetide.plans.lineage import evaluate_once, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Byte-count statistics. UTF-8 continuation bytes are excluded so that each code point counts once.
_COUNTED_BYTES = {
    "word_chars": bytes(byte for byte in NON_WHITESPACE if byte & 0xC0 != 0x80),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_plain_words",
    "n_top_word",
)

# Isolation forest features. Repetition is left to the fixed rule, since repetition below that
# limit is just boilerplate.
_RATIOS = (
    ("n_symbols", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_capitals", "word_chars"),
    ("word_chars", "n_words"),
    ("n_plain_words", "n_words"),
    ("n_top_word", "n_words"),
)
# Round scores to bound the number of distinct values among the labelled rows.
_SCORE_DIGITS = 4
# Anomaly score of an average-length path. This is the minimum threshold, regardless of the labels.
_BASELINE_ANOMALY_SCORE = 0.5


@dataclass(frozen=True)
class QualityRules:
    """An isolation forest and the anomaly score above which a document is rejected."""

    forest: IsolationForest
    threshold: float


def with_quality_stats(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns and ``base_failed`` (zeros and true for null or empty text).

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words in trigrams that occur more than once in the text.
    ``n_plain_words`` counts words that start and end with a letter or digit. ``n_top_word`` is the
    count of the most frequent word. ``base_failed`` is true if there are fewer than ``MIN_WORDS``
    words, or more than ``MAX_REPEAT_PERCENT`` percent of them are in repeated trigrams.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_text_columns(docs, schema, _compute_statistics).withColumn(
        "base_failed", failed
    )


def fit_rules(
    stats: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    rows_per_tree: int = 64,
    seed: int = 0,
) -> QualityRules:
    """Fit the forest and threshold on the materialised output of :func:`with_quality_stats`.

    A seeded sample of ``n_trees * rows_per_tree`` rows is taken from all documents that pass the
    fixed rules, and each tree is trained on ``rows_per_tree`` of them. Trees are kept small because
    low-quality documents form clusters, which are masked in large samples.

    ``labels`` has columns ``(doc_id, quality)``, where 0 means low quality. The threshold minimises
    misclassifications over all labelled rows. Null labels are ignored. With no low-quality labels,
    the forest rejects nothing.
    """
    passing = stats.where("NOT base_failed").select(
        "doc_id", _ratio_features().alias("ratios")
    )
    sample = deterministic_sample(passing, n_trees * rows_per_tree, seed)
    features = _to_feature_matrix(sample.toArrow()["ratios"].combine_chunks())
    forest = grow_forest(features, n_trees, rows_per_tree, seed)

    labelled = passing.join(labels.select("doc_id", "quality").distinct(), "doc_id")
    label_counts = labelled.groupBy(_score(forest, F.col("ratios")).alias("score")).agg(
        *(F.count_if(F.col("quality") == label) for label in (0, 1))
    )
    columns = (
        column.to_numpy() for column in label_counts.toArrow().sort_by("score").columns
    )
    return QualityRules(forest, max(_best_threshold(*columns), _BASELINE_ANOMALY_SCORE))


def apply_rules(stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``anomaly_score`` and ``kept``, true for rows that pass the fixed rules and forest."""
    scored = evaluate_once(
        stats.drop("anomaly_score"),
        anomaly_score=_score(rules.forest, _ratio_features()),
    )
    is_inlier = F.col("anomaly_score") <= rules.threshold
    return scored.withColumn("kept", is_inlier & ~F.col("base_failed"))


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute statistics in a single pass over the texts, then fit and apply the quality rules.

    Results are keyed by ``row`` and omit the text column.
    """
    stats = stage(
        with_quality_stats(docs.select("doc_id", row_key(), "text")).drop("text")
    )
    return apply_rules(stats, fit_rules(stats, labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the input rows that pass :func:`evaluate_quality`, unmodified."""
    return exclude_rows(docs, evaluate_quality(docs, labels).where("NOT kept"))


def _compute_statistics(texts: TextBuffer) -> pa.StructArray:
    words = Words(texts)
    newlines = np.flatnonzero(texts.data == ord("\n"))
    has_word = np.diff(np.searchsorted(words.starts, newlines), prepend=0) > 0
    starts = np.append(0, newlines[:-1] + 1)[has_word]
    ends = newlines[has_word]
    doc_indices = texts.owners(starts)
    _, unique_line_indices = np.unique(
        texts.hashes(starts, ends) + doc_indices.view(np.uint64), return_index=True
    )
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    is_alphanumeric = texts.flags(ALPHANUMERIC)
    return to_struct_array(
        n_words=words.counts,
        **{
            name: texts.count(byte_values)
            for name, byte_values in _COUNTED_BYTES.items()
        },
        n_lines=n_lines,
        n_dup_lines=n_lines
        - np.bincount(doc_indices[unique_line_indices], minlength=len(texts)),
        n_repeat_words=words.count(words.in_repeats(3)),
        n_plain_words=words.count(
            is_alphanumeric[words.starts] & is_alphanumeric[words.ends - 1]
        ),
        n_top_word=_top_word_counts(words),
    )


def _top_word_counts(words: Words) -> np.ndarray:
    hash_bits = 64 - len(words.counts).bit_length()
    keys = np.sort(
        words.owners.view(np.uint64) << hash_bits | words.hashes >> 64 - hash_bits
    )
    bounds = run_bounds(keys)
    counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(counts, words.owners[bounds[:-1]], np.diff(bounds))
    return counts


def _ratio_features() -> Column:
    return F.array(
        *(
            F.zeroifnull(F.try_divide(numerator, denominator))
            for numerator, denominator in _RATIOS
        )
    )


def _to_feature_matrix(ratios: pa.ListArray) -> np.ndarray:
    return ratios.flatten().to_numpy().reshape(-1, len(_RATIOS))


def _score(forest: IsolationForest, ratios: Column) -> Column:
    @F.arrow_udf("double")
    def anomaly_score(column: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_feature_matrix(column)).round(_SCORE_DIGITS))

    return anomaly_score(ratios)


def _best_threshold(
    scores: np.ndarray, bad_counts: np.ndarray, good_counts: np.ndarray
) -> float:
    """Return the midpoint between ascending ``scores`` that minimises misclassifications.

    Ties resolve to the highest threshold.
    """
    errors = np.append(0, np.cumsum(bad_counts - good_counts))
    split_index = len(errors) - 1 - errors[::-1].argmin()
    return (
        1.0
        if split_index == len(scores)
        else (np.append(0, scores)[split_index] + scores[split_index]).item() / 2
    )
