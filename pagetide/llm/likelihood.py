"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context by a
:class:`WindowNetwork`; the document's score is the sum of these log-probabilities. Words are split
on whitespace, with A-Z lowercased. The vocabulary and the network are both fit on the full corpus.

Prediction is class-based (Goodman, 2001): the network predicts a token, and words that share a
token split its probability in proportion to their counts. The counts stay in a Spark DataFrame, so
the vocabulary can scale with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import to_list_array, to_struct_array, run_bounds
from pagetide.llm.frames import join_results, row_key, sum_over_tasks, with_text_columns
from pagetide.llm.texts import TextBuffer, Words, iter_text_chunks
from pagetide.llm.window_network import NetworkShape, WindowNetwork
from pagetide.operators.joins import salted_join
from pagetide.plans.lineage import stage

# Word counts are pre-aggregated over this many text chunks (about 16 MiB) before the shuffle.
_CHUNKS_PER_COUNT = 64
# Additive smoothing for token counts. Also the pseudocount of an unseen word in a shared token.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class Vocabulary:
    """Maps the most frequent words to dedicated tokens and hashes the rest into shared buckets.

    ``words`` holds the hashes of the frequent words, and ``frequencies`` the count of each token.
    """

    words: pd.Index
    frequencies: np.ndarray

    def tokens_of(self, words: Words) -> np.ndarray:
        hashes = words.hashes.view(np.int64)
        dedicated_ids = self.words.get_indexer(hashes)
        shared_ids = len(self.words) + hashes % (
            len(self.frequencies) - len(self.words)
        )
        return np.where(dedicated_ids < 0, shared_ids, dedicated_ids)


@dataclass(frozen=True)
class MaskedModel:
    """A network with a fixed ``shape``, plus materialized ``counts`` ``(word, n)`` for all words."""

    shape: NetworkShape
    vocabulary: Vocabulary
    weights: np.ndarray
    counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    shape: NetworkShape | None = None,
    epochs: int = 1,
    merges: int = 3,
    seed: int = 0,
) -> MaskedModel:
    """Train on all texts using federated averaging (McMahan et al., 2017).

    Each epoch splits the texts by hash into ``merges`` rounds. In each round, every task trains a
    local copy of the network, and the copies are averaged, weighted by word count. A failed task is
    retried from the same weights. If the corpus has no words, all tokens are equally likely.
    """
    shape = shape or NetworkShape()
    counts_df = _count_words(docs)
    vocabulary = _build_vocabulary(counts_df, shape.tokens)
    model = MaskedModel(shape, vocabulary, shape.initial_weights(seed), counts_df)
    for epoch in range(epochs):
        assigned_round = F.pmod(F.xxhash64(F.lit(seed), F.lit(epoch), "text"), merges)
        for round_index in range(merges):
            model = _train_round(model, docs.where(assigned_round == round_index))
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` (in nats) and ``pseudo_perplexity``.

    A text with no words has a log-likelihood of 0 and a null perplexity. An unseen word gets a
    pseudocount of 0.01, so it scores below every observed word that shares its token.
    """
    predictions_df = _predict_tokens(docs.select(row_key(), "text"), model).drop("text")
    # A surrogate id distinguishes duplicate rows and is cheaper to shuffle per word than the row key.
    predictions_df = stage(
        predictions_df.withColumn("number", F.monotonically_increasing_id())
    )
    rare_words_df = predictions_df.select("number", F.inline("sharing"))
    joined_df = salted_join(rare_words_df, model.counts, ["word"], "left")
    log_count = F.log(F.coalesce("n", F.lit(_SMOOTHING)))
    log_counts_df = joined_df.groupBy("number").agg(
        F.sum(F.col("times") * log_count).alias("log_counts")
    )
    log_likelihood = F.col("before_counts") + F.zeroifnull("log_counts")
    scores_df = (
        predictions_df.join(log_counts_df, "number", "left")
        .groupBy("row")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            F.max(log_likelihood).alias("pseudo_log_likelihood"),
        )
    )
    mean_log_prob = F.try_divide("pseudo_log_likelihood", "n_tokens")
    return join_results(docs, stage(scores_df)).withColumn(
        "pseudo_perplexity", F.exp(-mean_log_prob)
    )


def _predict_tokens(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add each text's token count, partial score and shared-token words (``sharing``).

    The partial score, ``before_counts``, assumes a corpus count of 1 for each shared-token word.
    """
    vocabulary = model.vocabulary
    token_counts = model.vocabulary.frequencies + _SMOOTHING
    network = WindowNetwork(model.shape, token_counts, model.weights)
    log_normalizers = np.log(token_counts)
    log_normalizers[: len(vocabulary.words)] = 0

    def score_chunk(texts: TextBuffer) -> pa.StructArray:
        words = Words(texts)
        tokens = vocabulary.tokens_of(words)
        log_probs = (
            network.log_probabilities(tokens, words.owners) - log_normalizers[tokens]
        )
        partial_scores = np.bincount(words.owners, log_probs, len(texts)).astype(
            np.float64
        )
        rare_word_counts = _count_words_per_text(
            words, np.flatnonzero(tokens >= len(vocabulary.words))
        )
        return to_struct_array(
            n_tokens=words.counts,
            before_counts=partial_scores,
            sharing=rare_word_counts,
        )

    schema = "n_tokens bigint, before_counts double, sharing array<struct<word:bigint, times:int>>"
    return with_text_columns(docs, schema, score_chunk, lower=True)


def _count_words_per_text(words: Words, indices: np.ndarray) -> pa.ListArray:
    """Return per-text counts of the distinct words at ``indices``."""
    indices = indices[np.lexsort((words.hashes[indices], words.owners[indices]))]
    bounds = run_bounds(words.owners[indices], words.hashes[indices])
    first_indices = indices[bounds[:-1]]
    counts = np.diff(bounds).astype(np.int32)
    entries = to_struct_array(
        word=words.hashes[first_indices].view(np.int64), times=counts
    )
    return to_list_array(entries, words.count(first_indices))


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            texts
            for batch in batches
            for _, texts in iter_text_chunks(batch["text"], lower=True)
        )
        for hashes in batched(
            (Words(chunk).hashes for chunk in chunks), _CHUNKS_PER_COUNT
        ):
            words, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "word bigint, n bigint"
    )
    return stage(partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")))


def _build_vocabulary(counts_df: DataFrame, vocab_size: int) -> Vocabulary:
    top_words = _most_frequent_words(counts_df, vocab_size * 3 // 4).toArrow()
    words, word_counts = (column.to_numpy() for column in top_words.columns)

    n_buckets = vocab_size - len(words)
    totals = counts_df.groupBy(F.pmod("word", n_buckets)).agg(F.sum("n")).toArrow()
    buckets, bucket_counts = (column.to_numpy() for column in totals.columns)
    # The bucket totals include words with dedicated tokens, so subtract their counts.
    top_word_buckets = words % n_buckets
    shared_counts = np.bincount(buckets, bucket_counts, n_buckets) - np.bincount(
        top_word_buckets, word_counts, n_buckets
    )
    return Vocabulary(pd.Index(words), np.concatenate([word_counts, shared_counts]))


def _most_frequent_words(counts_df: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` words by count, pruning rare words with a log2 histogram before sorting."""
    histogram = counts_df.groupBy(F.length(F.bin("n"))).count().collect()
    min_count, n_candidates = 0, 0
    for bit_length, n_words in sorted(histogram, reverse=True):
        if n_candidates < top_k:
            min_count = 1 << bit_length - 1
            n_candidates = n_candidates + n_words
    return (
        counts_df.where(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(top_k)
    )


def _train_round(model: MaskedModel, docs: DataFrame) -> MaskedModel:
    # The counts DataFrame is not serializable, so the task closure captures only these fields.
    shape = model.shape
    vocabulary = model.vocabulary
    weights = model.weights

    def train_partition(chunks: Iterator[TextBuffer]) -> np.ndarray:
        network = WindowNetwork(shape, vocabulary.frequencies + _SMOOTHING, weights)
        n_words = 0
        for texts in chunks:
            words = Words(texts)
            network.train(vocabulary.tokens_of(words), words.owners)
            n_words += len(words)
        return np.append(network.weights - weights, 1) * n_words

    weighted_sum = sum_over_tasks(docs, len(weights) + 1, train_partition, lower=True)
    mean_delta = weighted_sum[:-1] / max(weighted_sum[-1], 1)
    return replace(model, weights=(weights + mean_delta).astype(np.float32))
