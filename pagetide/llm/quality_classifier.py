"""Score document quality with k-nearest neighbours in a latent semantic space.

Each text is a bag of terms, with three terms per word: its hash; its *shape* (the character classes
of its first and last bytes, and its bucketed length); and its *repetition type* (whether it repeats
the previous word or is part of a repeated phrase). The space is spanned by the leading singular
vectors of the full corpus's document-term matrix (Deerwester et al., 1990).
"""

import string
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.arrays import to_list_array, to_struct_array
from pagetide.llm.frames import deterministic_sample, sum_over_tasks, with_text_columns
from pagetide.llm.texts import TextBuffer, Words
from pagetide.plans.lineage import stage

_FORM_TERMS, _ECHO_TERMS = 64, 3
# Character classes 1 to 3. All other bytes (lowercase and non-ASCII letters) are class 0.
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
# Number of similarities a task holds in memory at once.
_BLOCK_PRODUCTS = 1 << 20
_CHUNKS_PER_PRODUCT = 8


@dataclass(frozen=True)
class NeighbourModel:
    """The ``projection`` from terms to the latent space, and the labelled unit ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_neighbours(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 48,
    max_labelled: int = 16_384,
    seed: int = 0,
    word_terms: int = 700,
) -> NeighbourModel:
    """Fit the latent space on all ``docs`` and embed those in ``labels`` ``(doc_id, quality)``.

    The model size is bounded by a seeded sample of at most ``max_labelled`` labelled documents, at
    ``8 * dimensions`` bytes each. Labels other than 0 and 1, or with no matching document, are
    ignored. Label rows are deduplicated, and a document with both labels votes for both.

    Words are hashed into ``word_terms`` buckets. More buckets reduce collisions, but the matrix
    that each task holds and sends grows quadratically.
    """
    n_terms = word_terms + _FORM_TERMS + _ECHO_TERMS
    projection = _fit_latent_space(docs, dimensions, n_terms)

    def embed(texts: TextBuffer) -> pa.StructArray:
        vectors = _normalize_rows(_term_matrix(texts, n_terms) @ projection).astype(
            np.float32
        )
        return to_struct_array(
            vector=to_list_array(vectors.ravel(), np.full(len(texts), vectors.shape[1]))
        )

    valid_labels = (
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    valid_labels = stage(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(deterministic_sample(valid_labels, max_labelled, seed))
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()
    embedded = with_text_columns(labelled, "vector array<float>", embed).drop("text")
    # Reapply the limit because one id may have multiple texts.
    table = (
        embedded.orderBy(F.xxhash64("vector"), "quality").limit(max_labelled).toArrow()
    )
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, projection.shape[1])
    )
    return NeighbourModel(
        projection, vectors.astype(np.float64), table["quality"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 9
) -> DataFrame:
    """Add ``score``: the mean label of the nearest neighbours, weighted by cosine similarity.

    The search is exact and includes all ties for the k-th neighbour. Identical texts get identical
    scores. A text with no similar labelled document, such as an empty text, falls back to the mean
    of all labels, or 0.5 if there are none.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def score_batch(texts: TextBuffer) -> pa.StructArray:
        projection, vectors, labels = broadcast_model.value
        queries = _normalize_rows(_term_matrix(texts, len(projection)) @ projection)
        blocks = np.array_split(
            queries, len(queries) * len(vectors) // _BLOCK_PRODUCTS + 1
        )
        # Round to float32 because a product's low-order bits depend on its position in the block.
        similarities = ((block @ vectors.T).astype(np.float32) for block in blocks)
        scores = [
            weighted_knn_vote(block, labels, neighbours) for block in similarities
        ]
        return to_struct_array(score=np.concatenate(scores))

    return with_text_columns(docs, "score double", score_batch)


def weighted_knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return each row's similarity-weighted mean label over its top-k positive similarities."""
    if not len(labels):
        return np.full(len(similarities), 0.5)
    kth_index = max(len(labels) - neighbours, 0)
    min_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]].clip(
        np.finfo(np.float32).tiny
    )
    rows, neighbour_indices = np.divmod(
        np.flatnonzero(similarities >= min_similarity), len(labels)
    )
    weights = similarities[rows, neighbour_indices]
    total_weight = np.bincount(rows, weights, len(similarities))
    positive_weight = np.bincount(
        rows, weights * labels[neighbour_indices], len(similarities)
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(total_weight), labels.mean()),
        where=total_weight > 0,
    )


def _fit_latent_space(docs: DataFrame, dimensions: int, n_terms: int) -> np.ndarray:
    """Fit the IDF-weighted projection from terms to the latent space.

    A single pass aggregates the Gram matrix and document frequencies. The matrix is small enough to
    decompose on the driver.
    """

    def aggregate_term_stats(chunks: Iterator[TextBuffer]) -> np.ndarray:
        gram = np.zeros((n_terms, n_terms), np.float32)
        doc_freq = np.zeros(n_terms)
        n_docs = 0
        matrices = (_term_matrix(texts, n_terms) for texts in chunks)
        for batch in batched(matrices, _CHUNKS_PER_PRODUCT):
            terms = np.concatenate(batch)
            gram += terms.T @ terms
            doc_freq += np.count_nonzero(terms, axis=0)
            n_docs += len(terms)
        return np.concatenate([gram.ravel(), doc_freq, [n_docs]])

    totals = sum_over_tasks(docs, n_terms**2 + n_terms + 1, aggregate_term_stats)
    gram, doc_freq, n_docs = np.split(totals, [n_terms**2, -1])
    idf = 1 + np.log((1 + n_docs) / (1 + doc_freq))
    _, eigenvectors = np.linalg.eigh(
        gram.reshape(n_terms, n_terms) * np.outer(idf, idf)
    )
    return idf[:, None] * eigenvectors[:, -dimensions:]


def _term_matrix(texts: TextBuffer, n_terms: int) -> np.ndarray:
    """Build a document-term matrix of square-root-scaled counts with L2-normalised rows."""
    words = Words(texts)
    word_shape = (
        4 * _CHAR_CLASS_BY_BYTE[texts.data[words.starts]]
        + _CHAR_CLASS_BY_BYTE[texts.data[words.ends - 1]]
    )
    word_shape = 4 * word_shape + np.minimum((words.ends - words.starts + 2) // 4, 3)
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        words.positions() > 0
    )
    repetition_type = np.where(repeats_previous, 2, words.in_repeats(3))
    word_terms = n_terms - _FORM_TERMS - _ECHO_TERMS
    word_bucket = (words.hashes % word_terms).view(np.int64)
    terms = np.stack(
        [
            word_bucket,
            word_terms + word_shape,
            word_terms + _FORM_TERMS + repetition_type,
        ]
    )
    counts = np.bincount(
        (terms + words.owners * n_terms).ravel(), minlength=len(texts) * n_terms
    )
    return _normalize_rows(np.sqrt(counts.reshape(-1, n_terms), dtype=np.float32))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
