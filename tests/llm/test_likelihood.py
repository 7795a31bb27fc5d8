"""Test the masked language model's normalization, gradients and held-out performance."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm.corpus import read_corpus_table
from pagetide.llm.likelihood import score_documents, train_masked_model
from pagetide.llm.queries import pseudo_likelihood
from pagetide.llm.window_network import NetworkShape, WindowNetwork
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, prose, read_input_columns

SMALL_MODEL_SHAPE = NetworkShape(embedding=6, hidden=16, digits=2)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.4, len(SMALL_MODEL_SHAPE.initial_weights(0)))
    return WindowNetwork(
        SMALL_MODEL_SHAPE, rng.uniform(1, 50, SMALL_MODEL_SHAPE.tokens), weights
    )


def scores(network, tokens, doc_ids=None):
    return network.log_probabilities(
        np.array(tokens), np.array(doc_ids or [0] * len(tokens))
    )


def test_token_probabilities_at_a_position_sum_to_one(network):
    log_probs = [
        scores(network, [3, 9, token, 40, 7])[2]
        for token in range(SMALL_MODEL_SHAPE.tokens)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_context_is_bidirectional_and_limited_to_window_and_document(network):
    tokens = [1, 2, 3, 4, 5, 6, 7]
    variants = [[*tokens[:pos], 60, *tokens[pos + 1 :]] for pos in (0, 1, 5, 6)]
    deltas = [
        abs(scores(network, variant)[3] - scores(network, tokens)[3])
        for variant in variants
    ]
    assert [delta > 1e-5 for delta in deltas] == [False, True, True, False]
    batch_scores = scores(network, tokens * 1000, [n // 7 for n in range(7000)])
    assert batch_scores == pytest.approx(
        np.tile(scores(network, tokens), 1000), abs=1e-4
    )


def test_gradients_match_finite_differences(network):
    tokens = [5, 17, 33, 2, 63]
    padding = [SMALL_MODEL_SHAPE.tokens] * SMALL_MODEL_SHAPE.reach
    position_grads, *layer_grads = network.gradients(
        np.array([*padding, *tokens, *padding])
    )
    weights = [network.embeddings[33], *network.layers]
    for layer, gradient in zip(weights, [position_grads[4], *layer_grads], strict=True):
        direction = gradient / np.linalg.norm(gradient)
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            layer += step * direction
            losses.append(-scores(network, tokens).sum())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )


def test_model_learns_word_order(spark):
    rng = random.Random(0)

    def make_sequence():
        start = rng.randrange(30)
        return [f"n{(start + step) % 30}" for step in range(400)]

    corpus = make_documents_df(
        spark, [(n, " ".join(make_sequence()) + f" end{n}") for n in range(2500)]
    )
    model = train_masked_model(corpus, SMALL_MODEL_SHAPE, merges=2)
    held_out = [
        " ".join(make_sequence()),
        " ".join(rng.sample(make_sequence(), 400)),
        "never seen",
        "",
        None,
    ]
    scored_df = score_documents(make_documents_df(spark, enumerate(held_out)), model)
    ordered, shuffled, out_of_vocab, *empty_rows = scored_df.orderBy("doc_id").collect()
    assert ordered.pseudo_perplexity < 3 and shuffled.pseudo_perplexity > 30
    assert math.isfinite(out_of_vocab.pseudo_log_likelihood)
    assert [row[2:] for row in empty_rows] == [(0, 0.0, None)] * 2


def test_untrained_model_counts_all_words_and_matches_unigram_model(spark):
    texts = [prose(random.Random(seed), 300) for seed in range(10)]
    counts = Counter(word for text in texts for word in text.split())
    model = train_masked_model(
        make_documents_df(spark, enumerate(texts)), SMALL_MODEL_SHAPE, epochs=0
    )
    assert model.vocabulary.frequencies.sum() == counts.total()
    assert sorted(row.n for row in model.counts.collect()) == sorted(counts.values())

    scored_df = score_documents(make_documents_df(spark, enumerate(counts)), model)
    probs = dict(scored_df.select("text", F.exp("pseudo_log_likelihood")).collect())
    assert sum(probs.values()) == pytest.approx(1, abs=1e-4)
    ((word, count),) = counts.most_common(1)
    assert probs[word] == pytest.approx(count / counts.total(), rel=1e-3)


def test_words_sharing_a_token_are_scored_by_word_frequency(spark, large_cluster):
    counts = Counter({f"w{n}": n for n in range(1, 3 * SMALL_MODEL_SHAPE.tokens)})
    corpus = make_documents_df(spark, [(0, " ".join(counts.elements()))])
    model = train_masked_model(corpus, SMALL_MODEL_SHAPE, epochs=0)
    rows = [
        *enumerate([*counts, "unseen"]),
        *[(None, "w2 w190 w2 unseen w77 w2")] * 300,
    ]
    scored_rows = score_documents(make_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        probs = (counts.get(word, 0.01) / counts.total() for word in row.text.split())
        assert row.pseudo_log_likelihood == pytest.approx(
            sum(map(math.log, probs)), abs=1e-3
        )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    model = train_masked_model(docs.where("doc_id % 5 != 0"))
    untrained_model = replace(model, weights=model.shape.initial_weights(0))
    trained_df, unigram_df = (
        score_documents(docs.where("doc_id % 5 = 0"), candidate).agg(
            F.sum("pseudo_log_likelihood")
        )
        for candidate in (model, untrained_model)
    )
    assert trained_df.first()[0] > unigram_df.first()[0]


def test_query_scores_every_word(spark, small_dir):
    docs = read_input_columns(small_dir, "documents", "doc_id", "text")
    expected = sorted((doc_id, len(brute_force.words(text))) for doc_id, text in docs)
    assert (
        collect_sorted_rows(pseudo_likelihood(spark, small_dir), "doc_id", "n_tokens")
        == expected
    )
