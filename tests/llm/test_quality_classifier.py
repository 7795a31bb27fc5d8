"""Tests for k-NN quality scoring against a brute-force reference and on held-out documents."""

import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm.corpus import read_corpus_table
from pagetide.llm.quality_classifier import (
    fit_neighbours,
    score_quality,
    weighted_knn_vote,
)
from pagetide.llm.queries import neighbour_quality
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_documents_df, junk, make_labels_df, prose


def test_knn_vote_matches_brute_force():
    rng = np.random.default_rng(0)
    similarities = rng.uniform(-1, 1, (40, 30))
    labels = rng.integers(0, 2, 30)
    expected = []
    for row in similarities:
        nearest = [
            (s, label)
            for s, label in sorted(zip(row, labels, strict=True))[-14:]
            if s > 0
        ]
        expected.append(
            sum(s * label for s, label in nearest) / sum(s for s, _ in nearest)
        )
    assert weighted_knn_vote(similarities, labels, 14) == pytest.approx(expected)


def test_knn_vote_includes_ties_and_falls_back_to_mean_label():
    similarities = np.array([[0.5, 0.5, 0.5, 0.1], [0, -1, 0, 0]])
    assert weighted_knn_vote(similarities, np.array([1, 0, 0, 0]), 1) == pytest.approx(
        [1 / 3, 1 / 4]
    )


def test_capped_training_sample_separates_junk_from_prose(spark):
    rng = random.Random(8)
    docs = make_documents_df(
        spark, [(n, (prose if n % 4 else junk)(rng, 100)) for n in range(400)]
    )
    labels = [(n, int(n % 4 > 0)) for n in range(-300, 300)]
    model = fit_neighbours(
        docs, make_labels_df(spark, [*labels, *labels, (1, None)]), max_labelled=200
    )
    assert model.vectors.shape == (200, 48)
    scores = collect_sorted_rows(
        score_quality(docs.where("doc_id >= 300"), model), "doc_id", "score"
    )
    assert [score > 0.5 for _, score in scores] == [n % 4 > 0 for n in range(300, 400)]


def test_more_word_terms_distinguish_more_words(spark):
    docs = make_documents_df(spark, enumerate(["pear", "plum"]))
    labels_df = make_labels_df(spark, enumerate([1, 0]))
    for word_terms, expected in ((1, [0.5, 0.5]), (1000, [1, 0])):
        model = fit_neighbours(docs, labels_df, word_terms=word_terms)
        scores = collect_sorted_rows(
            score_quality(docs, model, neighbours=1), "doc_id", "score"
        )
        assert scores == list(enumerate(expected))


def test_default_scores_for_empty_text_and_missing_labels(spark):
    docs = make_documents_df(spark, enumerate(["a b", "c d", "e f", "g h", "", None]))
    model = fit_neighbours(docs, make_labels_df(spark, enumerate([1, 1, 1, 0])))
    assert (
        collect_sorted_rows(score_quality(docs.where("doc_id > 3"), model), "score")
        == [(0.75,)] * 2
    )
    empty_model = fit_neighbours(docs, make_labels_df(spark, []))
    assert set(collect_sorted_rows(score_quality(docs, empty_model), "score")) == {
        (0.5,)
    }


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored_df = neighbour_quality(spark, medium_dir)
    labelled_df = scored_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates_df = labelled_df.where("held_out").groupBy("quality").avg("predicted")
    (_, junk_pass_rate), (_, clean_pass_rate) = collect_sorted_rows(pass_rates_df)
    assert junk_pass_rate < 0.15 and clean_pass_rate > 0.97

    texts_df = scored_df.join(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert len(set(collect_sorted_rows(texts_df, "text", "score"))) == len(
        set(collect_sorted_rows(texts_df, "text"))
    )

    flipped_label = F.when(F.col("held_out"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labelled_df.select("doc_id", flipped_label.alias("quality")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    rescored_df = neighbour_quality(spark, str(tmp_path))
    scores, new_scores = (
        dict(collect_sorted_rows(df, "doc_id", "score"))
        for df in (scored_df, rescored_df)
    )
    assert new_scores == pytest.approx(scores)
