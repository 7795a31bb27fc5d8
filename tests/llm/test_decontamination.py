"""Test that winnowing finds exactly the same windows as a brute-force search."""

import random

import pytest

from pagetide.llm.decontamination import drop_contaminated, find_contamination
from pagetide.llm.queries import benchmark_contamination
from pagetide.sources.inputs import literal_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    reference_sql_rows,
)

BENCHMARK_TEXT = " ".join(f"w{i}" for i in range(30))


def make_benchmark_df(spark, items):
    return literal_rows(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize(("window", "gram"), [(13, 8), (13, 1), (5, 9)])
def test_hits_match_brute_force_with_frequent_hash_ties(spark, window, gram):
    rng = random.Random(window + gram)

    def generate_text(num_words):
        return "".join(
            rng.choice("aAb") + rng.choice((" ", ", ", "_")) for _ in range(num_words)
        )

    items = [
        (item_id, generate_text(num_words))
        for item_id, num_words in enumerate((7, 9, 12, 13, 14, 40, 60))
    ]
    items += [
        (7, None),
        (8, "!?"),
        (9, "ONE"),
        (9, "ONE"),
        (9, "äö İi"),
        (None, "nul bytes"),
    ]
    docs = list(
        enumerate(
            [*(generate_text(rng.randrange(300)) for _ in range(40)), *EDGE_CASE_TEXTS]
        )
    )
    result_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), window, gram
    )
    expected = [
        (doc_id, *brute_force.contamination(text, items, window))
        for doc_id, text in docs
    ]
    assert sum(bool(spans) for _, _, spans, _ in expected) > 20
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "hit_spans", "item_ids")
        == expected
    )


def test_matches_every_full_window_but_no_shorter_ngram(spark):
    words = BENCHMARK_TEXT.split()
    ngrams = [
        ngram for size in (13, 12) for ngram in brute_force.sliding_windows(words, size)
    ]
    docs = make_documents_df(
        spark, [(len(ngram), f"so {' '.join(ngram).upper()}. end") for ngram in ngrams]
    )
    result_df = find_contamination(
        docs, make_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    )
    assert set(collect_sorted_rows(result_df, "doc_id", "n_hit")) == {(13, 13), (12, 0)}


def test_contamination_threshold_is_five_percent_of_words(spark):
    rng = random.Random(0)
    passage = " ".join(BENCHMARK_TEXT.split()[:13])
    docs = [
        (num_words, f"{passage} {prose(rng, num_words - 13)}")
        for num_words in (260, 261)
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, [*docs, (0, None)]),
        make_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
    )
    assert collect_sorted_rows(clean_df) == [(0, None), docs[1]]


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, BENCHMARK_TEXT)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(30, 0, [], False)]


def test_query_matches_reference_sql(spark, medium_dir):
    rows = benchmark_contamination(spark, medium_dir).toArrow().to_pylist()
    assert any(row["contaminated"] for row in rows)
    assert_same_rows(rows, reference_sql_rows(medium_dir, "benchmark_contamination"))
