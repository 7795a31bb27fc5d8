"""Tests for suffix arrays and repeated-substring removal against brute-force references."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm.queries import repeat_removal
from pagetide.llm.repeats import remove_repeats
from pagetide.llm.suffix_array import SENTINEL, suffix_arrays
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    read_input_columns,
)


def assert_sorts_suffixes(strings):
    symbols, expected = [], []
    for string in strings:
        order = sorted(
            range(len(string)), key=lambda start, sequence=string: sequence[start:]
        )
        expected += [len(symbols), *(len(symbols) + 1 + start for start in order)]
        symbols += [SENTINEL, *string]
    assert suffix_arrays(np.array(symbols, np.int16)).tolist() == expected


def assert_removal_matches_brute_force(spark, docs, window, **options):
    result_df = remove_repeats(make_documents_df(spark, docs), window, **options)
    expected = brute_force.without_repeats(docs, window)
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept").collect(), expected
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.integers(1, 3), max_size=40), max_size=5))
def test_suffix_arrays_of_batched_strings(strings):
    assert_sorts_suffixes(strings)


def test_suffix_arrays_of_periodic_and_monotone_strings():
    fibonacci, previous = [1, 2], [1]
    while len(fibonacci) < 900:
        fibonacci, previous = fibonacci + previous, fibonacci
    ascending = list(range(1, 258))
    assert_sorts_suffixes(
        [fibonacci, [7] * 500, [1, 2] * 300, ascending, ascending[::-1]]
    )


@pytest.mark.parametrize("bucket_bytes", [1 << 16, 600])
def test_removal_handles_duplicates_edits_shared_passages_and_periodic_texts(
    spark, bucket_bytes
):
    rng = random.Random(6)
    original = prose(rng, 600)
    passage = prose(rng, 45)
    texts = [
        original,
        original,
        *(apply_random_edits(rng, original, 12) for _ in range(5)),
    ]
    texts += [f"{prose(rng, 40)} {passage} {prose(rng, 40)}" for _ in range(40)]
    texts += [
        prose(rng, 50) * 3,
        prose(rng, 300),
        *EDGE_CASE_TEXTS,
        "q" * 200,
        "r" * 201,
    ]
    duplicate_doc = (None, prose(rng, 80))
    docs = [*enumerate(texts), duplicate_doc, duplicate_doc, (0, prose(rng, 100))]
    assert_removal_matches_brute_force(spark, docs, 200, bucket_bytes=bucket_bytes)


@pytest.mark.parametrize("window", [1, 12, 19])
def test_removal_handles_short_windows_and_small_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("a\né", (6, 3, 1), k=rng.randrange(200))) for _ in range(60)
    ]
    assert_removal_matches_brute_force(spark, list(enumerate(texts)), window)


def test_repeat_must_span_full_window_within_one_document(spark):
    shared_text = "".join(random.Random(0).choices("abcdefgh", k=600))
    texts = [
        shared_text,
        f"<{shared_text[:200]}>",
        f"<{shared_text[201:400]}>",
        shared_text[400:500],
        shared_text[500:],
    ]
    result_df = remove_repeats(make_documents_df(spark, enumerate(texts)))
    spans = [
        doc_spans
        for _, doc_spans in collect_sorted_rows(result_df, "doc_id", "removed_spans")
    ]
    assert spans == [[(0, 200)], [(1, 201)], [], [], []]


def test_query_matches_brute_force(spark, small_dir):
    expected = []
    docs = read_input_columns(small_dir, "documents", "doc_id", "text")
    for doc_id, spans, retained_bytes in brute_force.without_repeats(docs, 200):
        removed_size = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(retained_bytes) + removed_size,
                removed_size,
                len(spans),
                digest,
            )
        )
    assert collect_sorted_rows(repeat_removal(spark, small_dir)) == sorted(expected)
