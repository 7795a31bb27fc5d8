"""Property-based tests for the array helpers against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pagetide.llm.arrays import sliding_argmin
from pagetide.llm.texts import Words, iter_text_chunks
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("aAb \n\x00é😀", max_size=60), min_size=1, max_size=5
)


@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_words_match(texts, ngram_size):
    ((_, chunk),) = iter_text_chunks(pa.array(texts, pa.string()), lower=True)
    words = Words(chunk)
    expected = list(map(brute_force.words, texts))
    assert words.counts.tolist() == list(map(len, expected))
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for tokens in expected
        for start in range(len(tokens))
    ]
    hashes = words.grams(ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    indices = sliding_argmin(np.array(values, np.uint64) << 32, width).tolist()
    assert indices == [
        values.index(min(values[n : n + width]), n) for n in range(len(values))
    ]


def test_chunks_are_bounded_and_cover_every_row_once():
    column = pa.array(["", "x" * 1_000_000, *["short"] * 10_000])[1:]
    chunks = list(iter_text_chunks(column))
    assert [n for rows, _ in chunks for n in range(rows.start, rows.stop)] == list(
        range(10_001)
    )
    assert max(len(texts) for _, texts in chunks) < 2100
