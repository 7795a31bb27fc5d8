"""The similarity join against comparing all pairs."""

import random
from itertools import combinations
from unittest.mock import patch

import pytest

from pagetide.llm import near_duplicates
from pagetide.llm.near_duplicates import (
    choose_boundary,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_components,
)
from pagetide.llm.queries import jaccard_components
from pagetide.sources.inputs import literal_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    read_input_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")
# Similarities in percent, each with a longest light prefix.
BOUNDARIES = [(80, 0), (80, 3), (80, 64), (50, 4)]
PREFIX_OF_200_WORDS = 41


def assert_groups_match_brute_force(spark, docs, words=5, percent=80, boundary=None):
    found = near_duplicate_components(
        make_documents_df(spark, docs), words, percent, boundary
    )
    expected = brute_force.jaccard_components(docs, words, percent)
    assert_same_rows(found.select(*RESULT_COLUMNS).collect(), expected)
    return len({component for *_, component in expected})


def make_overlapping_small_sets(percent):
    draw = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(14 if percent == 80 else 45)]
    return [" ".join(draw.sample(vocabulary, draw.randint(1, 12))) for _ in range(400)]


def make_near_duplicates_and_outliers(spark):
    """A made-up text, 300 near copies of it, and 20 copies that were edited beyond any link."""
    draw = random.Random(3)
    original = prose(draw, 200)
    copies = [apply_random_edits(draw, original, 1) for _ in range(300)]
    strays = [original.split() for _ in range(20)]
    for number, words in enumerate(strays):
        words[10 + number : 190 : 30] = [f"stray{number}"] * 6
    return make_documents_df(
        spark, enumerate([original, *copies, *map(" ".join, strays)])
    )


def run_with_subsets_for_every_prefix(operator, docs):
    """The operator's result, and the most lists that any set was entered in."""
    entries, counts = near_duplicates._entries, []

    def counted(*arguments, **options):
        made = entries(*arguments, **options)
        counts.extend(row["count"] for row in made.groupBy("id").count().collect())
        return made

    with patch.multiple(
        near_duplicates, _entries=counted, choose_boundary=lambda *_: 64
    ):
        return operator(docs), max(counts)


def test_chains_of_edits_near_the_threshold(spark):
    draw = random.Random(7)
    texts = [prose(draw, words) for words in (3, 6, 9, 14, 30, 60, 60, 150, 400)]
    for _ in range(300):
        parent = draw.choice(texts)
        texts.append(
            apply_random_edits(draw, parent, draw.randint(1, 1 + len(parent) // 220))
        )
    texts += [texts[5].upper().replace(" ", "\n "), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    docs = [
        *zip(draw.sample(range(-500, 500), len(texts)), texts, strict=True),
        (None, texts[7]),
    ]
    assert 30 < assert_groups_match_brute_force(spark, docs) < 250


@pytest.fixture(scope="module")
def joined(at_once):
    def compute(spark, case):
        return jaccard_join(
            make_documents_df(spark, enumerate(make_overlapping_small_sets(case[0]))),
            1,
            *case,
        )

    return at_once(compute, BOUNDARIES)


@pytest.mark.parametrize(("percent", "boundary"), BOUNDARIES)
def test_any_boundary_finds_every_link_among_crowded_small_sets(
    joined, percent, boundary
):
    texts = make_overlapping_small_sets(percent)
    links, membership = joined[percent, boundary].result()
    sets = [frozenset(text.split()) for text in texts]
    assert collect_sorted_rows(membership) == list(enumerate(map(sets.index, sets)))
    expected = [
        (sets.index(ours), sets.index(theirs), len(ours & theirs) / len(ours | theirs))
        for ours, theirs in combinations(dict.fromkeys(sets), 2)
        if 100 * len(ours & theirs) >= percent * len(ours | theirs)
    ]
    assert len(expected) > 20 and collect_sorted_rows(links) == expected


@pytest.mark.parametrize("percent", [80, 50])
def test_components_of_crowded_small_sets(spark, percent):
    docs = list(enumerate(make_overlapping_small_sets(percent)))
    assert (
        100 < assert_groups_match_brute_force(spark, docs, 1, percent, boundary=3) < 380
    )


def test_a_large_group_of_near_copies_costs_about_one_comparison_each(
    spark, large_cluster
):
    draw = random.Random(1)
    original = prose(draw, 200)
    docs = make_documents_df(
        spark,
        enumerate(
            [original, *(apply_random_edits(draw, original, 2) for _ in range(900))]
        ),
    )
    with patch.object(
        near_duplicates, "_verified", wraps=near_duplicates._verified
    ) as verified:
        found = near_duplicate_components(docs)
    assert set(collect_sorted_rows(found, "component_id", "component_size")) == {
        (0, 901)
    }
    assert (
        sum(call.args[0].distinct().count() for call in verified.call_args_list)
        < 4 * 900
    )


def test_connected_near_copies_enumerate_no_subsets(spark):
    docs = make_near_duplicates_and_outliers(spark)
    found, most_lists = run_with_subsets_for_every_prefix(
        near_duplicate_components, docs
    )
    expected = [(number, 0 if number <= 300 else number) for number in range(321)]
    assert collect_sorted_rows(found, "doc_id", "component_id") == expected
    assert most_lists <= PREFIX_OF_200_WORDS


def test_crowded_lists_meet_their_leaders_and_lose_no_link(spark):
    with patch.object(near_duplicates, "_FEW_COMPONENTS", 1):
        assert_groups_match_brute_force(
            spark, list(enumerate(make_overlapping_small_sets(50))), 1, 50, 64
        )


def test_subsets_are_chosen_as_far_as_they_are_cheaper_than_the_lists(spark):
    def boundary(shared):
        rows = [(number, len(own), own) for number, own in enumerate(shared)]
        sets = literal_rows(spark, "id bigint, size bigint, shared array<bigint>", rows)
        return choose_boundary(sets, 80)

    unrelated_in_long_lists = [[*range(49), -number] for number in range(1, 100)]
    pairs_in_short_lists = [
        list(range(n // 2 * 50, n // 2 * 50 + 50)) for n in range(100)
    ]
    assert (boundary(unrelated_in_long_lists), boundary(pairs_in_short_lists)) == (
        12,
        0,
    )


def test_one_row_of_each_component_stays(spark):
    draw = random.Random(2)
    first, second = prose(draw, 200), prose(draw, 200)
    staying = [(1, first), (4, second), (6, None), (7, None)]
    going = [
        (None, first),
        (2, first),
        (3, apply_random_edits(draw, first, 1)),
        (4, second),
        (7, None),
    ]
    assert (
        collect_sorted_rows(
            drop_near_duplicates(make_documents_df(spark, going + staying))
        )
        == staying
    )


def test_the_query_equals_brute_force(spark, medium_dir):
    expected = brute_force.jaccard_components(
        read_input_columns(medium_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(
        jaccard_components(spark, medium_dir), *RESULT_COLUMNS
    ) == sorted(expected)
