"""Test budgets against hand-computed and iterative results, and sampling against an epoch scan."""

import random

import pytest
from pyspark.sql import functions as F

from pagetide.llm.corpus import DOMAIN_WEIGHTS
from pagetide.llm.mixing import MixtureLevel, Recipe, mix, plan_budgets
from pagetide.llm.queries import source_mixture
from pagetide.sources.inputs import literal_rows
from tests.compare import get_physical_plan, collect_sorted_rows

TOKEN_COUNT_COLUMN = "n"


def make_corpus_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return literal_rows(
        spark, "doc_id bigint, lang string, source string, n bigint", rows_with_ids
    )


def collect_budgets(docs, recipe):
    return {
        tuple(row.path): row.budget
        for row in plan_budgets(docs, recipe, TOKEN_COUNT_COLUMN).collect()
    }


@pytest.mark.parametrize(
    ("supply", "expected"), [(1000, (10, 190, 100, 100)), (50, (10, 50, 170, 170))]
)
def test_shortfall_is_redistributed_to_siblings_before_parent_level(
    spark, supply, expected
):
    leaves = [
        ("de", "a", 10),
        ("de", "b", supply),
        ("en", "a", 1000),
        ("en", None, 1000),
    ]
    budgets = collect_budgets(
        make_corpus_df(spark, leaves),
        Recipe([MixtureLevel("lang"), MixtureLevel("source")], tokens=400),
    )
    assert tuple(budgets[leaf[:2]] for leaf in leaves) == expected


def test_handles_path_weights_zero_weights_and_budget_exceeding_supply(spark):
    docs = make_corpus_df(
        spark, [(lang, source, 100) for lang in ("de", "en", "xx") for source in "ab"]
    )
    levels = [
        MixtureLevel("lang", {"en": 3, "de": 1}, 0),
        MixtureLevel("source", {"a": 2, ("en", "a"): 0}),
    ]
    small_budgets, capped_budgets = (
        collect_budgets(docs, Recipe(levels, total, max_epochs=2))
        for total in (120, 9999)
    )
    leaves = [(lang, source) for lang in ("de", "en", "xx") for source in "ab"]
    assert [small_budgets[leaf] for leaf in leaves] == [20, 10, 0, 90, 0, 0]
    assert [capped_budgets[leaf] for leaf in leaves] == [200, 200, 0, 200, 0, 0]


def test_budgets_match_iterative_redistribution_and_sum_to_total(spark):
    rng = random.Random(10)
    supply = {f"s{n}": int(rng.paretovariate(0.8) * 30) for n in range(40)}
    weights = {source: rng.uniform(0.1, 3) for source in supply}
    docs = make_corpus_df(spark, [("en", *leaf) for leaf in supply.items()])
    budgets = collect_budgets(
        docs, Recipe([MixtureLevel("source", weights)], share=0.5)
    )

    remaining, expected = sum(supply.values()) // 2, {}
    assert sum(budgets[source,] for source in supply) == budgets[()] == remaining
    while weights:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: supply[source]
            for source in shares
            if supply[source] <= shares[source]
        }
        expected |= capped or shares
        remaining -= sum(capped.values())
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in expected
        }
    assert {source: budgets[source,] for source in supply} == pytest.approx(
        expected, abs=1
    )


def test_each_leaf_samples_a_prefix_of_its_seeded_epoch_order(spark, large_cluster):
    rng = random.Random(11)
    sources = rng.choices(["hot", "warm", "rare", None], (30, 8, 3, 1), k=3000)
    docs = make_corpus_df(
        spark,
        [("en", source, rng.choice([None, -5, 0, 1, 9, 80])) for source in sources],
    )
    recipe = Recipe(
        [MixtureLevel("lang"), MixtureLevel("source")], share=0.9, max_epochs=4, seed=5
    )
    ranks = (
        F.xxhash64(F.lit(5), F.lit(epoch).cast("bigint"), "doc_id")
        for epoch in range(4)
    )
    ranked_df = docs.select("*", F.posexplode(F.array(*ranks)).alias("epoch", "rank"))

    remaining = collect_budgets(docs, recipe)
    expected = []
    for row in ranked_df.orderBy("epoch", "rank").collect():
        # An exhausted leaf contributes full epochs, including trailing documents with no tokens.
        if remaining["en", row.source] > 0 or row.source is None:
            remaining["en", row.source] -= max(row.n or 0, 0)
            expected.append((row.doc_id, row.epoch))
    mixed_df = mix(docs, recipe, TOKEN_COUNT_COLUMN)
    assert remaining["en", None] == 0
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == sorted(expected)
    assert "Python" not in get_physical_plan(mixed_df)


def test_query_token_shares_match_domain_weights(spark, large_dir):
    token_counts = dict(
        source_mixture(spark, large_dir).groupBy("domain").sum("n_tokens").collect()
    )
    shares = {
        domain: tokens / sum(token_counts.values())
        for domain, tokens in token_counts.items()
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.01)
