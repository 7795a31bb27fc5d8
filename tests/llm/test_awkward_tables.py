"""Test every document operator on nulls, duplicates, column name collisions and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

from pagetide.llm.credentials import find_secrets, redact
from pagetide.llm.decontamination import find_contamination
from pagetide.llm.likelihood import score_documents, train_masked_model
from pagetide.llm.mixing import MixtureLevel, Recipe, mix, word_count
from pagetide.llm.near_duplicates import near_duplicate_components
from pagetide.llm.quality_classifier import fit_neighbours, score_quality
from pagetide.llm.quality_rules import fit_rules, apply_rules, with_quality_stats
from pagetide.llm.repeats import remove_repeats
from pagetide.llm.sharding import assign_shards
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose

RNG = random.Random(1)
ORDINARY_TEXT = prose(RNG, 120)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, prose(RNG, 200_000)),
    *[(21, ORDINARY_TEXT)] * 3,
    (21, prose(RNG, 90)),
    (None, prose(RNG, 70)),
    (None, None),
]


def as_labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))


def as_benchmark(docs):
    return docs.where("doc_id IS DISTINCT FROM 20").select(
        F.col("doc_id").alias("item_id"), "text"
    )


# Operators, each keyed by one of its output columns.
OPERATORS = {
    "n_hit": lambda docs: find_contamination(docs, as_benchmark(docs)),
    "n_tokens": lambda docs: score_documents(docs, train_masked_model(docs, merges=1)),
    "findings": lambda docs: redact(find_secrets(docs)),
    "anomaly_score": lambda docs: apply_rules(
        with_quality_stats(docs), fit_rules(with_quality_stats(docs), as_labels(docs))
    ),
    "removed_spans": remove_repeats,
    "component_size": near_duplicate_components,
    "score": lambda docs: score_quality(docs, fit_neighbours(docs, as_labels(docs))),
    "shard_id": lambda docs: assign_shards(docs, 4000),
    "epoch": lambda docs: mix(docs, Recipe([MixtureLevel("path")]), word_count()),
}
# Column names that the operators use internally or that need quoting.
PASSTHROUGH_COLUMNS = (
    *(
        "row",
        "_row",
        "_ROW_",
        "_salt",
        "_slot",
        "_shard",
        "_path",
        "_plan",
        "_spans",
        "path",
    ),
    *(
        "id",
        "size",
        "start",
        "hash",
        "bytes",
        "tokens",
        "count",
        "quality",
        "a.b",
        "c`d e",
    ),
)


@pytest.fixture(scope="module")
def on_awkward_rows(at_once):
    def run_operator(spark, output_column):
        extra_columns = (
            F.lit("own").alias(name)
            for name in (*PASSTHROUGH_COLUMNS, output_column.upper())
        )
        return OPERATORS[output_column](
            make_documents_df(spark, ROWS).select("*", *extra_columns)
        ).toArrow()

    return at_once(run_operator, OPERATORS, like_a_cluster=True)


@pytest.fixture(scope="module")
def on_no_rows(at_once):
    def run_operator(spark, output_column):
        return OPERATORS[output_column](
            make_documents_df(spark, []).withColumn("path", F.lit("own"))
        ).toArrow()

    return at_once(run_operator, OPERATORS)


@pytest.mark.parametrize("result", OPERATORS)
def test_adds_output_and_preserves_rows_and_passthrough_columns(
    on_awkward_rows, result
):
    table = on_awkward_rows[result].result()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    assert_same_rows(table.select(["doc_id", "text"]).to_pylist(), ROWS)
    assert all(set(table[name].to_pylist()) == {"own"} for name in PASSTHROUGH_COLUMNS)
    assert not [value for value in table[result].to_pylist() if value in (None, "own")]
    first, *others = (
        row[result] for row in table.to_pylist() if row["text"] == ORDINARY_TEXT
    )
    assert others == [pytest.approx(first) if isinstance(first, float) else first] * 2


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(on_no_rows, result):
    assert on_no_rows[result].result()[result].to_pylist() == []
