"""Tests that each corpus pipeline stage operates on the output of the previous stage."""

import random
from collections import Counter
from unittest.mock import Mock, patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pagetide.llm.corpus import read_corpus_table
from pagetide.plans.lineage import stage
from tests.builders import Crash
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, junk, prose
from tests.llm.test_near_duplicates import (
    PREFIX_OF_200_WORDS,
    make_near_duplicates_and_outliers,
    run_with_subsets_for_every_prefix,
)

SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(("text", "lang", "source", "epoch", "kept"), pa.string())
)
CLEAN = range(300)
JUNK = range(300, 330)
COPIES = range(330, 340)
LEAKS = range(340, 345)


@pytest.fixture
def tables(tmp_path):
    rng = random.Random(12)
    benchmark_text = prose(rng, 40)
    texts = [prose(rng, 300) for _ in CLEAN] + [junk(rng, 300) for _ in JUNK]
    texts += [
        apply_random_edits(rng, texts[doc_id % 3], doc_id % 4) for doc_id in COPIES
    ]
    texts += [f"{prose(rng, 260)} {benchmark_text}" for _ in LEAKS]
    languages = ["en", "de", None]
    sources = ["src1", "web", None]
    rows = [
        (doc_id, text, rng.choice(languages), rng.choice(sources), "e", "k")
        for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    input_tables = {
        "documents": pa.table(list(zip(*rows, rows[5], strict=True)), schema=SCHEMA),
        "labels": pa.table(
            {"doc_id": [*CLEAN, *JUNK], "quality": [1] * 300 + [0] * 30}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [benchmark_text]}),
    }
    for name, table in input_tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, tables):
    docs, ids_by_stage = read_corpus_table(spark, tables, "documents"), {}
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == SCHEMA.names
        docs = stage(stage_fn(spark, docs, tables))
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())

    # The forest classifier may misclassify up to 1% of clean documents as junk.
    clean_ids = sorted(set(CLEAN) & set(ids_by_stage["quality_rules"]))
    assert len(clean_ids) >= 0.99 * len(CLEAN)
    assert ids_by_stage["quality_rules"] == sorted([*clean_ids, 5, *COPIES, *LEAKS])
    assert ids_by_stage["near_duplicates"] == [*clean_ids, *LEAKS]
    assert ids_by_stage["decontamination"] == clean_ids
    # Mixing keeps 80% of the tokens; each of the nine leaf strata overshoots by under one document.
    assert (
        set(ids_by_stage["mixing"]) < set(clean_ids)
        and 0 <= len(ids_by_stage["mixing"]) - 0.8 * len(clean_ids) < 9
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert docs.where("shard_id IS NULL OR epoch != 'e' OR kept != 'k'").isEmpty()


def test_each_stage_handles_edge_case_rows_in_isolation(at_once, tables):
    rng = random.Random(13)
    short_rows = [
        (n, text, None, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (400, prose(rng, 80), "en", "src1", "e", "k")
    other_rows = [
        (None, prose(rng, 80), "en", None, "e", "k"),
        (401, prose(rng, 50_000), None, "web", "e", "k"),
    ]
    rows = [*short_rows, *other_rows, *[duplicate_row] * 3]
    pq.write_table(
        pa.table(list(zip(*rows, strict=True)), schema=SCHEMA), f"{tables}/own.parquet"
    )

    def run_stage(spark, name):
        docs = spark.read.parquet(f"{tables}/own.parquet")
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
        return Counter(collect_sorted_rows(result_df, *SCHEMA.names))

    futures = at_once(run_stage, dict(corpus_pipeline.STAGES))
    assert futures["quality_rules"].result() == Counter(rows) - Counter(short_rows)
    assert futures["near_duplicates"].result() == Counter(set(rows))
    assert (
        futures["decontamination"].result()
        == futures["sharding"].result()
        == Counter(rows)
    )
    assert (
        Counter([duplicate_row] * 3) <= futures["mixing"].result() <= Counter(rows * 2)
    )


def test_interrupted_run_resumes_after_last_completed_stage(spark, tables, small_dir):
    checkpoint_dir = f"{tables}/progress"
    first_stage = Mock(side_effect=lambda _, docs, __: docs.where("doc_id < 3"))
    with patch.object(
        corpus_pipeline, "STAGES", [("a", first_stage), ("b", Mock(side_effect=Crash))]
    ):
        with pytest.raises(Crash):
            corpus_pipeline.run(spark, tables, checkpoint_dir)
    with patch.object(
        corpus_pipeline, "STAGES", [("a", first_stage), ("b", corpus_pipeline.shard)]
    ):
        sharded_df = corpus_pipeline.run(spark, tables, checkpoint_dir)
        with pytest.raises(ValueError, match="holds the progress of a run over"):
            corpus_pipeline.run(spark, small_dir, checkpoint_dir)
    assert first_stage.call_count == 1
    assert collect_sorted_rows(sharded_df, "doc_id", "shard_id") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


def test_empty_corpus_produces_no_shards(spark, tables):
    pq.write_table(SCHEMA.empty_table(), f"{tables}/documents.parquet")
    result_df = corpus_pipeline.run(spark, tables)
    assert "shard_id" in result_df.columns and result_df.isEmpty()


def test_removes_near_duplicate_cluster_without_enumerating_subsets(spark, tmp_path):
    deduplicated_df, max_lists = run_with_subsets_for_every_prefix(
        lambda docs: corpus_pipeline.deduplicate(spark, docs, str(tmp_path)),
        make_near_duplicates_and_outliers(spark),
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (0, *range(301, 321))
    ]
    assert max_lists <= PREFIX_OF_200_WORDS
