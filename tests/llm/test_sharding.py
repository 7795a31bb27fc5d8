"""Tests for sharding by extendible hashing against a recursive bucket-splitting reference."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagetide.llm.queries import shard_assignment
from pagetide.llm.sharding import assign_shards, sort_by_shard, write_shards
from tests.compare import max_partition_fraction, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import make_documents_df, read_input_columns

RNG = random.Random(9)
DOCS = [(doc_id, "é" * int(RNG.paretovariate(1.2) * 20)) for doc_id in range(500)]


def split(rows, limit, prefix=""):
    """Recursively shard ``(hash_bits, doc_id, size)`` rows into ``(doc_id, shard_id, shard_bytes, oversized)``."""
    shard_bytes = sum(size for *_, size in rows)
    if shard_bytes <= limit or len(rows) == 1:
        return [
            (doc_id, int(f"1{prefix}", 2), shard_bytes, shard_bytes > limit)
            for _, doc_id, _ in rows
        ]
    child_buckets = {
        prefix + bit: [row for row in rows if row[0][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        row
        for child_prefix, bucket in child_buckets.items()
        for row in split(bucket, limit, child_prefix)
    ]


@pytest.mark.parametrize("limit", [1, 3000, 10**9])
def test_only_oversized_buckets_split(spark, limit):
    docs = make_documents_df(
        spark, [*DOCS, *[(900, "same" * 100)] * 20, (901, None), (902, "")]
    )
    numbered_df = (
        docs.groupBy("doc_id", "text")
        .count()
        .selectExpr("*", "explode(sequence(1, count))")
    )
    row_hash = F.xxhash64(F.lit(0), "doc_id", "text")
    is_hot_key = F.expr(f"count > 1 AND count * octet_length(text) > {limit}")
    shard_hash = F.when(
        is_hot_key, F.xxhash64(F.shiftrightunsigned(row_hash, 2), "col")
    ).otherwise(row_hash)
    hashed_rows = numbered_df.select(shard_hash, "doc_id", "text").collect()
    rows = [
        (f"{hash_value % 2**64:064b}", doc_id, len((text or "").encode()))
        for hash_value, doc_id, text in hashed_rows
    ]
    sharded_df = assign_shards(docs, limit)
    actual = collect_sorted_rows(
        sharded_df, "doc_id", "shard_id", "shard_bytes", "oversized"
    )
    assert actual == sorted(split(rows, limit))
    assert "Python" not in get_physical_plan(sharded_df)


def test_heavily_duplicated_row_is_spread_across_shards_within_size_limit(
    spark, large_cluster
):
    extra_columns = ("_hash", "_task", "_before", "count", "bytes", "a.b")
    docs = make_documents_df(
        spark, [*((n, "own") for n in range(600)), *[(None, "same")] * 1200]
    )
    docs = docs.select("*", *(F.lit(name).alias(name) for name in extra_columns))
    single_partition_df, multi_partition_df = (
        assign_shards(docs.repartition(num_partitions), 100)
        for num_partitions in (1, 7)
    )
    rows = collect_sorted_rows(multi_partition_df)
    assert rows == collect_sorted_rows(single_partition_df) and [
        row[:-4] for row in rows
    ] == collect_sorted_rows(docs)

    shard_sizes = Counter()
    for _, text, *_, shard_id, _, shard_bytes, oversized in rows:
        shard_sizes[shard_id, shard_bytes, oversized] += len(text)
    assert all(
        reported == actual <= 100 and not is_oversized
        for (_, reported, is_oversized), actual in shard_sizes.items()
    )
    assert max_partition_fraction(sort_by_shard(multi_partition_df)) < 0.35


def test_duplicate_rows_are_rarely_adjacent(spark, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, DOCS * 2), 10**9)
    write_shards(sharded_df, str(tmp_path / "shards"))
    ids = pq.read_table(tmp_path / "shards")["doc_id"].to_pylist()
    assert sorted(ids) == sorted(doc_id for doc_id, _ in DOCS * 2)
    assert sum(current_id == next_id for current_id, next_id in pairwise(ids)) < 10
    assert get_physical_plan(sort_by_shard(sharded_df)).count("hashpartitioning") == 1


def test_corpus_growth_only_moves_documents_to_descendant_shards(spark):
    before, after = (
        collect_sorted_rows(
            assign_shards(make_documents_df(spark, docs), 5000), "doc_id", "shard_id"
        )
        for docs in (DOCS[:200], DOCS)
    )
    prefix_pairs = [
        (f"{old:b}", f"{new:b}")
        for (_, old), (_, new) in zip(before, after, strict=False)
    ]
    assert all(new.startswith(old) for old, new in prefix_pairs)
    assert any(new != old for old, new in prefix_pairs)


def test_writes_one_file_per_shard(spark, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, DOCS), 20_000)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_id, size in set(
        collect_sorted_rows(sharded_df, "shard_id", "shard_bytes")
    ):
        (file,) = (tmp_path / "shards" / f"shard_id={shard_id}").glob("*.parquet")
        assert (
            sum(len(text.encode()) for text in pq.read_table(file)["text"].to_pylist())
            == size
        )


def test_query_assigns_every_document_to_a_shard(spark, large_dir):
    sharded_df = shard_assignment(spark, large_dir)
    assert collect_sorted_rows(sharded_df, "doc_id") == sorted(
        read_input_columns(large_dir, "documents", "doc_id")
    )
    totals = collect_sorted_rows(
        sharded_df.groupBy("shard_id", "shard_bytes").sum("n_bytes")
    )
    assert len(totals) > 1 and all(
        reported == actual <= 16 << 20 for _, reported, actual in totals
    )
