"""Queries that run each operator with production parameters on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.chat import ChatEncoder, audit_conversations, format_conversations
from pagetide.llm.corpus import (
    SHARD_BYTES,
    domain,
    production_recipe,
    read_corpus_table,
)
from pagetide.llm.credentials import DETECTORS, find_secrets
from pagetide.llm.decontamination import find_contamination
from pagetide.llm.frames import total_length
from pagetide.llm.likelihood import score_documents, train_masked_model
from pagetide.llm.mixing import mix, word_count
from pagetide.llm.near_duplicates import near_duplicate_components
from pagetide.llm.quality_classifier import fit_neighbours, score_quality
from pagetide.llm.quality_rules import evaluate_quality
from pagetide.llm.repeats import remove_repeats
from pagetide.llm.sharding import assign_shards
from pagetide.plans.lineage import stage

CHAT_TOKENIZER = "byte_bpe_50k.json"
GOOD_FROM_SCORE = 0.3


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 13-gram overlap."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(item_ids).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = _read_texts(spark, data_dir)
    return score_documents(docs, train_masked_model(docs)).drop("text")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and list all findings as ``kind:start:end``.

    The per-kind counts and the digest cover only high-confidence findings.
    """
    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if not detector.weak
    ]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            _array_size(filter_findings(kind)).alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_findings(filter_findings(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
        _array_size(F.filter("findings", lambda finding: finding["linked"])).alias(
            "n_linked"
        ),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the forest."""
    labels = read_corpus_table(spark, data_dir, "labels")
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(_read_texts(spark, data_dir), labels)
    return results.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format and audit conversations. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoder = ChatEncoder(os.path.join(resolved_dir, CHAT_TOKENIZER))
    return audit_conversations(format_conversations(turns, encoder), encoder.template)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a cleaned-text digest."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        (F.length("kept") + total_length("removed_spans")).alias("n_bytes"),
        total_length("removed_spans").alias("n_removed"),
        _array_size(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return near_duplicate_components(_read_texts(spark, data_dir)).drop("text")


def neighbour_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 20% ``held_out`` labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_neighbours(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= GOOD_FROM_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and its assigned shard."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    docs = _read_texts(spark, data_dir).withColumn("n_bytes", n_bytes)
    return assign_shards(docs, SHARD_BYTES).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample with the production recipe, returning one row per sampled document and epoch."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "domain", domain()
    )
    doc_sizes = stage(
        docs.select(
            "doc_id", "domain", "lang", "source", word_count().alias("n_tokens")
        )
    )
    return mix(doc_sizes, production_recipe(), "n_tokens")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(array: Column) -> Column:
    return F.size(array).cast("bigint")
