"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    python corpus_pipeline.py TABLES SHARDS [--progress FOLDER]

``TABLES`` contains ``documents``, ``labels`` and ``benchmark``. Each stage's output is checkpointed
under ``spark.checkpoint.dir`` and read back by the next stage, so losing an executor only requires
recomputing part of one stage. With ``--progress``, checkpoints are written to that directory
instead, so an interrupted run can be resumed.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from pagetide.llm.corpus import SHARD_BYTES, production_recipe, read_corpus_table
from pagetide.llm.decontamination import drop_contaminated
from pagetide.llm.mixing import mix, word_count
from pagetide.llm.near_duplicates import drop_near_duplicates
from pagetide.llm.quality_rules import drop_low_quality
from pagetide.llm.sharding import assign_shards, sort_by_shard, write_shards
from pagetide.plans.lineage import stage
from pagetide.plans.names import unique_column_name
from pagetide.session import build_session, new_work_folder
from pagetide.sources.files import Folder

logger = logging.getLogger(__name__)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts.

    Duplicate rows are kept or dropped together, and null ids get no special treatment.
    """
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each group.

    Null ids sort last. Null and empty texts are never treated as near duplicates, so they are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows to match the target domain, language and source weights.

    A null source is treated as a separate web source, and a null language as a separate minor
    language. Null and empty texts count as zero tokens. Duplicate rows are sampled together.
    """
    epoch_column = unique_column_name("epoch", docs)
    return mix(docs, production_recipe(), word_count(), epoch_column=epoch_column).drop(
        epoch_column
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard and sort by shard, in pseudorandom order within each shard.

    No rows are dropped. A null text counts as zero bytes, and a text that exceeds the shard size
    limit gets its own shard.
    """
    return sort_by_shard(assign_shards(docs, SHARD_BYTES))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, progress: str | None = None) -> DataFrame:
    """Run the pipeline and return the sharded corpus.

    Extra columns pass through, and an empty input table produces an empty result.

    Each completed stage writes its output and a JSON manifest to the shared directory ``progress``
    (a new directory by default). Stages that already have a manifest are skipped, so use a new
    directory if the input tables change.
    """
    progress = progress or new_work_folder(spark, "corpus")
    checkpoint_folder = Folder(spark, progress)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        if not checkpoint_folder.has(f"{name}.json"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            row_count = stage(
                stage_fn(spark, docs, sf_dir), f"{progress}/{attempt_dir}"
            ).count()
            checkpoint_folder.create_json(
                f"{name}.json", {"from": sf_dir, "to": attempt_dir, "rows": row_count}
            )
        manifest = checkpoint_folder.read_json(f"{name}.json")
        if manifest["from"] != sf_dir:
            raise ValueError(
                f"{progress} holds the progress of a run over {manifest['from']}"
            )
        logger.info("%s: %d rows", name, manifest["rows"])
        docs = spark.read.parquet(f"{progress}/{manifest['to']}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn documents into training shards.")
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("shards", help="new folder for one Parquet file per shard")
    parser.add_argument(
        "--progress", help="shared folder from which a stopped run goes on"
    )
    arguments = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    write_shards(
        run(build_session(), arguments.tables, arguments.progress), arguments.shards
    )
