"""Corpus table reader and production settings for mixing and sharding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.mixing import MixtureLevel, Recipe
from pagetide.sources.inputs import table_path

SHARD_BYTES = 16 * 1024 * 1024

# Curated sources by domain. Unlisted sources default to the web domain.
CURATED_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "books": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "reference": 0.25, "books": 0.15, "news": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the full ``documents``, ``benchmark``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    cases = (
        F.when(F.col("source").isin(*sources), name)
        for name, sources in CURATED_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def production_recipe() -> Recipe:
    """Return the production mixing recipe.

    It targets 80% of the corpus token count, uses each document at most twice, and weights the
    sources within a domain equally.
    """
    levels = (
        MixtureLevel(domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    )
    return Recipe(levels, share=0.8, max_epochs=2)
