"""Run one operator over Parquet tables and write its result to a new directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagetide.llm.chat import ChatEncoder, format_conversations
from pagetide.llm.corpus import SHARD_BYTES, production_recipe
from pagetide.llm.credentials import find_secrets, list_credentials, redact
from pagetide.llm.decontamination import drop_contaminated
from pagetide.llm.likelihood import score_documents, train_masked_model
from pagetide.llm.mixing import mix, word_count
from pagetide.llm.near_duplicates import drop_near_duplicates
from pagetide.llm.quality_classifier import fit_neighbours, score_quality
from pagetide.llm.quality_rules import drop_low_quality
from pagetide.llm.repeats import remove_repeats
from pagetide.llm.sharding import assign_shards, write_shards
from pagetide.session import build_session


def filter_junk(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep documents that pass the rule-based and isolation forest quality filters."""
    return drop_low_quality(documents, labels)


def deduplicate(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(documents, percent=percent)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, percent: int = 5
) -> DataFrame:
    """Drop documents whose overlap with the benchmark reaches the percentage threshold."""
    return drop_contaminated(documents, benchmark, percent=percent)


def cut_repeats(documents: DataFrame, window: int = 200) -> DataFrame:
    """Add a copy of each text with passages duplicated in the corpus removed."""
    return remove_repeats(documents, window)


def redact_secrets(documents: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """Replace credentials in each document with a placeholder."""
    return redact(find_secrets(documents), mark).drop("findings")


def locate_credentials(documents: DataFrame) -> DataFrame:
    """List the locations of secrets linked to an identifier or an endpoint."""
    return list_credentials(find_secrets(documents))


def score_likelihood(documents: DataFrame, epochs: int = 1) -> DataFrame:
    """Add pseudo-likelihood scores from a masked language model trained on the corpus."""
    return score_documents(documents, train_masked_model(documents, epochs=epochs))


def classify(documents: DataFrame, labels: DataFrame, neighbours: int = 9) -> DataFrame:
    """Add a quality score based on each document's k nearest labelled neighbours."""
    return score_quality(documents, fit_neighbours(documents, labels), neighbours)


def format_chats(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize conversations, with a loss mask over the replies and their end markers."""
    return format_conversations(
        conversations, ChatEncoder(tokenizer_file, learn_ends=True)
    )


def mix_sources(documents: DataFrame) -> DataFrame:
    """Downsample and upsample documents according to the production recipe."""
    return mix(documents, production_recipe(), word_count())


def shard(documents: DataFrame, limit_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the documents as size-limited shards, one file per shard."""
    return assign_shards(documents, limit_bytes)


COMMANDS = (
    filter_junk,
    deduplicate,
    decontaminate,
    cut_repeats,
    redact_secrets,
    locate_credentials,
    score_likelihood,
    classify,
    format_chats,
    mix_sources,
    shard,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    output_path = args.pop("output")
    spark = spark or build_session()
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.annotation is DataFrame:
            args[name] = spark.read.parquet(args[name])
    result_df = command(**args)
    if command is shard:
        write_shards(result_df, output_path)
    else:
        result_df.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser from the command signatures.

    DataFrame parameters are passed as paths, and parameters with defaults become options.
    """
    parser = argparse.ArgumentParser(prog="python -m pagetide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.default is parameter.empty:
                subparser.add_argument(name)
            else:
                option = f"--{_to_kebab_case(name)}"
                default = parameter.default
                subparser.add_argument(
                    option, type=type(default), default=default, help=f"{default=}"
                )
        subparser.add_argument("output", help="a new folder")
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
