"""Command-line interface with one subcommand per job. Paths are passed as options.

Results are printed as JSON Lines, or written as Parquet with --output. Timestamps are
ISO-8601 and default to UTC when no time zone is given.
"""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.cli.commands import COMMANDS
from pagetide.session import build_session

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pagetide").setLevel(logging.INFO)
    result_df = args.job(SparkSession.getActiveSession() or build_session(), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        for (line,) in result_df.select(
            F.to_json(F.struct("*"), _JSON_OPTIONS)
        ).toLocalIterator():
            print(line)
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand takes its name and help from its function."""
    parser = ArgumentParser(prog="pagetide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, option_groups in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, output=None)
        for add_options in option_groups:
            add_options(subparser)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write the rows to this new folder as Parquet"
            )
    return parser
