"""Shared CLI option groups and factories for the objects they configure."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.clock import as_utc, utc_now
from pagetide.reports.runs import REPORTS
from pagetide.schemas import FEED_LINES, PAGE_KEY, SITE_PAGE_KEY
from pagetide.sources.event_log import (
    LIVE_BATCH_RECORDS,
    TOPIC,
    EventLog,
    FolderLog,
    KafkaLog,
    StartPosition,
)
from pagetide.sources.external import ExternalTable
from pagetide.sources.feed_files import stream_feed_files
from pagetide.sources.inputs import stream_files
from pagetide.store.page_store import PageStore
from pagetide.streaming.batches import AVAILABLE_NOW, LIVE

OptionGroup = Callable[[ArgumentParser], object]

_KEY_VALUE_SETTINGS = {"nargs": 2, "action": "append", "metavar": ("NAME", "VALUE")}


def single_option(name: str, **kwargs) -> OptionGroup:
    """Create a group with a single option, passing ``kwargs`` to ``add_argument``."""
    return lambda command: command.add_argument(name, **kwargs)


def folder(name: str, description: str) -> OptionGroup:
    """Create a required directory option."""
    return single_option(name, required=True, help=f"the folder of {description}")


def parse_time(text: str) -> datetime:
    """Parse an ISO-8601 timestamp into a naive UTC datetime."""
    return as_utc(datetime.fromisoformat(text))


def parse_start(text: str) -> StartPosition:
    """Parse a log start position: ``earliest``, ``latest`` or a timestamp."""
    return text if text in ("earliest", "latest") else parse_time(text)


def clock(command: ArgumentParser) -> None:
    """Add the option that sets the reference time of a job or request."""
    command.add_argument(
        "--clock", type=parse_time, default=utc_now(), help="default: now"
    )


def feed(command: ArgumentParser) -> None:
    """Add the feed source options."""
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed", help="a growing folder of feed lines as Parquet"
    )
    source_group.add_argument(
        "--feed-text", help="a growing folder of numbered text captures"
    )


def open_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return a streaming DataFrame of lines from the configured feed."""
    if args.feed_text:
        return stream_feed_files(spark, args.feed_text)
    return stream_files(spark, args.feed, FEED_LINES)


def log(command: ArgumentParser) -> None:
    """Add the options for a file-based or Kafka event log."""
    backend_group = command.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--log", help="the folder of the event log")
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers of the event log"
    )
    command.add_argument(
        "--topic", default=TOPIC, help="its Kafka topic; default: %(default)s"
    )
    command.add_argument(
        "--file-records",
        type=int,
        default=LIVE_BATCH_RECORDS,
        help="the most records in a file of a folder log; default: %(default)s",
    )


def open_log(args: Namespace) -> EventLog:
    """Open the configured event log."""
    if args.kafka:
        return KafkaLog(args.kafka, args.topic)
    return FolderLog(args.log, args.file_records)


def stream(command: ArgumentParser) -> None:
    """Add the checkpoint and trigger options for a streaming query."""
    command.add_argument(
        "--checkpoint", required=True, help="the folder of saved progress"
    )
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", dest="trigger", help=f"between batches; default: {LIVE}"
    )
    trigger_group.add_argument(
        "--drain",
        dest="trigger",
        action="store_const",
        const=AVAILABLE_NOW,
        help="work off what is there, then stop",
    )
    command.set_defaults(trigger=LIVE)


def log_stream(command: ArgumentParser) -> None:
    """Add all options needed to stream from the event log."""
    log(command)
    stream(command)
    command.add_argument(
        "--start",
        type=parse_start,
        default="earliest",
        help="where a first run begins: earliest (the default), latest or a time",
    )
    command.add_argument(
        "--batch-records",
        type=int,
        default=LIVE_BATCH_RECORDS,
        help="the most records in a batch; default: %(default)s",
    )


def open_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return a streaming DataFrame of records from the configured event log."""
    return open_log(args).stream(spark, args.checkpoint, args.start, args.batch_records)


def store(command: ArgumentParser) -> None:
    """Add the options for the page store's location and key."""
    command.add_argument("--store", required=True, help="the folder of the page store")
    command.add_argument(
        "--key-by-site",
        action="store_true",
        help="keep sites from overwriting each other's pages",
    )


def open_store(spark: SparkSession, args: Namespace) -> PageStore:
    """Open the configured page store."""
    return PageStore(spark, args.store, SITE_PAGE_KEY if args.key_by_site else PAGE_KEY)


def external(command: ArgumentParser) -> None:
    """Add the Spark data source options for an external table."""
    command.add_argument(
        "--format", required=True, help="the name of a Spark data source"
    )
    command.add_argument(
        "--option", default=[], **_KEY_VALUE_SETTINGS, help="an option of that source"
    )
    command.add_argument(
        "--time-column", default="created_at", help="its name for a page's time"
    )
    command.add_argument(
        "--overwrites",
        action="store_true",
        help="the system replaces rows by key, unlike files",
    )


def open_external(
    args: Namespace, overrides: Iterable[Sequence[str]] = ()
) -> ExternalTable:
    """Open the configured external table. ``overrides`` take precedence over ``--option``."""
    source_options = dict(args.option) | dict(overrides)
    column_mapping = {"created_at": args.time_column}
    return ExternalTable(args.format, source_options, column_mapping, args.overwrites)


def external_reports(command: ArgumentParser) -> None:
    """Add per-report overrides of the external page table's data source options."""
    for report in REPORTS:
        flag = f"--{report.replace('_', '-')}-option"
        command.add_argument(
            flag,
            dest=report,
            required=True,
            **_KEY_VALUE_SETTINGS,
            help="such as its path",
        )


def open_external_reports(args: Namespace) -> dict[str, ExternalTable]:
    """Open the configured external report tables, keyed by report name."""
    return {report: open_external(args, getattr(args, report)) for report in REPORTS}
