"""Builders for input table rows with simple defaults. All names and titles are synthetic."""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.schemas import INPUT_TABLES
from pagetide.sources.day_table import DayTable

# Start of the report window that is due at CLOCK. The window spans midnight.
START = datetime(2025, 3, 28, 20)
CLOCK = datetime(2025, 3, 29, 3, 10)

ABSENT = object()


def after(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return ``START`` plus the given offset."""
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def write(
    write_id: int, page_id: int | None = None, created_at: datetime = START, **values
) -> dict:
    """Build a store write row, by default for a distinct page written at its creation time."""
    return {
        "write_id": write_id,
        "batch_id": write_id,
        "written_at": created_at,
        "page_id": write_id if page_id is None else page_id,
        "event_id": f"event-{write_id}",
        "user_id": 7,
        "domain": "a.example",
        "title": f"Title {write_id}",
        "user_name": "Ada",
        "is_bot": False,
        "created_at": created_at,
        "event_hour": created_at.replace(minute=0, second=0, microsecond=0),
    } | values


def make_event(page_id=1, time: datetime | str | None = START, **values) -> str:
    """Build a JSON event. ``meta__id=...`` sets ``meta.id``, and ``ABSENT`` omits a field."""
    fields = {
        "meta__id": f"event-{page_id}",
        "meta__domain": "a.example",
        "page_id": page_id,
        "page_title": f"Title {page_id}",
        "rev_timestamp": f"{time.isoformat()}Z" if isinstance(time, datetime) else time,
        "performer__user_id": 7,
        "performer__user_text": "Ada",
        "performer__user_is_bot": False,
    } | values
    document: dict = {}
    for path, value in fields.items():
        *parents, name = path.split("__")
        node = document
        for parent in parents:
            node = node.setdefault(parent, {})
        if value is not ABSENT:
            node[name] = value
    return json.dumps(document)


def record(offset: int, payload: str | bytes | None, **values) -> dict:
    """Build a log record, by default logged ``offset`` seconds after ``START``."""
    return {
        "log_partition": 0,
        "log_offset": offset,
        "logged_at": after(seconds=offset),
        "payload": payload.encode() if isinstance(payload, str) else payload,
        "topic": "page-events",
    } | values


def make_feed_line(line_id: int, text: str, **values) -> dict:
    """Build a feed line, by default received ``line_id`` seconds after ``START``."""
    return {
        "line_id": line_id,
        "connection_id": 1,
        "received_at": after(seconds=line_id),
        "line_text": text,
    } | values


def make_request(endpoint: str | None, request_id: int, **params) -> dict:
    """Build a read request, by default made at ``CLOCK``."""
    return {
        "request_id": request_id,
        "requested_at": CLOCK,
        "endpoint": endpoint,
    } | params


def make_dataframe(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the input table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table, rows), StructType.fromDDL(INPUT_TABLES[table])
    )


def add_file(table_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Atomically write input table rows to a new Parquet file in ``table_dir``."""
    table_dir.mkdir(parents=True, exist_ok=True)
    name = uuid.uuid4().hex
    pq.write_table(_to_arrow_table(table, rows), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / f"{name}.parquet")


def split_rows(rows: Sequence[dict], num_chunks: int = 3) -> list[Sequence[dict]]:
    """Split rows into ``num_chunks`` chunks, preserving order."""
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def save_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class Crash(RuntimeError):
    """A failure injected by a test."""


@contextmanager
def crashing(
    table: str = "", after_commit: bool = False, spare: int = 0
) -> Iterator[None]:
    """Fail writes to tables whose path ends in ``table``, letting the first ``spare`` succeed.

    Data files are fully written. The failure is injected just before the commit, or just after
    it if ``after_commit`` is set.
    """
    original_commit = DayTable._commit
    allowed_commits = iter(range(spare))

    def failing_commit(self: DayTable, *args, **kwargs) -> None:
        should_fail = self.path.endswith(table) and next(allowed_commits, None) is None
        if after_commit or not should_fail:
            original_commit(self, *args, **kwargs)
        if should_fail:
            raise Crash(self.path)

    with patch.object(DayTable, "_commit", failing_commit):
        yield


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table]))
    return pa.Table.from_pylist(list(rows), schema)
