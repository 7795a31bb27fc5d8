"""End-to-end CLI tests, from captured feed lines to query results."""

import json
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagetide.cli import build_parser, main
from pagetide.streaming.batches import AVAILABLE_NOW
from tests.builders import CLOCK, START, add_file, after, make_event, record, write


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns the output rows."""

    def run_command(command):
        capsys.readouterr()
        assert main([arg.replace("@", f"{tmp_path}/") for arg in command.split()]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_ingest_defaults_to_1000_records_every_10_seconds():
    argv = ["ingest", "--log", "a", "--store", "b", "--checkpoint", "c"]
    args = build_parser().parse_args(argv)
    assert (args.batch_records, args.trigger) == (1000, "10 seconds")
    assert build_parser().parse_args([*argv, "--drain"]).trigger is AVAILABLE_NOW


def test_ingests_feed_and_serves_reports_and_lookups(run, tmp_path):
    (tmp_path / "feed").mkdir()
    events = [
        make_event(1, performer__user_is_bot=True),
        make_event(2, meta__domain="b.example"),
        "{",
    ]
    (tmp_path / "feed" / "1.txt").write_text(
        "".join(f"data: {payload}\n\n" for payload in events)
    )
    report_args = f"--reports @reports --clock {CLOCK.isoformat()}"

    run("relay --feed-text @feed --log @log --checkpoint @relay --drain")
    run("ingest --log @log --store @store --checkpoint @ingest --drain")
    run("compact --store @store")
    assert len(run(f"report --store @store {report_args}")) == 3
    assert run(f"report --store @store {report_args} --unless-stored") == []
    assert (
        run(f"catch-up --store @store {report_args} --since {CLOCK.isoformat()}") == []
    )

    (bot_report,) = run(f"show-report bots {report_args}")
    assert bot_report["response"]["statistics"] == [
        {"domain": "a.example", "created_by_bots": 1}
    ]
    assert [row["domain"] for row in run("domains --store @store")] == [
        "a.example",
        "b.example",
    ]
    assert [row["page_id"] for row in run("user-pages 7 --store @store")] == [1, 2]
    assert run("domain-count b.example --store @store") == [{"page_count": 1}]
    assert [row["title"] for row in run("page 2 --store @store")] == ["Title 2"]
    active_users = run(
        f"active-users {START.isoformat()} 2025-03-28T21:00+01:00 --store @store"
    )
    assert active_users == [{"user_id": 7, "user_name": "Ada", "page_count": 2}]
    (unused,) = run("unused-folders --store @store --reports @reports")
    assert "/pages/revision=append" in unused["folder"]

    stream_args = "--log @log --drain --checkpoint"
    assert len(run(f"keep-site-totals {stream_args} @totals --target @sites")) == 2
    assert len(run(f"count-hours {stream_args} @counts --target @hours --final")) == 2
    deliveries = run(
        f"watch-delivery --feed-text @feed {stream_args} @watch --target @deliveries"
    )
    assert [row["status"] for row in deliveries] == ["delivered"] * 2


def test_indexes_archives_and_exports_existing_tables(run, spark, tmp_path):
    add_file(
        tmp_path / "writes",
        "page_rows",
        [write(1), write(2, created_at=after(hours=1))],
    )
    add_file(
        tmp_path / "log",
        "log_records",
        [record(0, make_event(1, page_title="Corrected"))],
    )

    run("load --writes @writes --store @store")
    merge_summary = run("merge --log @log --store @store")
    assert {row["action"]: row["count"] for row in merge_summary} == {
        "updated": 1,
        "kept": 1,
    }
    run("index --store @store --index @index")
    (first_page,) = run("indexed-pages 7 --index @index --limit 1")
    assert first_page["title"] == "Corrected"
    assert [
        row["new_count"] for row in run("refresh --writes @writes --reports @hourly")
    ] == [1, 1]

    run("archive --log @log --target @archive")
    assert list((tmp_path / "archive").glob("*/log_date=2025-03-28"))
    run("export --store @store --target @events")
    assert spark.read.text(str(tmp_path / "events")).count() == 2


def test_imports_external_pages_and_publishes_reports(run, tmp_path):
    columns = ("page_id", "event_id", "domain", "title", "user_name", "is_bot")
    page = {column: write(1)[column] for column in columns} | {"user_id": "7"}
    created_at = START.replace(tzinfo=UTC)
    pq.write_table(
        pa.Table.from_pylist([page | {"made": created_at}]), tmp_path / "theirs"
    )
    report_args = f"--reports @reports --clock {CLOCK.isoformat()}"

    run(
        "import-pages --format parquet --option path @theirs --time-column made --store @store"
    )
    run("sync --store @store --reports @reports")
    run(f"publish-report hourly {report_args} --format json --option path @published")
    (published,) = (
        json.loads(file.read_text()) for file in tmp_path.glob("published/*.json")
    )
    assert datetime.fromisoformat(published.pop("hour_bucket")) == created_at
    assert published == {"domain": "a.example", "page_count": 1}


def test_query_writes_parquet_output(run, spark, tmp_path, small_dir):
    assert (
        run(f"query required_field_violations --tables {small_dir} --output @result")
        == []
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 16
