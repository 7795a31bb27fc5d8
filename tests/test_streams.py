"""Test that streams match their batch results regardless of input splits and restarts.

Input arrives in three files, with a restart after each. The first attempt at the second
batch fails just before the table write, and the first attempt at the third just after it.
"""

import logging
from collections import defaultdict
from datetime import timedelta
from operator import itemgetter
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from pagetide.ingest.log_health import offset_gaps
from pagetide.reports.report_store import BOTS, HOURLY, TOP_USERS, ReportStore
from pagetide.reports.runs import summarize_windows
from pagetide.schemas import INPUT_TABLES, LOG_ORDER
from pagetide.session import with_settings
from pagetide.sources.event_log import FolderLog
from pagetide.sources.files import Folder
from pagetide.sources.inputs import literal_rows, stream_files
from pagetide.store.page_store import PageStore
from pagetide.streaming import closed_hours, live_reports, queries
from pagetide.streaming.batches import (
    AVAILABLE_NOW,
    Batch,
    run_with_restarts,
    get_writer_id,
)
from pagetide.streaming.chain import run_pipeline
from pagetide.streaming.dedup import open_deduplicated_events, start_dedup
from pagetide.streaming.delivery import DeliveryTable, start_delivery_watch
from pagetide.streaming.ingest import get_partition_progress, start_ingest, start_relay
from pagetide.streaming.sessions import SessionTable, start_sessions
from pagetide.streaming.shortlist import Shortlist
from pagetide.streaming.site_totals import open_site_totals, start_site_totals
from tests import brute_force
from tests.builders import (
    START,
    Crash,
    add_file,
    after,
    crashing,
    make_event,
    split_rows,
    make_feed_line,
    record,
    save_tables,
    write,
)
from tests.compare import (
    assert_matches_sql,
    collect_sorted_rows,
    count_rows_read,
    count_shuffled_rows,
    run_concurrently,
    reference_sql_rows,
)


class InputFolder:
    """A source directory for streaming an input table's rows from files."""

    def __init__(self, spark, base_dir, table):
        self.table, self.folder = table, base_dir / table
        self.folder.mkdir()
        self.stream = stream_files(spark, str(self.folder), INPUT_TABLES[table])

    def add(self, rows):
        add_file(self.folder, self.table, rows)


@pytest.fixture
def writes(spark, tmp_path):
    return InputFolder(spark, tmp_path, "page_rows")


@pytest.fixture
def records(spark, tmp_path):
    return InputFolder(spark, tmp_path, "log_records")


@pytest.fixture
def lines(spark, tmp_path):
    return InputFolder(spark, tmp_path, "feed_lines")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def run_with_injected_failures(start_query, path, arrivals):
    """Run a query after each ``(source, rows)`` arrival, injecting write failures at ``path``."""
    for index, (source, rows) in enumerate(arrivals):
        source.add(rows)
        if index in (1, 2):
            with crashing(path, index == 2), pytest.raises(
                StreamingQueryException, match="Crash"
            ):
                start_query().awaitTermination()
        start_query().awaitTermination()


def split_into_arrivals(source, rows):
    return [(source, chunk) for chunk in split_rows(rows)]


def test_ingest_limits_batch_size_and_skips_empty_writes(
    records, store, checkpoint, caplog
):
    records.add([record(0, make_event(0)), record(1, make_event(1))])
    records.add([record(2, "{}"), record(3, None)])
    log = FolderLog(str(records.folder), segment_records=2)
    with caplog.at_level(logging.INFO, "pagetide"):
        start_ingest(
            log, store, checkpoint, batch_records=3, trigger=AVAILABLE_NOW
        ).awaitTermination()
    assert "batch 0: 2 records, 2 stored, 0 rejected" in caplog.text
    assert "batch 1: 2 records, 0 stored, 2 rejected" in caplog.text
    assert store.writes.version() == 1


def test_ingest_rejects_oversized_file_until_batch_limit_is_raised(
    records, store, checkpoint
):
    records.add(record(offset, make_event(offset)) for offset in range(5))

    def run_ingest(limit):
        log = FolderLog(str(records.folder), segment_records=limit)
        start_ingest(
            log, store, checkpoint, batch_records=limit, trigger=AVAILABLE_NOW
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="holds over 4 records"):
        run_ingest(4)
    assert store.writes.version() == 0
    run_ingest(5)
    assert store.pages().count() == 5


def test_ingest_accepts_records_from_any_topic(records, store, checkpoint):
    records.add(
        [
            record(0, make_event(0), topic="page-events-broken"),
            record(1, make_event(1), topic="x"),
        ]
    )
    log = FolderLog(str(records.folder))
    start_ingest(log, store, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
    assert collect_sorted_rows(store.pages(), "page_id") == [(0,), (1,)]


def test_open_connections_cause_no_data_loss_or_offset_gaps(
    spark, lines, store, target, checkpoint
):
    log = FolderLog(target, partitions=2)
    for connection_id, ids in ((1, range(900, 960, 3)), (2, range(10, 40, 3))):
        raw_lines = [(n, f"data: {make_event(n)}") for n in ids] + [
            (ids[0] + 1, "data: {")
        ]
        lines.add(
            make_feed_line(n, text, connection_id=connection_id)
            for n, text in raw_lines
        )
        start_relay(
            lines.stream, log, f"{checkpoint}/relay", AVAILABLE_NOW
        ).awaitTermination()
        start_ingest(
            log, store, f"{checkpoint}/ingest", "latest", trigger=AVAILABLE_NOW
        ).awaitTermination()
    assert collect_sorted_rows(store.pages(), "page_id") == [
        (n,) for n in range(10, 40, 3)
    ]
    assert (
        log.read(spark).select("log_partition", "log_offset").distinct().count() == 30
    )
    assert offset_gaps(log.read(spark)).isEmpty()


def test_relay_publishes_replayed_batch_exactly_once(spark, lines, target, checkpoint):
    lines.add([make_feed_line(1, f"data: {make_event()}")])
    log = FolderLog(target)
    original_rename = Folder.rename

    def rename_and_fail(*args):
        original_rename(*args)
        raise Crash

    with patch.object(Folder, "rename", rename_and_fail), pytest.raises(
        StreamingQueryException
    ):
        start_relay(lines.stream, log, checkpoint, AVAILABLE_NOW).awaitTermination()
    start_relay(lines.stream, log, checkpoint, AVAILABLE_NOW).awaitTermination()
    assert collect_sorted_rows(log.read(spark), "line_id", "log_offset") == [(1, 0)]


def test_batch_is_retried_after_write_failure(records, store, checkpoint):
    records.add([record(0, make_event())])
    attempts = []

    def start_query():
        log = FolderLog(str(records.folder))
        attempts.append(start_ingest(log, store, checkpoint, trigger=AVAILABLE_NOW))
        return attempts[-1]

    with crashing("pages"), pytest.raises(StreamingQueryException):
        run_with_restarts(start_query, attempts=2, pause_seconds=0)
    assert len(attempts) == 2
    run_with_restarts(start_query)
    assert collect_sorted_rows(store.pages(), "page_id") == [(1,)]


def test_restart_resumes_from_checkpoint_instead_of_latest_offset(
    records, store, checkpoint
):
    log = FolderLog(str(records.folder))
    for offsets in ([0, 1], [2, 40]):
        records.add(record(offset, make_event(offset)) for offset in offsets)
        start_ingest(
            log, store, checkpoint, "latest", trigger=AVAILABLE_NOW
        ).awaitTermination()
    assert collect_sorted_rows(store.pages(), "page_id") == [(2,), (40,)]
    assert collect_sorted_rows(get_partition_progress(store, checkpoint)) == [
        (0, 1, 2, 2, 2, 40)
    ]


def test_pipeline_is_incremental_and_quarantines_malformed_lines(
    spark, odd, odd_dir, lines, target
):
    for chunk in split_rows(odd["feed_lines"], 2):
        lines.add(chunk)
        reports = run_pipeline(lines.stream, target)
    assert_matches_sql(summarize_windows(reports), odd_dir, "feed_to_reports")

    tables = (*PageStore(spark, f"{target}/store").tables(), *reports.tables())
    versions = [table.version() for table in tables]
    run_pipeline(lines.stream, target)
    assert [table.version() for table in tables] == versions

    log = FolderLog(f"{target}/log")
    connection_stats = reference_sql_rows(odd_dir, "feed_connection_census")
    assert log.read(spark).count() == sum(
        row["published_lines"] for row in connection_stats
    )
    reason_counts = dict(log.read_broken(spark).groupBy("reason").count().collect())
    assert reason_counts.pop("bad_prefix") == 15
    assert reason_counts.keys() == {"bad_json", "empty_payload"}
    assert sum(reason_counts.values()) == sum(
        row["broken_lines"] for row in connection_stats
    )


@pytest.mark.parametrize("report", [BOTS, TOP_USERS])
def test_writes_are_shuffled_by_page_only_once(
    writes, reports, checkpoint, capsys, report
):
    writes.add([write(1, is_bot=True)])
    query = live_reports.STREAMS[report](
        writes.stream, reports, checkpoint, AVAILABLE_NOW
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(page_id") == 1
    assert ("Exchange hashpartitioning(user_id" in plan) == (report == TOP_USERS)


def test_non_bot_rewrite_removes_page_from_bot_counts_in_affected_windows(
    writes, reports, checkpoint
):
    bot_writes = [write(n, is_bot=True) for n in (1, 2, 3)]
    null_key_write = write(4, is_bot=True, domain="") | {
        "page_id": None,
        "created_at": None,
    }
    rewrites = [
        write(5, 1, is_bot=None),
        write(6, 2, is_bot=True, domain=None),
        write(7, 3, written_at=after(hours=4)),
    ]
    for batch in (
        rewrites[:1],
        [*bot_writes, null_key_write] * 2,
        rewrites + bot_writes,
    ):
        writes.add(batch)
        live_reports.start_bot_stats(
            writes.stream, reports, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    assert collect_sorted_rows(
        reports.read(BOTS), "domain", "time_start", "created_by_bots"
    ) == [
        *(("", after(hours=step), 1) for step in range(-5, 1)),
        *(("a.example", after(hours=step), 1) for step in (-5, -4)),
    ]


def test_top_users_promotes_users_outside_shortlist_and_demotes_leaders(
    tmp_path, writes, reports, checkpoint
):
    top_user_writes = [write(n, user_id=n % 20) for n in range(60)]
    long_tail_writes = [write(n, user_id=n) for n in range(100, 400)]
    promotion_batches = [
        [write(n, user_id=399) for n in ids] for ids in ((400,), (401, 402))
    ]
    reassignments = [write(500 + n, n, user_id=5) for n in (0, 1, 20, 21, 40, 41)]
    bulk_reassignments = [
        write(600 + n, n, user_id=5) for n in (*range(60), *range(100, 119))
    ]
    all_writes = []
    for index, batch in enumerate(
        [
            top_user_writes + long_tail_writes,
            *promotion_batches,
            reassignments,
            bulk_reassignments,
        ]
    ):
        writes.add(batch)
        all_writes += batch
        live_reports.start_top_users(
            writes.stream, reports, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        data_dir = save_tables(tmp_path / str(index), page_rows=all_writes)
        assert_matches_sql(reports.read(TOP_USERS), data_dir, "stream_top_users")


def test_only_shortlist_candidates_are_shuffled(spark, reports, target):
    shortlist = Shortlist(reports.live_pages, target)

    def measure_update_shuffle(batch_id, page_counts):
        rows = [(START, *item) for item in page_counts.items()]
        schema = "time_start timestamp_ntz, user_id bigint, page_count bigint"
        totals_df = literal_rows(spark, schema, rows)
        return count_shuffled_rows(
            spark, lambda: shortlist.take_in(Batch(totals_df, batch_id, "a"), totals_df)
        )

    assert (
        measure_update_shuffle(0, {n: 100 + n for n in range(5000)} | {None: 9000})
        < 1000
    )
    # A shortlisted user's count drops below that of every other user in the batch.
    assert (
        measure_update_shuffle(1, {n: 2 for n in range(5000, 10_000)} | {4999: 1})
        < 1000
    )
    top_users = collect_sorted_rows(shortlist.leaders([START]), "user_rank", "user_id")
    assert top_users == list(enumerate([None, *range(4998, 4979, -1)], start=1))


def test_six_windows_share_two_state_rows_per_user(writes, reports, checkpoint):
    writes.add(write(n, created_at=after(hours=n), user_id=n) for n in range(6))
    query = live_reports.start_top_users(
        writes.stream, reports, checkpoint, AVAILABLE_NOW
    )
    query.awaitTermination()
    assert (
        max(state.numRowsTotal for state in query.lastProgress.stateOperators) <= 2 * 6
    )
    page_counts = collect_sorted_rows(
        reports.top_users.read(), "user_id", "time_start", "page_count"
    )
    assert page_counts == [
        (n, after(hours=n + step), 1) for n in range(6) for step in range(-5, 1)
    ]


def test_state_store_excludes_user_names_and_titles(spark, writes, reports, checkpoint):
    writes.add([write(1, title="Lake")])
    live_reports.start_top_users(
        writes.stream, reports, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    assert (
        collect_sorted_rows(reports.read(TOP_USERS), "user_name", "page_titles")
        == [("Ada", ["Lake"])] * 6
    )
    for operator in spark.read.format("state-metadata").load(checkpoint).collect():
        state_df = spark.read.format("statestore").load(
            checkpoint, operatorId=operator.operatorId
        )
        state_dump = repr(state_df.collect())
        assert "Lake" not in state_dump and "Ada" not in state_dump


def test_late_rewrite_by_unranked_user_removes_title_from_top_user(
    writes, reports, checkpoint
):
    other_writes = [write(n, user_id=n) for n in range(100, 130)]
    top_user_writes = [
        write(1),
        write(2),
        write(3, title=None, user_name=None),
        write(4) | {"page_id": None},
    ]
    rewrites = [
        write(5, 1, user_id=999, written_at=after(hours=7)),
        write(6, 2, user_id=999, written_at=after(hours=7, seconds=1)),
        write(7, 2, user_id=999, written_at=None),
        write(8, 2, user_id=999, event_hour=None),
    ]
    for batch in (
        other_writes + top_user_writes + top_user_writes,
        rewrites + top_user_writes,
        [],
    ):
        writes.add(batch)
        live_reports.start_top_users(
            writes.stream, reports, checkpoint, AVAILABLE_NOW
        ).awaitTermination()

    def get_top_user(window_start):
        top_user_df = reports.window(TOP_USERS, window_start).where("user_rank = 1")
        return collect_sorted_rows(
            top_user_df, "user_id", "user_name", "page_count", "page_titles"
        )

    assert get_top_user(after(hours=-1)) == [
        (7, None, 4, ["Title 1", "Title 2", "Title 4"])
    ]
    assert get_top_user(START) == [(7, None, 3, ["Title 2", "Title 4"])]


@pytest.fixture(scope="module")
def rows_read_per_batch(spark, tmp_path_factory):
    """Measure rows read per batch for each live table, over 21 equal batches in one event hour."""
    base_dir = tmp_path_factory.mktemp("one-hour")

    def make_stream_factory(table, make_row):
        for first_id in range(0, 21 * 50, 50):
            add_file(
                base_dir / table, table, map(make_row, range(first_id, first_id + 50))
            )
        return lambda session: stream_files(
            session, str(base_dir / table), INPUT_TABLES[table], 1
        )

    read_writes = make_stream_factory(
        "page_rows", lambda n: write(n, user_id=n % 700, is_bot=True)
    )
    read_records = make_stream_factory(
        "log_records", lambda n: record(n, make_event(n))
    )
    read_lines = make_stream_factory(
        "feed_lines", lambda n: make_feed_line(n, f"data: {make_event(n)}")
    )
    jobs = {
        name: (start_query, [read_writes], ReportStore)
        for name, start_query in live_reports.STREAMS.items()
    }
    jobs["sessions"] = (start_sessions, [read_writes], SessionTable)
    jobs["totals"] = (start_site_totals, [read_records], open_site_totals)
    jobs["delivery"] = (start_delivery_watch, [read_lines, read_records], DeliveryTable)
    metrics_by_writer = defaultdict(lambda: (set(), []))

    def make_instrumented_batch(df, batch_id, writer_id):
        already_counted, read_counts = metrics_by_writer[writer_id]
        read_counts.append(count_rows_read(spark, already_counted))
        return Batch(df, batch_id, writer_id)

    def run_job(job):
        (start_query, readers, open_table), session = jobs[job], spark.newSession()
        table = open_table(session, f"{base_dir}/{job}")
        checkpoint = f"{base_dir}/{job}-checkpoint"
        start_query(
            *(reader(session) for reader in readers), table, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        return metrics_by_writer[get_writer_id(session, checkpoint)][1][1:]

    with patch("pagetide.streaming.batches.Batch", make_instrumented_batch):
        return run_concurrently(jobs, run_job)


@pytest.mark.parametrize(
    "job", [HOURLY, BOTS, TOP_USERS, "sessions", "totals", "delivery"]
)
def test_rows_read_per_batch_stay_bounded_as_hourly_data_grows(
    rows_read_per_batch, job
):
    read_counts = rows_read_per_batch[job].result()
    assert len(read_counts) == 20
    assert 50 <= max(read_counts[-5:]) <= 1.1 * max(read_counts[1:4])


def test_site_totals_match_batch_result(
    spark, odd, odd_dir, records, target, checkpoint
):
    totals = open_site_totals(spark, target)
    run_with_injected_failures(
        lambda: start_site_totals(records.stream, totals, checkpoint, AVAILABLE_NOW),
        target,
        split_into_arrivals(records, odd["log_records"][::-1]),
    )
    assert_matches_sql(totals.read(), odd_dir, "stream_domain_totals")


def test_sessions_match_batch_result(spark, odd, odd_dir, writes, target, checkpoint):
    sessions = SessionTable(spark, target)
    run_with_injected_failures(
        lambda: start_sessions(writes.stream, sessions, checkpoint, AVAILABLE_NOW),
        target,
        split_into_arrivals(writes, odd["page_rows"]),
    )
    assert_matches_sql(sessions.read(), odd_dir, "stream_author_sessions")


def test_late_page_merges_two_sessions(spark, writes, target, checkpoint):
    sessions = SessionTable(spark, target)
    session_counts = []
    for minutes in ([0, 60], [30, 60]):
        writes.add(
            write(minute, created_at=after(minutes=minute)) for minute in minutes
        )
        start_sessions(
            writes.stream, sessions, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        session_counts.append(sessions.read().count())
    assert session_counts == [2, 1]
    assert collect_sorted_rows(sessions.read()) == [(7, START, after(hours=1), 3)]
    sessions.compact(before=after(hours=24).date())
    assert collect_sorted_rows(sessions.pieces.read()) == collect_sorted_rows(
        sessions.read()
    )


def test_delivery_lag_matches_batch_result_when_either_stream_is_ahead(
    odd, odd_dir, lines, records, target, checkpoint
):
    table = DeliveryTable(lines.stream.sparkSession, target)
    feed_chunks = split_rows(odd["feed_lines"], 2)
    log_chunks = split_rows(odd["log_records"], 2)
    run_with_injected_failures(
        lambda: start_delivery_watch(
            lines.stream, records.stream, table, checkpoint, AVAILABLE_NOW
        ),
        target,
        [
            (records, log_chunks[1]),
            (lines, feed_chunks[0]),
            (records, log_chunks[0]),
            (lines, feed_chunks[1]),
        ],
    )
    assert_matches_sql(table.read(), odd_dir, "stream_delivery_lag")


def test_dedup_preserves_payload_of_first_delivery(
    spark, odd, odd_dir, records, target, checkpoint
):
    dedup_table = open_deduplicated_events(spark, target)
    get_position = itemgetter(*LOG_ORDER)
    run_with_injected_failures(
        lambda: start_dedup(records.stream, dedup_table, checkpoint, AVAILABLE_NOW),
        target,
        split_into_arrivals(records, sorted(odd["log_records"], key=get_position)),
    )
    assert_matches_sql(
        dedup_table.read().drop("payload"), odd_dir, "stream_dedup_events"
    )
    payloads = {
        get_position(log_record): log_record["payload"]
        for log_record in odd["log_records"]
    }
    assert all(
        row.payload == payloads[get_position(row)]
        for row in dedup_table.read().collect()
    )


def test_dedup_drops_late_duplicate_with_lower_offset(
    spark, records, target, checkpoint
):
    dedup_table = open_deduplicated_events(spark, target)
    for offset in (9, 1):
        records.add([record(offset, make_event())])
        start_dedup(
            records.stream, dedup_table, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
    assert collect_sorted_rows(dedup_table.read(), "log_offset") == [(9,)]


def test_closed_hours_are_written_once_and_evicted_from_state(
    spark, records, target, checkpoint
):
    table = closed_hours.ClosedHours(spark, target)
    later = after(hours=8)

    def start_query():
        return closed_hours.start_hour_counts(
            records.stream, table, checkpoint, AVAILABLE_NOW
        )

    events = [
        make_event(1),
        make_event(2, later),
        make_event(1),
        make_event(3, later),
        make_event(2, later),
    ]
    batches = [
        [record(n, events[n]) for n in offsets] for offsets in ([0, 1, 2], [3], [4])
    ]
    run_with_injected_failures(
        start_query, table.counts.path, [(records, batch) for batch in batches]
    )
    assert collect_sorted_rows(table.counts.read()) == [(START, "a.example", 1)]
    assert spark.read.format("statestore").load(checkpoint).count() == 2

    records.add([record(5, make_event(5))])
    run_with_restarts(start_query)
    assert table.late_rows() == 1
    for _ in range(2):
        closed_hours.close_open_hours(table, checkpoint)
    assert collect_sorted_rows(table.counts.read()) == [
        (START, "a.example", 1),
        (later, "a.example", 2),
    ]


def test_every_row_is_counted_or_recorded_as_late_across_restarts(
    spark, records, target, checkpoint
):
    table = closed_hours.ClosedHours(spark, target)
    hours_per_batch = ([0, 7], [0, 0, 1], [0, 0, 1, 8], [0, 1], [1, 2])
    batches = [
        [
            record(n, make_event(n, after(hour)))
            for n, hour in enumerate(hours, start=10 * index)
        ]
        for index, hours in enumerate(hours_per_batch)
    ]
    with with_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "1"}):
        run_with_injected_failures(
            lambda: closed_hours.start_hour_counts(
                records.stream, table, checkpoint, AVAILABLE_NOW
            ),
            table.late.path,
            [(records, batch) for batch in batches],
        )
    closed_hours.close_open_hours(table, checkpoint)
    assert collect_sorted_rows(table.late.read(), "batch_id", "late_rows") == list(
        enumerate([0, 0, 2, 1, 1])
    )
    counted_pages = sum(
        count for (count,) in collect_sorted_rows(table.counts.read(), "page_count")
    )
    assert counted_pages + closed_hours.ClosedHours(spark, target).late_rows() == 13


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_closed_hours_include_all_on_time_pages_without_double_counting(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    on_time_counts, total_counts = brute_force.count_on_time_and_total_pages(
        data_dir, timedelta(hours=6)
    )
    rows = queries.stream_watermarked_counts(
        spark, data_dir, batch_records=400
    ).collect()
    counts = {(hour, site): count for hour, site, count in rows}
    assert len(counts) == len(rows)
    assert on_time_counts.keys() <= counts.keys()
    assert all(
        max(on_time_counts[key], 1) <= count <= total_counts[key]
        for key, count in counts.items()
    )


def test_hours_close_as_log_time_advances_in_small_log(spark, tmp_path):
    logged_and_created_hours = [(0, 0), (8, 8), (14, 14), (20, 0)]
    log_records = [
        record(n, make_event(n, after(created_hour)), logged_at=after(logged_hour))
        for n, (logged_hour, created_hour) in enumerate(
            logged_and_created_hours, start=1
        )
    ]
    counts_df = queries.stream_watermarked_counts(
        spark, save_tables(tmp_path, log_records=log_records)
    )
    assert collect_sorted_rows(counts_df) == [
        (after(hour), "a.example", 1) for hour in (0, 8, 14)
    ]
