"""Tests for streaming sources: folder and Kafka event logs, feed capture files and stored backlogs."""

from datetime import datetime
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pagetide.ingest.feed import feed_messages
from pagetide.sources.backlog import (
    write_sorted_log,
    in_merged_batches,
    write_time_batches,
    split_oversized_files,
)
from pagetide.sources.event_log import FolderLog, KafkaLog
from pagetide.sources.feed_files import stream_feed_files
from pagetide.streaming.batches import AVAILABLE_NOW, start_foreach_batch
from tests.builders import (
    add_file,
    after,
    make_dataframe,
    split_rows,
    make_feed_line,
    record,
)
from tests.compare import collect_sorted_rows

# Timestamps are shared by groups of ten records and decrease as offsets increase.
BACKLOG = [
    record(offset, None, logged_at=after(seconds=-offset // 10))
    for offset in range(3600)
]


def collect_remaining_batches(stream_df, checkpoint):
    """Process all available data from the checkpoint and return the rows of each micro-batch."""
    batches = []
    query = start_foreach_batch(
        stream_df,
        lambda batch: batches.append(batch.rows.collect()),
        checkpoint,
        AVAILABLE_NOW,
    )
    query.awaitTermination()
    return batches


def test_only_files_exceeding_batch_limit_are_split(spark, tmp_path):
    for chunk in (BACKLOG[:500], BACKLOG[500:1000], BACKLOG[1000:]):
        add_file(tmp_path / "log", "log_records", chunk)
    batches = []
    for log in split_oversized_files(
        spark, str(tmp_path / "log"), 1200, str(tmp_path / "spare")
    ):
        checkpoint = f"{log.path}-checkpoint"
        batches += collect_remaining_batches(
            log.stream(spark, checkpoint, "earliest", 1200), checkpoint
        )
    assert FolderLog(str(tmp_path / "spare")).read(spark).count() == 2600
    assert max(map(len, batches)) == 1200
    assert sorted(row.log_offset for batch in batches for row in batch) == list(
        range(3600)
    )


def test_sorted_log_streams_in_timestamp_order(
    spark, large_cluster, tmp_path, checkpoint
):
    log = write_sorted_log(
        make_dataframe(spark, "log_records", BACKLOG), 500, str(tmp_path / "ordered")
    )
    batches = collect_remaining_batches(
        log.stream(spark, checkpoint, "earliest", 500), checkpoint
    )
    batch_sort_keys = [
        [(row.logged_at, row.log_offset) for row in batch] for batch in batches
    ]
    assert max(map(len, batches)) == 500
    assert all(
        max(earlier) < min(later) for earlier, later in pairwise(batch_sort_keys)
    )
    assert sorted(row.log_offset for batch in batches for row in batch) == list(
        range(3600)
    )


def test_time_batches_are_bounded_by_timestamp_and_record_limit(
    spark, large_cluster, tmp_path, checkpoint
):
    with patch("pagetide.sources.backlog.BULK_SEGMENT_RECORDS", 500):
        log = write_time_batches(
            make_dataframe(spark, "log_records", BACKLOG),
            1500,
            1,
            str(tmp_path / "log"),
        )
    batches = collect_remaining_batches(
        log.stream(spark, checkpoint, "earliest", 1500), checkpoint
    )
    batch_sort_keys = [
        sorted((row.logged_at, row.log_offset) for row in batch) for batch in batches
    ]
    expected_keys = sorted((row["logged_at"], row["log_offset"]) for row in BACKLOG)
    assert batch_sort_keys == [
        expected_keys[:1500],
        expected_keys[1500:3000],
        expected_keys[3000:-1],
        expected_keys[-1:],
    ]


def test_batches_are_merged_until_hour_boundary_is_crossed(
    spark, large_cluster, tmp_path, checkpoint
):
    hours = [0] * 35 + [1] * 2 + [2] * 13 + [5] * 95
    backlog = [
        record(offset, None, logged_at=after(hours=hour))
        for offset, hour in enumerate(hours)
    ]
    with patch("pagetide.sources.backlog.BULK_SEGMENT_RECORDS", 20):
        log = in_merged_batches(
            make_dataframe(spark, "log_records", backlog), 10, 60, str(tmp_path / "log")
        )
    batches = collect_remaining_batches(
        log.stream(spark, checkpoint, "earliest", 60), checkpoint
    )
    offsets = [sorted(row.log_offset for row in batch) for batch in batches]
    assert offsets == [
        list(range(*bounds)) for bounds in pairwise([0, 10, 40, 60, 120, 145])
    ]


def test_merged_batches_preserve_duplicates_and_null_timestamp_records(
    spark, tmp_path, checkpoint
):
    backlog = [
        record(0, None) | {"logged_at": None},
        *(record(offset, None) for offset in (1, 2, 2)),
    ]
    log = in_merged_batches(
        make_dataframe(spark, "log_records", backlog), 1, 10, str(tmp_path / "log")
    )
    batches = collect_remaining_batches(
        log.stream(spark, checkpoint, "earliest", 10), checkpoint
    )
    assert [[row.log_offset for row in batch] for batch in batches] == [
        [0],
        [1],
        [2, 2],
    ]


def test_batches_use_byte_limit_when_record_limit_is_unset(spark, tmp_path, checkpoint):
    for chunk in split_rows(BACKLOG):
        add_file(tmp_path / "log", "log_records", chunk)
    with patch("pagetide.sources.inputs.BATCH_BYTES_PER_CORE", 100):
        stream_df = FolderLog(str(tmp_path / "log")).stream(
            spark, checkpoint, "earliest", None
        )
    assert (
        list(map(len, collect_remaining_batches(stream_df, checkpoint))) == [1200] * 3
    )


def test_partitioned_log_reads_partition_column_and_rejects_appends(
    spark, tmp_path, checkpoint
):
    records_df = make_dataframe(
        spark, "log_records", [record(0, None, log_partition=4)]
    )
    records_df.write.partitionBy("log_partition").parquet(str(tmp_path / "log"))
    log = FolderLog(str(tmp_path / "log"))
    ((streamed_row,),) = collect_remaining_batches(
        log.stream(spark, checkpoint, "earliest", 1000), checkpoint
    )
    assert streamed_row.log_partition == log.read(spark).first().log_partition == 4
    with pytest.raises(ValueError, match="divided by columns"):
        log.append(records_df)


def test_folder_log_rejects_batch_limit_below_segment_size(spark, tmp_path, checkpoint):
    with pytest.raises(ValueError, match="whole file"):
        FolderLog(str(tmp_path), segment_records=100).stream(
            spark, checkpoint, "earliest", 10
        )


def test_captured_lines_are_numbered_in_arrival_order(spark, tmp_path, checkpoint):
    capture_dir = tmp_path / "captures"
    capture_dir.mkdir()
    (capture_dir / "1743638400000.txt").write_bytes("data: é".encode())
    (capture_dir / "9.txt").write_bytes(b":ok\r\n\rdata: 1\n")
    (capture_dir / ".draft.txt").write_bytes(b"data: 2\n")
    (rows,) = collect_remaining_batches(
        stream_feed_files(spark, str(capture_dir)), checkpoint
    )
    received = [(row.connection_id, row.line_text) for row in sorted(rows)]
    assert received == [(9, ":ok"), (9, ""), (9, "data: 1"), (1743638400000, "data: é")]


@pytest.mark.parametrize(
    "name", ["2025-04-03T00.txt", "feed-3.txt", "03.txt", f"{10**30}.txt"]
)
def test_invalid_capture_filename_fails_stream_until_renamed(
    spark, tmp_path, checkpoint, name
):
    capture_dir = tmp_path / "captures"
    capture_dir.mkdir()
    (capture_dir / name).write_text("data: 1")
    with pytest.raises(StreamingQueryException, match=f"{name} cannot be placed"):
        collect_remaining_batches(
            stream_feed_files(spark, str(capture_dir)), checkpoint
        )
    (capture_dir / name).rename(capture_dir / "3.txt")
    batches = collect_remaining_batches(
        stream_feed_files(spark, str(capture_dir)), checkpoint
    )
    assert [row.line_text for batch in batches for row in batch] == ["data: 1"]


def test_kafka_read_options_limit_batch_size_and_tolerate_expired_offsets():
    log = KafkaLog("broker.example:9092")
    assert log.read_options("latest", 1000) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "page-events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    assert (
        log.read_options(datetime(1970, 1, 2), None)["startingTimestamp"] == "86400000"
    )


def test_messages_round_trip_through_kafka_records_without_key(spark):
    log = KafkaLog("broker.example:9092")
    # The second payload is intentionally truncated to produce malformed JSON.
    lines_df = make_dataframe(
        spark,
        "feed_lines",
        [
            make_feed_line(1, "data: [1]"),
            make_feed_line(2, "data: [1"),
            make_feed_line(3, ":ok"),
        ],
    )
    sent_df = log.outgoing(feed_messages(lines_df))
    assert sent_df.columns == ["value", "topic", "headers"]
    assert collect_sorted_rows(sent_df, "headers") == [
        (None,),
        ([("reason", b"bad_json")],),
    ]

    kafka_metadata = {
        "partition": F.lit(2),
        "offset": F.lit(5),
        "timestamp": F.timestamp_seconds(F.lit(9)),
    }
    received_df = log.incoming(
        sent_df.withColumns(kafka_metadata | {"value": F.col("value").cast("binary")})
    )
    assert collect_sorted_rows(received_df) == [
        (2, 5, datetime(1970, 1, 1, 0, 0, 9), b"[1", "page-events-broken"),
        (2, 5, datetime(1970, 1, 1, 0, 0, 9), b"[1]", "page-events"),
    ]
