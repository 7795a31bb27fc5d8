"""The event log, backed by a directory or a Kafka topic.

Both backends return the columns of ``schemas.LOG_RECORDS``. A consumer starts at ``"earliest"``,
``"latest"`` or a timestamp. The start position applies only to the first run; a restart resumes
from the checkpoint.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagetide.functions.clock import as_utc, from_zoned, timestamp_lit
from pagetide.operators.joins import lookup_join
from pagetide.schemas import LOG_RECORDS
from pagetide.sources.files import Folder
from pagetide.sources.inputs import literal_rows, stream_files

StartPosition = Literal["earliest", "latest"] | datetime

TOPIC = "page-events"
DEAD_LETTER_SUFFIX = "-broken"
LIVE_BATCH_RECORDS = 1000
BULK_SEGMENT_RECORDS = 500_000
BULK_BATCH_RECORDS = 10_000_000

START_POSITIONS_SCHEMA = "log_partition bigint, start_after bigint, skipped bigint"
_START_FILE = "start-positions.json"
_STATE_FILE = "_state.json"
_STORAGE_SCHEMA = f"{LOG_RECORDS}, line_id bigint, connection_id bigint, reason string"
_OVERSIZED_FILE_ERROR = (
    "%s holds over %d records; split it, or raise the limits for files and batches"
)


@dataclass(frozen=True)
class FolderLog:
    """A single-writer log of Parquet files with at most ``segment_records`` records each.

    Each write atomically adds a numbered segment directory. The relay hashes messages into
    ``partitions`` partitions (default: the shuffle partition count). Malformed payloads go in the
    same files, with a dead-letter topic and a ``reason``, so that one write both publishes a batch
    and records its errors. A log with Hive-style ``column=value`` directories is read-only.
    """

    path: str
    segment_records: int = LIVE_BATCH_RECORDS
    partitions: int | None = None
    # Files that streaming reads skip because their records come from another source.
    skipped_files: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently published records, regardless of topic."""
        return self._all_rows(spark).where(F.isnull("reason")).drop("reason")

    def read_broken(self, spark: SparkSession) -> DataFrame:
        """Read the dead-letter records, each with its rejection ``reason``."""
        return self._all_rows(spark).where(F.isnotnull("reason"))

    def append(
        self, records: DataFrame, marks: Mapping[str, int] | None = None
    ) -> None:
        """Atomically append records that already have offsets and save the given watermarks."""
        spark = records.sparkSession
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if Folder(spark, self.path).partition_columns():
            raise ValueError(
                f"{self.path} is divided by columns, so nothing can be added to it"
            )
        previous = self._state(spark)
        records.write.option("maxRecordsPerFile", self.segment_records).parquet(
            f"{self.path}/{staging_dir}/records"
        )
        last_offsets = FolderLog(f"{self.path}/{staging_dir}/records")._scan_ends(spark)
        state = {
            "segments": previous["segments"] + 1,
            "ends": previous["ends"]
            | {k: max(v, previous["ends"].get(k, v)) for k, v in last_offsets.items()},
            "marks": {**previous["marks"], **(marks or {})},
        }
        Folder(spark, f"{self.path}/{staging_dir}").create_json(_STATE_FILE, state)
        Folder(spark, self.path).rename(
            staging_dir, f"segment-{state['segments']:010d}"
        )

    def publisher(self, messages: DataFrame, writer_id: str) -> DataStreamWriter:
        """Build a stream writer for feed messages, identified by ``writer_id`` across restarts.

        Offsets are contiguous within each partition, however many connections are open.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            state = self._state(batch_df.sparkSession)
            if state["marks"].get(writer_id, -1) < batch_id:
                self.append(
                    _with_offsets(batch_df, state["ends"]), {writer_id: batch_id}
                )

        spark = messages.sparkSession
        num_partitions = self.partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        records = messages.select(
            F.pmod(F.xxhash64("line_id"), num_partitions).alias("log_partition"),
            F.col("received_at").alias("logged_at"),
            F.col("message").cast("binary").alias("payload"),
            _target_topic(TOPIC),
            "line_id",
            "connection_id",
            "reason",
        )
        Folder(spark, self.path).create()
        return records.writeStream.foreachBatch(publish_batch)

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition,
        batch_records: int | None,
    ) -> DataFrame:
        """Stream records from ``start``. Without ``batch_records``, batches are limited by bytes.

        Micro-batches consume whole files. A file with more than ``segment_records`` records could
        exceed the batch limit, so it fails the stream before any of that batch is written.
        """
        if batch_records is not None and batch_records < self.segment_records:
            raise ValueError(
                f"a batch must hold a whole file of {self.segment_records} records"
            )
        max_files = batch_records and batch_records // self.segment_records
        records = stream_files(
            spark, self.path, _STORAGE_SCHEMA, max_files, **self._layout(spark)
        )
        file_path = F.col("_metadata.file_path")
        size_check = F.lit(True)
        if max_files:
            message = F.format_string(
                _OVERSIZED_FILE_ERROR, file_path, F.lit(self.segment_records)
            )
            within_limit = F.col("_metadata.row_index") < self.segment_records
            size_check = F.when(within_limit, True).otherwise(F.raise_error(message))
        should_read = F.when(file_path.isin(*self.skipped_files), False).otherwise(
            size_check & F.isnull("reason")
        )
        records = records.where(should_read).drop("connection_id", "reason")
        checkpoint_dir = Folder(spark, checkpoint)
        if not checkpoint_dir.has(_START_FILE):
            checkpoint_dir.create_json(_START_FILE, self._backlog(spark, start))
        start_after = F.col("start_after")
        return (
            records.join(
                read_start_positions(spark, checkpoint), "log_partition", "left"
            )
            .where(start_after.isNull() | (F.col("log_offset") > start_after))
            .select(records.columns)
        )

    def _backlog(
        self, spark: SparkSession, start: StartPosition
    ) -> list[tuple[int, int, int]]:
        """Return each partition's last offset before ``start`` and its skipped record count."""
        if start == "earliest":
            return []
        records = self.read(spark)
        before_start = (
            records
            if start == "latest"
            else records.where(records.logged_at < timestamp_lit(start))
        )
        last_offsets = before_start.groupBy("log_partition").agg(
            F.max("log_offset").alias("start_after")
        )
        backlog = lookup_join(records, last_offsets, ["log_partition"]).where(
            "log_offset <= start_after"
        )
        return backlog.groupBy("log_partition", "start_after").count().collect()

    def _state(self, spark: SparkSession) -> dict:
        """Return the segment count, the last offset per partition and the writers' watermarks."""
        log_dir = Folder(spark, self.path)
        if segments := log_dir.names("segment-*"):
            return Folder(spark, f"{self.path}/{segments[-1]}").read_json(_STATE_FILE)
        last_offsets = self._scan_ends(spark) if log_dir.names("[!_.]*") else {}
        return {"segments": 0, "ends": last_offsets, "marks": {}}

    def _scan_ends(self, spark: SparkSession) -> dict[str, int]:
        return dict(
            self._all_rows(spark)
            .groupBy(_offset_key())
            .agg(F.max("log_offset"))
            .collect()
        )

    def _all_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_STORAGE_SCHEMA).parquet(
            self.path, **self._layout(spark)
        )

    def _layout(self, spark: SparkSession) -> dict[str, bool]:
        return {"recursiveFileLookup": not Folder(spark, self.path).partition_columns()}


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    topic: str = TOPIC

    def publisher(self, messages: DataFrame, writer_id: str) -> DataStreamWriter:
        """Build a stream writer for feed messages; malformed ones go to a dead-letter topic."""
        return (
            self.outgoing(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition,
        batch_records: int | None,
    ) -> DataFrame:
        """Stream records from ``start``. The Kafka source checkpoints that position itself."""
        options = self.read_options(start, batch_records)
        return self.incoming(spark.readStream.format("kafka").options(**options).load())

    def outgoing(self, messages: DataFrame) -> DataFrame:
        """Convert feed messages to Kafka records, omitting the key to avoid partition skew.

        A malformed message carries its rejection reason in a header.
        """
        reason_expr = "named_struct('key', 'reason', 'value', CAST(reason AS BINARY))"
        headers = F.when(F.isnotnull("reason"), F.array(F.expr(reason_expr))).alias(
            "headers"
        )
        return messages.select(
            F.col("message").alias("value"), _target_topic(self.topic), headers
        )

    @staticmethod
    def incoming(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the log record schema."""
        return records.select(
            F.col("partition").cast("bigint").alias("log_partition"),
            F.col("offset").alias("log_offset"),
            from_zoned(F.col("timestamp")).alias("logged_at"),
            F.col("value").alias("payload"),
            "topic",
        )

    def write_options(self) -> dict[str, str]:
        """Return producer options that require acknowledgement from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.retries": "5",
        }

    def read_options(
        self, start: StartPosition, batch_records: int | None
    ) -> dict[str, str]:
        """Return consumer options that skip expired offsets instead of failing the stream."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "failOnDataLoss": "false",
        }
        if isinstance(start, datetime):
            start_ms = int(as_utc(start).replace(tzinfo=UTC).timestamp() * 1000)
            options["startingTimestamp"] = str(start_ms)
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        if batch_records:
            options["maxOffsetsPerTrigger"] = str(batch_records)
        return options


EventLog = FolderLog | KafkaLog


def read_start_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a ``FolderLog`` consumer's start position and skipped count per backlogged partition."""
    checkpoint_dir = Folder(spark, checkpoint)
    positions = (
        checkpoint_dir.read_json(_START_FILE) if checkpoint_dir.has(_START_FILE) else []
    )
    return literal_rows(spark, START_POSITIONS_SCHEMA, positions)


def _offset_key() -> Column:
    """Build the offset sequence key: the log partition, with a suffix for dead-letter records."""
    return F.concat_ws(
        "", "log_partition", F.when(F.isnotnull("reason"), DEAD_LETTER_SUFFIX)
    )


def _with_offsets(records: DataFrame, last_offsets: Mapping[str, int]) -> DataFrame:
    # Safe to broadcast: at most two rows per log partition.
    offsets_df = F.broadcast(
        literal_rows(
            records.sparkSession, "key string, end bigint", last_offsets.items()
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("logged_at", "line_id")
    )
    return (
        records.withColumn("key", _offset_key())
        .join(offsets_df, "key", "left")
        .withColumn("log_offset", F.coalesce("end", F.lit(-1)) + row_number)
        .drop("key", "end")
    )


def _target_topic(topic: str) -> Column:
    return (
        F.when(F.isnull("reason"), topic)
        .otherwise(topic + DEAD_LETTER_SUFFIX)
        .alias("topic")
    )
