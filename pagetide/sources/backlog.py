"""Prepare a stored log for streaming with a given batch size limit.

The file stream source reads whole files, oldest first. Files larger than a batch must therefore be
split, and the log sorted if time order is required. Both are done once, before the stream starts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.clock import epoch_hours, hour_of
from pagetide.operators.joins import lookup_join
from pagetide.operators.ordered import running_sum, scan_groups
from pagetide.plans.lineage import stage
from pagetide.schemas import LOG_ORDER
from pagetide.sources.event_log import BULK_SEGMENT_RECORDS, FolderLog
from pagetide.sources.files import Folder


def split_oversized_files(
    spark: SparkSession, path: str, batch_records: int, split_path: str
) -> list[FolderLog]:
    """Return logs that together hold the records at ``path``, with no file larger than a batch.

    Files within the limit are read in place. The rest are split into the new folder ``split_path``.
    """
    records = FolderLog(path).read(spark)
    file_path = F.col("_metadata.file_path")
    row_counts = dict(
        records.groupBy(file_path).agg(F.max("_metadata.row_index") + 1).collect()
    )
    oversized = tuple(
        name for name, count in row_counts.items() if count > batch_records
    )
    max_file_records = max(
        (count for count in row_counts.values() if count <= batch_records), default=None
    )
    logs = (
        [FolderLog(path, max_file_records, skipped_files=oversized)]
        if max_file_records
        else []
    )
    if oversized:
        logs.append(FolderLog(split_path, min(batch_records, BULK_SEGMENT_RECORDS)))
        logs[-1].append(records.where(file_path.isin(*oversized)))
    return logs


def write_sorted_log(records: DataFrame, batch_records: int, path: str) -> FolderLog:
    """Write ``records`` to a new folder so that a stream reads them in time order."""
    log = FolderLog(path, min(batch_records, BULK_SEGMENT_RECORDS))
    records.orderBy(*LOG_ORDER).write.option(
        "maxRecordsPerFile", log.segment_records
    ).parquet(path)
    folder = Folder(records.sparkSession, path)
    folder.date_in_order(sorted(folder.names("part-*"), key=_parse_part_file_name))
    return log


def write_time_batches(
    records: DataFrame, batch_records: int, span_hours: int, path: str
) -> FolderLog:
    """Write ``records`` to a new folder so that they stream in the same batches on any cluster.

    A batch ends at each ``span_hours`` boundary of log time, and within a span after every
    ``batch_records`` records in time order. The stream must use the same batch size limit.
    """
    span = F.floor(epoch_hours(hour_of(F.col("logged_at"))) / span_hours)
    keys = records.select(*LOG_ORDER, span.alias("span"))
    numbered = scan_groups(keys, ["span"], LOG_ORDER, number=running_sum(F.lit(1)))
    return _write_span_batches(records, numbered, LOG_ORDER, batch_records, path)


def in_merged_batches(
    records: DataFrame, batch_records: int, merged_records: int, path: str
) -> FolderLog:
    """Write ``records`` to a new folder so that they stream in time order in fewer, larger batches.

    Batches of ``batch_records`` are merged until one advances log time into a new hour. Each hour
    is therefore reached after reading the same records as without merging, but a high-volume hour
    runs as one batch with many tasks. Merged batches are capped at ``merged_records`` records, and
    the stream must use that as its batch size limit.
    """
    # Wrap the join key in a struct to make the join null-safe.
    position = F.struct(*LOG_ORDER).alias("position")
    row_number = F.col("number")
    keys = records.select(*LOG_ORDER).distinct()
    numbered = stage(scan_groups(keys, [], LOG_ORDER, number=running_sum(F.lit(1))))
    # A batch is identified by the number of preceding records, and a span by its first batch.
    batch_starts = F.sequence(
        F.min(row_number), F.max(row_number), F.lit(batch_records).cast("bigint")
    )
    spans = (
        numbered.where(row_number % batch_records == 0)
        .groupBy(hour_of(F.col("logged_at")))
        .agg(F.min(row_number).alias("span"), batch_starts.alias("starts"))
        .select("span", F.explode("starts").alias("start"))
    )
    batched = numbered.withColumn(
        "start", row_number - 1 - (row_number - 1) % batch_records
    )
    with_span = lookup_join(batched, spans, ["start"], "left").fillna(0, "span")
    renumbered = with_span.select(
        position, "span", (row_number - F.col("span")).alias("number")
    )
    return _write_span_batches(
        records.select("*", position), renumbered, ["position"], merged_records, path
    )


def _write_span_batches(
    records: DataFrame,
    numbered: DataFrame,
    join_keys: Sequence[str],
    batch_records: int,
    path: str,
) -> FolderLog:
    """Write ``records`` in batches; ``numbered`` maps each key to its ``span`` and ``number`` within it."""
    log = FolderLog(path, min(batch_records, BULK_SEGMENT_RECORDS))
    files_per_batch = batch_records // log.segment_records
    row_index = F.col("number") - 1
    slot_columns = {
        "batch": F.floor(row_index / (files_per_batch * log.segment_records)),
        "file": row_index % files_per_batch,
    }
    assignments = stage(numbered.withColumns(slot_columns).drop("number"))
    # Streams batch by file count, so pad each partial batch with files whose only row is skipped.
    partial_batches = (
        assignments.groupBy("span", "batch")
        .count()
        .where(F.col("count") < files_per_batch)
    )
    missing_files = F.explode(F.sequence("count", F.lit(files_per_batch - 1))).alias(
        "file"
    )
    fillers = partial_batches.select(
        "span", "batch", missing_files, F.lit("filler").alias("reason")
    )
    output_df = records.join(assignments, list(join_keys)).unionByName(
        fillers, allowMissingColumns=True
    )
    slot = F.concat_ws("_", "span", *slot_columns)
    output_df = output_df.withColumn("slot", slot).drop(
        "position", "span", *slot_columns
    )
    output_df.repartition("slot").write.option("maxRecordsPerFile", 0).partitionBy(
        "slot"
    ).parquet(path)

    spark = records.sparkSession
    folder = Folder(spark, path)
    slot_dirs = sorted(folder.names("slot=*"), key=_parse_slot_name)
    folder.date_in_order(
        [
            f"{slot_dir}/{name}"
            for slot_dir in slot_dirs
            for name in Folder(spark, f"{path}/{slot_dir}").names("part-*")
        ]
    )
    return log


def _parse_slot_name(name: str) -> list[int]:
    """Parse the span, batch and file numbers from a name such as ``slot=80719_0_12``."""
    return [int(number) for number in name.removeprefix("slot=").split("_")]


def _parse_part_file_name(name: str) -> tuple[int, int]:
    """Parse the task and file numbers from a name such as ``part-00003-<job>-c012.snappy.parquet``."""
    _, task_number, *_, file_counter = name.partition(".")[0].split("-")
    return int(task_number), int(file_counter.removeprefix("c"))
