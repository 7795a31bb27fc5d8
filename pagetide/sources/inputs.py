"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.schemas import INPUT_TABLES

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table within a data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream. File order is not guaranteed."""
    return stream_files(
        spark, table_path(data_dir, table_name), INPUT_TABLES[table_name]
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options,
) -> DataFrame:
    """Read a Parquet file or a growing directory as a stream.

    Micro-batches are limited to ``files_per_batch`` files or, by default, to about one task's
    worth of bytes per core.
    """
    reader = spark.readStream.schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    parent, sep, name = path.rstrip("/").rpartition("/")
    # The file source rejects a single file path, but accepts a glob that matches only that file.
    return reader.parquet(
        f"{parent}{sep}{{{name}}}" if name.endswith(".parquet") else path
    )


def literal_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
