"""External tables, accessed through any Spark data source, such as the Cassandra connector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from pagetide.functions.clock import from_zoned, hour_of, timestamp_lit, to_zoned
from pagetide.operators.ranking import last_per_key
from pagetide.schemas import PAGE, PAGE_KEY, PAGE_ORDER
from pagetide.sources.files import Folder

VERSION_COLUMN = "write_version"

# (timestamp column, inclusive start, exclusive end)
TimeRange = tuple[str, datetime, datetime]


@dataclass(frozen=True)
class ExternalTable:
    """A keyed table that Spark reads and writes with the given ``format`` and ``options``.

    ``names`` maps internal column names to external ones where they differ. Values are cast to
    the external table's types.

    Set ``overwrites`` for stores such as Cassandra, where every append is an upsert with
    last-write-wins semantics. For append-only storage such as plain files, each upserted row gets
    a ``write_version`` column, and reads deduplicate by keeping the highest version per key.
    """

    format: str
    options: Mapping[str, str]
    names: Mapping[str, str] = field(default_factory=dict)
    overwrites: bool = False

    def read(
        self,
        spark: SparkSession,
        schema: str,
        key: Sequence[str],
        time_range: TimeRange | None = None,
    ) -> DataFrame:
        """Read the current rows as ``schema``. A ``time_range`` on a key column is pushed down."""
        source_schema = self._reader(spark).load().schema
        reader = self._reader(spark)
        if not self.overwrites and VERSION_COLUMN not in source_schema.names:
            reader = reader.schema(
                StructType(list(source_schema)).add(VERSION_COLUMN, StringType())
            )
        df = reader.load()
        if time_range:
            time_col = self._name(time_range[0])
            # Cast so that timestamps stored as strings are also compared chronologically.
            is_zoned = isinstance(source_schema[time_col].dataType, TimestampType)
            dtype = TimestampType() if is_zoned else TimestampNTZType()
            start, end = (
                _convert_for_write(timestamp_lit(bound), dtype)
                for bound in time_range[1:]
            )
            df = df.where(
                (df[time_col].cast(dtype) >= start) & (df[time_col].cast(dtype) < end)
            )
        columns = [
            _convert_for_read(df, self._name(column.name))
            .cast(column.dataType)
            .alias(column.name)
            for column in StructType.fromDDL(schema)
        ]
        if self.overwrites:
            return df.select(columns)
        return last_per_key(
            df.select(*columns, VERSION_COLUMN), key, [VERSION_COLUMN]
        ).drop(VERSION_COLUMN)

    def read_pages(
        self, spark: SparkSession, hour_range: tuple[datetime, datetime] | None = None
    ) -> DataFrame:
        """Read the table as pages, optionally within an hour-aligned ``[start, end)`` range."""
        if self._name("event_hour") in self._reader(spark).load().columns:
            return self.read(
                spark, PAGE, PAGE_KEY, hour_range and ("event_hour", *hour_range)
            )
        stored_schema = StructType.fromDDL(PAGE)[:-1].toDDL()
        pages = self.read(
            spark, stored_schema, PAGE_ORDER, hour_range and ("created_at", *hour_range)
        )
        return pages.withColumn("event_hour", hour_of(F.col("created_at")))

    def upsert(self, df: DataFrame, version_cols: Sequence[Column]) -> None:
        """Idempotently upsert rows with unique keys into the existing table.

        ``version_cols`` are integer columns that order writes to the same key; the highest wins.
        """
        target_schema = self._reader(df.sparkSession).load().schema
        internal_names = {self._name(name): name for name in df.columns}
        columns = [
            _convert_for_write(
                F.col(internal_names[column.name]), column.dataType
            ).alias(column.name)
            for column in target_schema
            if column.name in internal_names
        ]
        if not self.overwrites:
            columns.append(
                F.concat(*map(_to_sortable_hex, version_cols)).alias(VERSION_COLUMN)
            )
        self._write(df.select(columns))

    def append(self, df: DataFrame) -> None:
        """Append rows to a table that need not exist, converting TIMESTAMP_NTZ to TIMESTAMP."""
        ntz_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
        zoned_df = df.withColumns({name: to_zoned(F.col(name)) for name in ntz_cols})
        self._write(zoned_df.toDF(*map(self._name, df.columns)))

    def _name(self, internal_name: str) -> str:
        return self.names.get(internal_name, internal_name)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.format).options(**self.options)

    def _write(self, df: DataFrame) -> None:
        writer = df.write.format(self.format).options(**self.options).mode("append")
        # Match the existing partitioning, as readers ignore files outside partition directories.
        if path := self.options.get("path"):
            writer = writer.partitionBy(
                *Folder(df.sparkSession, path).partition_columns()
            )
        writer.save()


def _convert_for_read(df: DataFrame, name: str) -> Column:
    is_zoned = isinstance(df.schema[name].dataType, TimestampType)
    return from_zoned(df[name]) if is_zoned else df[name]


def _convert_for_write(value: Column, dtype: DataType) -> Column:
    return to_zoned(value) if isinstance(dtype, TimestampType) else value.cast(dtype)


def _to_sortable_hex(number: Column) -> Column:
    """Encode a signed 64-bit integer as 16 hex digits, preserving numeric sort order."""
    return F.lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")
