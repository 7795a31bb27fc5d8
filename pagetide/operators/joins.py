"""Lookup joins for the common case where the larger side is skewed towards a few keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from pagetide.operators.skew import estimate_tasks_per_key
from pagetide.plans.lineage import materialize
from pagetide.plans.names import unique_column_name

BROADCAST_SETTING = "spark.pagetide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16
_FIXED_WIDTH = NumericType | TimestampType | TimestampNTZType


class LookupTable:
    """A table with few rows per key, whose size is estimated once to choose a join strategy.

    It is broadcast if it fits within ``spark.pagetide.broadcastBytes``. Otherwise both sides
    are shuffled, and skewed keys are salted across several tasks.
    """

    def __init__(self, rows: DataFrame):
        """``rows`` is read more than once, so it should be a stored table or materialized."""
        limit = int(
            rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.rows = rows
        self.size = _estimate_size_bytes(rows)
        self.is_small = self.size <= limit

    def join_to(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        stored: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` to this table with an inner, left, left semi or left anti join.

        See :func:`salted_join` for ``stored``.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined as {how!r}")
        if self.is_small:
            return facts.join(F.broadcast(self.rows), list(on), how)
        return salted_join(facts, self.rows, on, how, stored)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Materialize ``lookup`` and join it to ``facts`` as a :class:`LookupTable`."""
    return LookupTable(materialize(lookup)).join_to(facts, on, how, stored)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting skewed keys and replicating their lookup rows.

    Skew detection takes an extra pass over ``facts``. If that is expensive to compute, pass its
    stored source table as ``stored``. Only a few keys can be skewed, so the lookup barely grows.
    """
    n_salts = estimate_tasks_per_key(facts if stored is None else stored, on)
    if n_salts is None:
        return facts.join(lookup.hint("merge"), list(on), how)
    # Hashing numeric and timestamp columns spreads a key confined to one input partition, and
    # hashing the partition ID spreads duplicate rows. Both are stable across task retries.
    cols = [
        _quoted_column(field)
        for field in facts.schema
        if isinstance(field.dataType, _FIXED_WIDTH)
    ]
    salt_col = unique_column_name("salt", facts, lookup)
    salted = facts.withColumn(
        salt_col, F.pmod(F.xxhash64(F.spark_partition_id(), *cols), n_salts)
    )
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, salt_col], how).drop(salt_col)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows``, which can far exceed its compressed file size."""
    sizes = (
        _estimate_value_bytes(_quoted_column(field), field.dataType)
        for field in rows.schema
    )
    return rows.agg(F.sum(sum(sizes))).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(_BYTES_PER_FIELD).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return base_size + F.zeroifnull(F.octet_length(value))
        case ArrayType() if isinstance(data_type.elementType, _FIXED_WIDTH):
            return base_size * (1 + F.zeroifnull(F.array_size(value)))
        case ArrayType() | MapType() | StructType():
            return base_size + F.zeroifnull(F.octet_length(value.cast("string")))
    return base_size


def _quoted_column(field: StructField) -> Column:
    return F.col(f"`{field.name.replace('`', '``')}`")
