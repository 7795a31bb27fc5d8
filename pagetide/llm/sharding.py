"""Assign documents to size-limited shards using extendible hashing (Fagin et al., 1979).

A shard contains all documents with a given hash prefix. Starting from a single shard, only shards
over the limit are split, on the next hash bit. Assignment is therefore independent of input order,
and as the corpus grows, shards split but documents never move between them.
The implementation uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.joins import LookupTable
from pagetide.plans.lineage import stage
from pagetide.plans.names import unique_column_name

_HASH_BITS = 62
# A directory has about 2 ** 3 slots per shard, so that few buckets need a deeper directory.
_SPARE_BITS = 3
_OUTPUT_COLUMNS = ("shard_id", "shard_depth", "shard_bytes", "oversized")
_TEMP_COLUMNS = ("hash", "slot", "entry", "shard")


def assign_shards(docs: DataFrame, limit_bytes: int, seed: int = 0) -> DataFrame:
    """Add ``shard_id``, ``shard_depth``, ``shard_bytes`` and ``oversized``.

    In binary, the id is a 1 followed by the shard's ``shard_depth``-bit hash prefix. Sizes are in
    UTF-8 bytes of text, with null counting as zero. Every shard is within ``limit_bytes`` unless it
    holds a single text that exceeds the limit, in which case it is marked ``oversized``.

    The hash covers id and text, so duplicate rows share a shard as long as they fit in one.
    Otherwise each duplicate is salted with a sequence number, which spreads them across shards.
    """
    if limit_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    hash_col, slot_col, entry_col, shard_col = (
        unique_column_name(name, docs) for name in _TEMP_COLUMNS
    )
    df = docs.drop(*_OUTPUT_COLUMNS).withColumn(hash_col, _row_hash(seed))
    df, sizes = _salt_hot_keys(df, hash_col, limit_bytes)

    df = df.withColumn(shard_col, F.lit(None))
    for depth, directory in _build_shard_directories(sizes, limit_bytes):
        df = df.withColumn(slot_col, F.shiftright(hash_col, _HASH_BITS - depth))
        df = LookupTable(directory.toDF(slot_col, entry_col)).join_to(
            df, [slot_col], "left"
        )
        df = df.withColumn(shard_col, F.coalesce(shard_col, entry_col)).drop(
            slot_col, entry_col
        )
    return df.select("*", f"{shard_col}.*").drop(shard_col, hash_col)


def sort_by_shard(sharded: DataFrame, seed: int = 0) -> DataFrame:
    """Co-locate each shard's rows, in a seeded pseudorandom order that also scatters duplicates."""
    sort_col = unique_column_name("turn", sharded)
    df = sharded.repartition("shard_id").withColumn(sort_col, _row_hash(seed))
    duplicate_number = F.row_number().over(
        Window.partitionBy("shard_id", sort_col).orderBy(sort_col)
    )
    df = df.withColumn(sort_col, _hash(sort_col, duplicate_number))
    return df.sortWithinPartitions("shard_id", sort_col).drop(sort_col)


def write_shards(sharded: DataFrame, path: str, seed: int = 0) -> None:
    """Write one Parquet file per shard, in ``shard_id=N`` directories under a new ``path``."""
    sort_by_shard(sharded, seed).write.partitionBy("shard_id").parquet(path)


def _hash(*cols: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - _HASH_BITS)


def _row_hash(seed: int) -> Column:
    return _hash(F.lit(seed), "doc_id", "text")


def _salt_hot_keys(
    df: DataFrame, hash_col: str, limit_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with hot keys salted, and each row's materialised ``hash`` and ``bytes``.

    A key is hot if its duplicate rows exceed the limit, so there are fewer hot keys than shards.
    """
    size = F.zeroifnull(F.octet_length("text")).cast("bigint").alias("bytes")
    sizes = stage(df.select(hash_col, size))
    totals = sizes.groupBy(hash_col).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
    )
    hot_keys = LookupTable(
        stage(totals.where(f"rows > 1 AND bytes > {limit_bytes}").select(hash_col))
    )
    if hot_keys.size:
        salted = _salt_duplicates(
            hot_keys.join_to(df, [hash_col], "left_semi", sizes), hash_col
        )
        df = hot_keys.join_to(df, [hash_col], "left_anti", sizes).unionByName(salted)
        sizes = hot_keys.join_to(sizes, [hash_col], "left_anti").union(
            salted.select(hash_col, size)
        )
    return df, sizes.withColumnRenamed(hash_col, "hash")


def _salt_duplicates(duplicates: DataFrame, hash_col: str) -> DataFrame:
    """Salt each duplicate's hash with a sequence number that continues across partitions."""
    partition_col, offset_col = (
        unique_column_name(name, duplicates) for name in ("task", "before")
    )
    duplicates = stage(duplicates.withColumn(partition_col, F.spark_partition_id()))
    offset = F.sum("count").over(
        Window.partitionBy(hash_col).orderBy(partition_col)
    ) - F.col("count")
    offsets = (
        duplicates.groupBy(hash_col, partition_col)
        .count()
        .select(hash_col, partition_col, offset.alias(offset_col))
    )
    salt = F.col(offset_col) + F.row_number().over(
        Window.partitionBy(hash_col, partition_col).orderBy(partition_col)
    )
    with_offsets = duplicates.join(offsets.hint("merge"), [hash_col, partition_col])
    return stage(
        with_offsets.withColumn(hash_col, _hash(hash_col, salt)).drop(
            partition_col, offset_col
        )
    )


def _build_shard_directories(
    sizes: DataFrame, limit_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Return ``(depth, directory)`` pairs, each mapping hash prefixes of that depth to shards.

    A slot whose bucket must split further has a null shard. The next directory covers only those
    slots, so one deep split does not double the whole directory.
    """
    directories, prev_depth = [], -1
    largest_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    while largest_bytes is not None:
        # The depth at least doubles, so even hashes differing only in the last bit take few passes.
        depth = max(
            prev_depth + (largest_bytes // limit_bytes).bit_length() + _SPARE_BITS,
            2 * prev_depth,
        )
        depth = min(depth, _HASH_BITS)
        sizes = sizes.withColumn("slot", F.shiftright("hash", _HASH_BITS - depth))
        directory = stage(_split_buckets(sizes, prev_depth + 1, depth, limit_bytes))
        directories.append((depth, directory.select("slot", "shard")))
        unassigned = directory.where("shard IS NULL")
        largest_bytes = unassigned.agg(F.max("bytes")).first()[0]
        prev_depth = depth
        sizes = sizes.join(unassigned.select("slot"), "slot", "left_semi")
    return directories


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, limit_bytes: int
) -> DataFrame:
    """Map each slot to its shallowest enclosing bucket that fits the limit or cannot be split."""
    agg_exprs = (
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    with_bounds = sizes.withColumns({"low": F.col("hash"), "high": F.col("hash")})
    slots = stage(with_bounds.groupBy("slot").agg(*agg_exprs))
    prefixes = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    prefixes = prefixes.withColumn(
        "id", F.expr(f"shiftright(slot + {1 << max_depth}L, {max_depth} - depth)")
    )
    within_limit = F.col("bytes") <= limit_bytes
    fields = (F.col("id"), F.col("depth"), F.col("bytes"), ~within_limit)
    shard = F.struct(
        *(
            field.alias(name)
            for field, name in zip(fields, _OUTPUT_COLUMNS, strict=True)
        )
    )
    candidate_shards = (
        prefixes.groupBy("id", "depth")
        .agg(*agg_exprs)
        .where(within_limit | (F.col("low") == F.col("high")))
        .select("id", shard.alias("shard"))
    )
    by_slot = prefixes.join(candidate_shards, "id", "left").groupBy("slot", "bytes")
    return by_slot.agg(F.min("shard").alias("shard"))
