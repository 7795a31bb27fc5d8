"""A chronological index of each user's pages, for paginated lookups without a full scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.ordered import group_sum, running_sum, scan_groups
from pagetide.schemas import PAGE_ORDER
from pagetide.serving.lookups import PAGE_SUMMARY_COLUMNS
from pagetide.sources.files import Folder

INDEX_SCHEMA = (
    "user_id bigint, page_number bigint, author_pages bigint, page_id bigint, title string, "
    "domain string, created_at timestamp_ntz"
)

_LAYOUT_FILE = "_layout.json"


def build_index(pages: DataFrame, path: str, num_buckets: int | None = None) -> None:
    """Number each user's pages and write them to a new folder.

    Users are hashed into ``num_buckets`` partitions (one per core by default) and sorted within
    each. A lookup lists a single partition and skips other users using Parquet statistics. A
    user with very many pages spans several files.
    """
    spark = pages.sparkSession
    num_buckets = num_buckets or spark.sparkContext.defaultParallelism
    one = F.lit(1)
    numbered = scan_groups(
        pages.select(
            _bucket_id(F.col("user_id"), num_buckets).alias("bucket"),
            "user_id",
            *PAGE_SUMMARY_COLUMNS,
        ),
        ["bucket", "user_id"],
        PAGE_ORDER,
        page_number=running_sum(one),
        author_pages=group_sum(one),
    )
    sorted_pages = numbered.sortWithinPartitions("bucket", "user_id", "page_number")
    sorted_pages.write.partitionBy("bucket").parquet(path)
    Folder(spark, path).create_json(_LAYOUT_FILE, {"buckets": num_buckets})


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the full index."""
    return _read(spark, path).drop("bucket")


def read_user_pages(
    spark: SparkSession,
    path: str,
    user_id: int,
    after: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Read a user's pages in order, starting after page number ``after``, up to ``limit`` if set."""
    num_buckets = Folder(spark, path).read_json(_LAYOUT_FILE)["buckets"]
    user_id_lit = F.lit(user_id).cast("bigint")
    page_number = F.col("page_number")
    in_range = (
        page_number > after
        if limit is None
        else page_number.between(after + 1, after + limit)
    )
    return (
        _read(spark, path)
        .where(F.col("bucket") == _bucket_id(user_id_lit, num_buckets))
        .where((F.col("user_id") == user_id_lit) & in_range)
        .drop("bucket")
        .orderBy(page_number)
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{INDEX_SCHEMA}, bucket bigint").parquet(path)


def _bucket_id(user_id: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(user_id), num_buckets)
