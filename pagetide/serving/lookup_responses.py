"""Build nested results and JSON bodies for the five lookup endpoints from a table of requests.

A list can span a third of the store, so lists are paginated into *parts* of up to 1,000 entries.
No task ever holds more than one part of a list in memory.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import format_time
from pagetide.operators.ordered import Scanner, run_with_skew_handling, running_sum
from pagetide.plans.lineage import materialize
from pagetide.schemas import PAGE_ORDER
from pagetide.serving import bulk
from pagetide.serving.lookups import (
    LOOKUP_ARGUMENTS,
    PAGE_DETAIL_COLUMNS,
    PAGE_SUMMARY_COLUMNS,
)
from pagetide.serving.required_fields import any_null
from pagetide.store.pages import get_current_pages, has_site

MAX_ENTRIES_PER_PART = 1000
NOT_FOUND_BODY = '{"detail": "Page not found"}'

_ARGUMENT_COLUMNS = [name for names in LOOKUP_ARGUMENTS.values() for name in names]
_LOOKUP_KEY = ("endpoint", *_ARGUMENT_COLUMNS, "part_number")


def resolve_lookups(
    requests: DataFrame, writes: DataFrame, entries_per_part: int = MAX_ENTRIES_PER_PART
) -> DataFrame:
    """Return one row per distinct lookup and ``part_number``, with a result column per endpoint.

    Requests with a missing argument are dropped. An empty list still produces one part.
    """
    lookups = materialize(_distinct_lookups(requests))
    page_columns = (*PAGE_SUMMARY_COLUMNS, "event_hour", "user_id", "user_name")
    current_pages = materialize(get_current_pages(writes).select(*page_columns))
    domain_counts = current_pages.where(has_site()).groupBy("domain").count()
    domain_counts = materialize(domain_counts.withColumnRenamed("count", "page_count"))

    def lookups_for(endpoint: str) -> DataFrame:
        endpoint_lookups = lookups.where(F.col("endpoint") == endpoint)
        return endpoint_lookups.select("endpoint", *LOOKUP_ARGUMENTS[endpoint])

    def build_list_parts(
        endpoint: str,
        output_col: str,
        df: DataFrame,
        order_by: Sequence[str],
        entry: Column,
    ) -> DataFrame:
        """Paginate an endpoint's lists. ``df`` must only contain rows for requested lookups."""
        keys = list(LOOKUP_ARGUMENTS[endpoint]) or ["endpoint"]
        df = df.withColumns({"endpoint": F.lit(endpoint), "entry": entry})
        # Add a placeholder row per lookup so that an empty list still produces a part.
        df = df.unionByName(lookups_for(endpoint), allowMissingColumns=True)
        parts = _paginate_entries(df, keys, order_by, entries_per_part)
        return parts.withColumn("endpoint", F.lit(endpoint)).withColumnRenamed(
            "entries", output_col
        )

    domains = domain_counts.where(lookups_for("domains").exists())
    pages = materialize(
        bulk.get_pages_for_users(lookups_for("pages_by_user"), writes, current_pages)
    )
    users = materialize(
        bulk.active_users(lookups_for("active_users"), writes, current_pages)
    )
    user_struct = F.struct("user_id", "user_name", "page_count")
    details = bulk.get_earliest_pages(lookups_for("page_detail"), writes)
    details = details.select(
        "page_id", _page_struct("page_id", *PAGE_DETAIL_COLUMNS).alias("detail")
    )
    results = (
        build_list_parts("domains", "domains", domains, ["domain"], F.col("domain")),
        build_list_parts(
            "pages_by_user",
            "pages",
            pages,
            PAGE_ORDER,
            _page_struct(*PAGE_SUMMARY_COLUMNS),
        ),
        lookups_for("domain_count")
        .join(domain_counts, "domain", "left")
        .fillna(0, "page_count"),
        lookups_for("page_detail").join(details, "page_id", "left"),
        build_list_parts("active_users", "users", users, ["user_id"], user_struct),
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
    result_columns = ("domains", "pages", "page_count", "detail", "users")
    return combined.fillna(1, "part_number").select(*_LOOKUP_KEY, *result_columns)


def build_json_bodies(results: DataFrame) -> DataFrame:
    """Serialize each lookup part to a ``body`` holding a bare JSON array, number or object."""

    def to_json(value: Column) -> Column:
        return F.to_json(value, {"ignoreNullFields": "false"})

    def format_page_timestamp(page: Column) -> Column:
        return page.withField("timestamp", format_time(page["timestamp"]))

    body = F.coalesce(
        to_json(F.col("domains")),
        to_json(F.transform("pages", format_page_timestamp)),
        F.col("page_count").cast("string"),
        to_json(F.col("users")),
        to_json(format_page_timestamp(F.col("detail"))),
        F.lit(NOT_FOUND_BODY),
    )
    return results.select(*_LOOKUP_KEY, body.alias("body"))


def write_json_bodies(results: DataFrame, folder: str) -> None:
    """Write :func:`build_json_bodies` output to a new folder as JSON Lines, partitioned by endpoint."""
    writer = build_json_bodies(results).write.option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.partitionBy("endpoint").json(folder)


def _distinct_lookups(requests: DataFrame) -> DataFrame:
    """Deduplicate valid requests by endpoint and arguments, ignoring other endpoints' arguments."""
    endpoint = F.col("endpoint")
    validity_checks = [
        (endpoint == name) & ~any_null(args) for name, args in LOOKUP_ARGUMENTS.items()
    ]
    arguments = (
        F.when(endpoint == name, F.col(argument)).alias(argument)
        for name, args in LOOKUP_ARGUMENTS.items()
        for argument in args
    )
    return (
        requests.where(reduce(or_, validity_checks))
        .select(endpoint, *arguments)
        .distinct()
    )


def _paginate_entries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], part_size: int
) -> DataFrame:
    """Collect the ``entry`` values of stored rows into ``entries`` arrays of at most ``part_size``.

    Null entries are skipped. Non-skewed keys are numbered and aggregated in the same task.
    """
    has_entry = F.isnotnull("entry")
    part_number = F.greatest(F.ceil(F.col("place") / part_size), F.lit(1)).alias(
        "part_number"
    )
    entries = F.sort_array(
        F.collect_list(F.when(has_entry, F.struct("place", "entry")))
    )["entry"]

    def collect_parts(subset: DataFrame, scan: Scanner) -> DataFrame:
        numbered = scan(
            subset, keys, order_by, place=running_sum(has_entry.cast("int"))
        )
        return numbered.groupBy(*keys, part_number).agg(entries.alias("entries"))

    return run_with_skew_handling(
        df.select(*keys, *order_by, "entry"), keys, collect_parts, has_copies=False
    )


def _page_struct(*names: str) -> Column:
    return F.struct(
        *(F.col(name).alias(name.replace("created_at", "timestamp")) for name in names)
    )
