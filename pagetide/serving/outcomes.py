"""Classify request outcomes and find requests that arrive before their report is ready."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import epoch_hours, hour_of
from pagetide.operators.joins import lookup_join
from pagetide.operators.ranking import first_per_key
from pagetide.plans.lineage import materialize
from pagetide.reports.windows import (
    with_window_bounds,
    with_due_window,
    explode_windows,
)
from pagetide.schemas import WINDOW_BOUNDS
from pagetide.serving.bulk import active_users
from pagetide.serving.lookups import LOOKUP_ARGUMENTS
from pagetide.serving.required_fields import REQUIRED_COLUMNS, any_null
from pagetide.serving.responses import select_top_users
from pagetide.store.pages import get_current_pages, has_site

REPORT_ENDPOINTS = ("hourly_stats", "bot_stats", "top_users")

# Required request arguments for each endpoint.
ENDPOINT_ARGUMENTS = dict.fromkeys(REPORT_ENDPOINTS, ()) | LOOKUP_ARGUMENTS


def classify_requests(
    requests: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each request's ``outcome``, given the ``tables`` listed in ``REQUIRED_COLUMNS``.

    ``invalid``: the endpoint is unknown or an argument is missing. ``not_found``: the response is
    empty, i.e. no page, domain, user or report row matches. ``broken``: the response has a null in
    a required field, so a typed client would reject it; the domain list counts as broken if any
    page has a null domain. Otherwise ``ok``.
    """
    endpoint = F.col("endpoint")
    validity_checks = [
        (endpoint == name) & ~any_null(args)
        for name, args in ENDPOINT_ARGUMENTS.items()
    ]
    lookup_key = F.coalesce(
        *(F.when(endpoint == name, _lookup_key(name)) for name in ENDPOINT_ARGUMENTS)
    )
    keyed_requests = with_due_window(requests, "requested_at").select(
        "request_id",
        endpoint,
        lookup_key.alias("subject"),
        F.array_contains(F.array(*validity_checks), True)
        .eqNullSafe(True)
        .alias("is_valid"),
    )
    outcome = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.isnull("is_broken"), "not_found")
        .when(F.col("is_broken"), "broken")
        .otherwise("ok")
    )
    null_checks = _check_response_nulls(requests, tables)
    joined = lookup_join(
        keyed_requests.distinct(),
        null_checks,
        ["endpoint", "subject"],
        "left",
        stored=keyed_requests,
    )
    return joined.select("request_id", endpoint, outcome.alias("outcome"))


def find_early_requests(requests: DataFrame, triggers: DataFrame) -> DataFrame:
    """Return each requested window's first run time and its total and early report request counts.

    An early request arrives before the first run, so it gets empty bot and top users reports.
    If a window was never reported, all of its requests are early.
    """
    first_runs = (
        with_due_window(triggers, "fired_at")
        .groupBy("time_start")
        .agg(F.min("fired_at").alias("first_run_at"))
    )
    report_requests = requests.where(F.col("endpoint").isin(*REPORT_ENDPOINTS))
    report_requests = with_due_window(
        report_requests.select("request_id", "requested_at").distinct(), "requested_at"
    )
    is_early = F.isnull("first_run_at") | (
        F.col("requested_at") < F.col("first_run_at")
    )
    return (
        lookup_join(report_requests, first_runs, ["time_start"], "left")
        .groupBy(*WINDOW_BOUNDS, "first_run_at")
        .agg(
            F.count("*").alias("requests"), F.count_if(is_early).alias("early_requests")
        )
    )


def _lookup_key(endpoint: str) -> Column:
    """Build the string join key that matches an endpoint's requests to its response rows."""
    if endpoint in REPORT_ENDPOINTS:
        return _window_number().cast("string")
    return F.concat_ws("/", *ENDPOINT_ARGUMENTS[endpoint])


def _check_response_nulls(
    requests: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Flag nulls in required fields for each endpoint and lookup key with a non-empty response."""

    def prepare_report_check(
        table: str, df: DataFrame
    ) -> tuple[DataFrame, Sequence[str]]:
        return _filter_aligned_windows(df), REQUIRED_COLUMNS[table]

    writes = tables["page_rows"]
    # Only the presence of a title matters, so replace it with a flag to avoid shuffling the text.
    pages = get_current_pages(
        writes.withColumn("title", F.when(F.isnotnull("title"), True))
    )
    pages = materialize(pages.select("user_id", "domain", "title"))
    earliest_pages = first_per_key(
        writes, ["page_id"], ["created_at", F.desc("write_id")]
    )
    hourly_stats = explode_windows(tables["stored_hourly_stats"], "hour_bucket")
    check_inputs = {
        "hourly_stats": prepare_report_check("stored_hourly_stats", hourly_stats),
        "bot_stats": prepare_report_check(
            "stored_bot_stats", tables["stored_bot_stats"]
        ),
        "top_users": prepare_report_check(
            "stored_top_users", select_top_users(tables["stored_top_users"])
        ),
        "domains": (pages, ["domain"]),
        "pages_by_user": (pages, ["domain", "title"]),
        "domain_count": (pages.where(has_site()), []),
        "page_detail": (earliest_pages, REQUIRED_COLUMNS["page_rows"]),
        "active_users": (
            active_users(requests.where("endpoint = 'active_users'"), writes),
            [],
        ),
    }
    null_checks = (
        df.groupBy(
            F.lit(endpoint).alias("endpoint"), _lookup_key(endpoint).alias("subject")
        ).agg(F.bool_or(any_null(required_columns)).alias("is_broken"))
        for endpoint, (df, required_columns) in check_inputs.items()
    )
    return reduce(DataFrame.union, null_checks)


def _filter_aligned_windows(df: DataFrame) -> DataFrame:
    """Keep rows whose bounds match a report window, since other rows are never served."""
    bounds = F.struct(*WINDOW_BOUNDS)
    aligned = with_window_bounds(
        df.withColumn("stored", bounds), hour_of(F.col("time_start"))
    )
    return aligned.where(F.col("stored") == bounds)


def _window_number() -> Column:
    return epoch_hours(F.col("time_start"))
