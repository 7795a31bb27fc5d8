"""Entry points that serve all read requests in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.plans.lineage import materialize
from pagetide.serving import bulk, lookup_responses, lookups, outcomes, responses
from pagetide.serving.page_index import build_index, read_index
from pagetide.serving.required_fields import REQUIRED_COLUMNS, count_null_violations
from pagetide.session import new_work_folder
from pagetide.sources.inputs import read_table
from pagetide.store.pages import read_pages


def serve_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly report response for each requested window and return the hourly rows."""
    windows = materialize(
        responses.get_requested_windows(_read_requests(spark, data_dir, "hourly_stats"))
    )
    hourly_stats = read_table(spark, data_dir, "stored_hourly_stats")
    report = materialize(responses.build_hourly_report(windows, hourly_stats))
    bodies = responses.build_hourly_responses(windows, report)
    responses.write_responses(bodies, new_work_folder(spark, "hourly-responses"))
    return report


def serve_bot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bot report response for each requested window and return the report."""
    windows = responses.get_requested_windows(
        _read_requests(spark, data_dir, "bot_stats")
    )
    bot_stats = read_table(spark, data_dir, "stored_bot_stats")
    report = materialize(responses.build_bot_report(windows, bot_stats))
    bodies = responses.build_window_responses(report, "statistics")
    responses.write_responses(bodies, new_work_folder(spark, "bot-responses"))
    return report


def serve_top_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top users report response for each requested window and return the report."""
    windows = responses.get_requested_windows(
        _read_requests(spark, data_dir, "top_users")
    )
    top_users = read_table(spark, data_dir, "stored_top_users")
    report = materialize(responses.build_top_users_report(windows, top_users))
    bodies = responses.build_window_responses(report, "top_users")
    responses.write_responses(bodies, new_work_folder(spark, "top-users-responses"))
    return report


def list_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every domain that has a stored page, in sorted order."""
    return lookups.get_domains(read_pages(spark, data_dir))


def pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages for each requested user."""
    requests = _read_requests(spark, data_dir, "pages_by_user")
    return bulk.get_pages_for_users(requests, read_table(spark, data_dir, "page_rows"))


def count_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count for each ``domain_count`` request."""
    requests = _read_requests(spark, data_dir, "domain_count")
    return bulk.count_pages_for_domains(
        requests, read_table(spark, data_dir, "page_rows")
    )


def count_domain_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count for each ``domain_count`` request as of its request time."""
    requests = _read_requests(spark, data_dir, "domain_count")
    return bulk.count_pages_for_domains_as_of(
        requests, read_table(spark, data_dir, "page_rows")
    )


def page_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the page by ID for each ``page_detail`` request."""
    requests = _read_requests(spark, data_dir, "page_detail")
    return bulk.get_page_details(requests, read_table(spark, data_dir, "page_rows"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who created pages in each requested time range, with their page counts."""
    requests = _read_requests(spark, data_dir, "active_users")
    return bulk.active_users(requests, read_table(spark, data_dir, "page_rows"))


def serve_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON body for each distinct requested lookup and return the results."""
    requests, writes = (
        read_table(spark, data_dir, name) for name in ("api_requests", "page_rows")
    )
    results = materialize(lookup_responses.resolve_lookups(requests, writes))
    lookup_responses.write_json_bodies(
        results, new_work_folder(spark, "lookup-responses")
    )
    return results


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current pages and report rows with a null in a required response field."""
    return count_null_violations(
        {name: read_table(spark, data_dir, name) for name in REQUIRED_COLUMNS}
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as ``invalid``, ``not_found``, ``broken`` or ``ok``."""
    tables = {name: read_table(spark, data_dir, name) for name in REQUIRED_COLUMNS}
    return outcomes.classify_requests(
        read_table(spark, data_dir, "api_requests"), tables
    )


def early_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report requests that arrived before each window's first report run."""
    requests = read_table(spark, data_dir, "api_requests")
    return outcomes.find_early_requests(
        requests, read_table(spark, data_dir, "report_triggers")
    )


def user_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the index of pages by user."""
    path = new_work_folder(spark, "page-index")
    build_index(read_pages(spark, data_dir), path)
    return read_index(spark, path)


def _read_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests").where(
        F.col("endpoint") == endpoint
    )
