"""Reconcile the report tables against the source pages and against each other."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.clock import hours, timestamp_lit
from pagetide.reports.definitions import TOP_USERS_LIMIT, hourly_stats
from pagetide.reports.windows import DUE_AFTER_HOURS, GRACE_PERIOD_HOURS
from pagetide.schemas import PAGE_KEY, WINDOW_BOUNDS


def count_late_pages(writes: DataFrame) -> DataFrame:
    """Count the pages that arrived after each event hour's first and last report runs."""
    arrivals = writes.groupBy(*PAGE_KEY).agg(F.min("written_at").alias("arrival"))

    def count_arrivals_after(delay_hours: int) -> Column:
        return F.count_if(F.col("arrival") > F.col("event_hour") + hours(delay_hours))

    return arrivals.groupBy("event_hour").agg(
        F.count("*").alias("page_count"),
        count_arrivals_after(1 + GRACE_PERIOD_HOURS).alias("missed_first_run"),
        count_arrivals_after(DUE_AFTER_HOURS).alias("missed_all_runs"),
        F.max("arrival").alias("last_arrival"),
    )


def find_hourly_drift(pages: DataFrame, hourly: DataFrame) -> DataFrame:
    """Find missing, orphaned and stale rows by recomputing the hourly table's time range."""
    start, end = hourly.agg(F.min("hour_bucket"), F.max("hour_bucket")).first()
    in_range = (
        F.col("event_hour").between(timestamp_lit(start), timestamp_lit(end))
        if start
        else F.lit(False)
    )
    actual = hourly_stats(pages.where(in_range)).withColumnRenamed(
        "page_count", "recount"
    )
    status = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(F.col("recount").isNull(), "orphan")
        .when(~F.col("recount").eqNullSafe(F.col("page_count")), "stale")
    )
    return (
        hourly.withColumn("is_stored", F.lit(True))
        .join(actual, ["hour_bucket", "domain"], "full")
        .select(
            "hour_bucket",
            "domain",
            status.alias("status"),
            F.col("page_count").alias("stored_count"),
            F.zeroifnull("recount").alias("actual_count"),
        )
        .where(F.col("status").isNotNull())
    )


def find_inconsistencies(
    hourly: DataFrame, bots: DataFrame, top_users: DataFrame
) -> DataFrame:
    """Find partially written windows and invalid counts left by failed or repeated runs."""
    windows = (
        bots.select(*WINDOW_BOUNDS, "domain")
        .unionByName(
            top_users.select(*WINDOW_BOUNDS, "user_id"), allowMissingColumns=True
        )
        .groupBy(*WINDOW_BOUNDS)
        .agg(F.count("domain").alias("bot_rows"), F.count("user_id").alias("user_rows"))
    )
    findings = [
        _build_findings("top_users_missing", windows.where("user_rows = 0")),
        _build_findings("bots_missing", windows.where("bot_rows = 0")),
        _find_limit_violations(
            "too_many_users", windows, F.col("user_rows"), F.lit(TOP_USERS_LIMIT)
        ),
        _find_limit_violations(
            "bots_above_total",
            _with_site_total(bots, hourly),
            F.col("created_by_bots"),
            F.col("site_total"),
            "domain",
        ),
        _find_limit_violations(
            "titles_above_count",
            top_users,
            F.array_size("page_titles"),
            F.col("page_count"),
            "user_id",
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), findings
    )
    return combined.select(
        *WINDOW_BOUNDS, "finding", "domain", "user_id", "observed", "allowed"
    )


def with_upsert_origin(
    after: DataFrame, before: DataFrame, upserted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Mark each row of a table as ``inserted``, ``replaced`` or ``kept`` by an upsert."""
    origin = (
        F.when(F.col("_upserted").isNull(), "kept")
        .when(F.col("_before").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        after.join(
            before.select(*key, F.lit(True).alias("_before")).distinct(),
            list(key),
            "left",
        )
        .join(
            upserted.select(*key, F.lit(True).alias("_upserted")).distinct(),
            list(key),
            "left",
        )
        .select(*after.columns, origin.alias("origin"))
    )


def _with_site_total(bots: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add ``site_total``, the domain's total page count within each report window.

    Stored windows can have arbitrary bounds, so hours are joined by day and then matched by range.
    """
    days = F.sequence(F.to_date("time_start"), F.to_date("time_end"))
    in_window = F.expr("hour_bucket >= time_start AND hour_bucket < time_end")
    return (
        bots.withColumn("day", F.explode(days))
        .join(
            hourly.withColumn("day", F.to_date("hour_bucket")),
            ["day", "domain"],
            "left",
        )
        .groupBy(*WINDOW_BOUNDS, "domain", "created_by_bots")
        .agg(
            F.zeroifnull(F.sum(F.when(in_window, F.col("page_count")))).alias(
                "site_total"
            )
        )
    )


def _build_findings(name: str, df: DataFrame, *detail_cols: Column | str) -> DataFrame:
    return df.select(*WINDOW_BOUNDS, F.lit(name).alias("finding"), *detail_cols)


def _find_limit_violations(
    name: str, df: DataFrame, observed: Column, allowed: Column, *id_cols: str
) -> DataFrame:
    value_cols = observed.cast("bigint").alias("observed"), allowed.cast(
        "bigint"
    ).alias("allowed")
    return _build_findings(name, df.where(observed > allowed), *id_cols, *value_cols)
