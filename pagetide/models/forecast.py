"""Forecast each domain's hourly page counts for one day."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.clock import epoch_hours, hours, timestamp_lit
from pagetide.models.quality import Metrics, save_metrics
from pagetide.plans.lineage import materialize
from pagetide.reports.definitions import hourly_stats

HOURS_PER_DAY = 24


def forecast_and_report(pages: DataFrame, day: date, output_dir: str) -> DataFrame:
    """Forecast ``day`` and save the model and naive baseline errors to a new directory."""
    forecast = materialize(forecast_day(pages, day))
    save_metrics(pages.sparkSession, output_dir, compute_squared_errors(forecast))
    return forecast


def forecast_day(
    pages: DataFrame,
    day: date,
    half_life_days: float = 28.0,
    prior_pages: float = 20_000.0,
) -> DataFrame:
    """Return forecast, baseline and actual page counts per known domain and hour of ``day``.

    The forecast is the domain's mean daily page count times its share for that hour of the day.
    Page creation is bursty, so a single domain's hourly profile is noisy. It is smoothed towards
    the global profile, using ``prior_pages`` as the pseudo-count. All days before ``day`` are
    used for training, with weights that halve every ``half_life_days``. The naive baseline is
    the count for the same hour of the previous day.
    """
    day_start = timestamp_lit(datetime.combine(day, time.min))
    age_hours = epoch_hours(day_start) - epoch_hours(F.col("hour_bucket"))
    counts = materialize(
        hourly_stats(
            pages.where(F.col("event_hour") < day_start + hours(HOURS_PER_DAY))
        ).select(
            "domain",
            "page_count",
            F.pmod(-age_hours, HOURS_PER_DAY).alias("hour"),
            F.ceil(age_hours / HOURS_PER_DAY).alias("days_back"),
        )
    )
    counts = counts.withColumn(
        "weight", F.pow(0.5, F.col("days_back") / half_life_days)
    )
    counts = counts.withColumn("weighted", F.col("weight") * F.col("page_count"))
    is_history = F.col("days_back") >= 1
    history = counts.where(is_history)

    def sum_pages_if(condition: Column, count_col: str = "page_count") -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    observed = counts.groupBy("domain", "hour").agg(
        sum_pages_if(F.col("days_back") == 0).alias("actual_pages"),
        sum_pages_if(F.col("days_back") == 1).alias("naive_pages"),
        sum_pages_if(is_history, "weighted").alias("learnt"),
    )
    domain_hour_grid = (
        history.select("domain")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))))
    )
    domain_pages = F.sum("learnt").over(Window.partitionBy("domain"))
    global_share = F.try_divide(
        F.sum("learnt").over(Window.partitionBy("hour")),
        history.agg(F.sum("weighted")).scalar(),
    )
    smoothed_share = (F.col("learnt") + prior_pages * global_share) / (
        domain_pages + prior_pages
    )
    forecast = (
        F.try_divide(domain_pages, _effective_history_days(history)) * smoothed_share
    )
    return (
        domain_hour_grid.join(observed, ["domain", "hour"], "left")
        .fillna(0)
        .select(
            "domain",
            (day_start + hours(F.col("hour"))).alias("hour_bucket"),
            "actual_pages",
            "naive_pages",
            F.coalesce(forecast, F.lit(0.0)).alias("forecast_pages"),
        )
    )


def compute_squared_errors(forecast: DataFrame) -> Metrics:
    """Return the sum of squared errors for the model and for the naive baseline."""
    pred_cols = {"model_error": "forecast_pages", "naive_error": "naive_pages"}
    sums = (
        F.sum((F.col(v) - F.col("actual_pages")) ** 2).alias(k)
        for k, v in pred_cols.items()
    )
    return forecast.agg(*sums).first().asDict()


def _effective_history_days(history: DataFrame) -> Column:
    """Return the effective number of days in the history, weighted by recency and volume.

    Days before the feed started, or with only a few imported pages, contribute almost nothing.
    """
    daily = history.groupBy("days_back", "weight").agg(
        F.sum("page_count").alias("pages")
    )
    weighted = F.col("weight") * F.col("pages")
    return daily.agg(
        F.try_divide(F.sum(weighted) ** 2, F.sum(weighted * F.col("pages")))
    ).scalar()
