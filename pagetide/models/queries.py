"""Train the models on a directory of input tables and return their predictions.

Each run saves its model and evaluation metrics to its own directory and logs the path.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pagetide.models.bots import train_and_score
from pagetide.models.forecast import forecast_and_report
from pagetide.models.segments import fit_and_assign
from pagetide.session import new_work_folder
from pagetide.store.pages import read_pages

DEFAULT_FORECAST_DAY = date(2025, 4, 1)


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's label, train/test split and bot score."""
    return train_and_score(
        read_pages(spark, data_dir), new_work_folder(spark, "bot-classifier")
    )


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's profile and segment, from 0 (least active) to 4 (most active)."""
    return fit_and_assign(
        read_pages(spark, data_dir), new_work_folder(spark, "segments")
    )


def domain_volume_forecast(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_FORECAST_DAY
) -> DataFrame:
    """Return each domain's hourly forecast for ``day``, with actuals and the naive baseline."""
    return forecast_and_report(
        read_pages(spark, data_dir), day, new_work_folder(spark, "forecast")
    )
