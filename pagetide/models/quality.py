"""Save and load evaluation metrics in a model's output directory."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from pagetide.sources.files import Folder

logger = logging.getLogger(__name__)

Metrics = Mapping[str, float | None]

_METRICS_FILE = "quality.json"


def save_metrics(spark: SparkSession, output_dir: str, metrics: Metrics) -> None:
    """Log and save the metrics, raising ``FileExistsError`` if a metrics file already exists."""
    logger.info("%s: %s", output_dir, metrics)
    if not Folder(spark, output_dir).create_json(_METRICS_FILE, metrics):
        raise FileExistsError(f"{output_dir} holds the figures of an earlier run")


def load_metrics(spark: SparkSession, output_dir: str) -> Metrics:
    """Load the metrics saved in ``output_dir``."""
    return Folder(spark, output_dir).read_json(_METRICS_FILE)
