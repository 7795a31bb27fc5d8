"""Cluster authors into segments by the volume, breadth and regularity of their activity."""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.plans.lineage import materialize
from pagetide.sources.files import Folder
from pagetide.store.pages import has_author

logger = logging.getLogger(__name__)

PROFILE_FEATURES = ("page_count", "domains", "active_hours", "bot_share")

_MODEL_FILE = "segments.json"
# A standard deviation below this is rounding error, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def fit_and_assign(pages: DataFrame, output_dir: str) -> DataFrame:
    """Fit a segmentation, save it to a new directory, and return author profiles with segments."""
    profiles = materialize(build_author_profiles(pages))
    segmentation = Segmentation.fit(profiles)
    segmentation.save(pages.sparkSession, output_dir)
    logger.info("%s: %s", output_dir, segmentation)
    return segmentation.assign(profiles)


def build_author_profiles(pages: DataFrame) -> DataFrame:
    """Return one row per author with the ``PROFILE_FEATURES`` columns."""
    # The collected sets are bounded by the number of domains and hours, regardless of page count.
    return (
        pages.where(has_author())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("page_count"),
            F.size(F.collect_set("domain")).cast("bigint").alias("domains"),
            F.size(F.collect_set("event_hour")).cast("bigint").alias("active_hours"),
            (F.count_if("is_bot") / F.count("*")).alias("bot_share"),
        )
    )


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters and cluster centres, the latter sorted by ascending activity."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, n_segments: int = 5, n_init: int = 2
    ) -> "Segmentation":
        """Run k-means with ``n_init`` different seeds and keep the lowest-cost model.

        Most authors share their profile with many others, so only distinct profiles are
        clustered, each weighted by its number of authors.
        """
        means, stddevs = profiles.agg(
            F.array(*(F.zeroifnull(F.avg(feature)) for feature in _feature_columns())),
            F.array(
                *(F.zeroifnull(F.stddev_pop(feature)) for feature in _feature_columns())
            ),
        ).first()
        features = array_to_vector(F.array(*cls(means, stddevs, []).scaled())).alias(
            "features"
        )
        points = materialize(
            profiles.groupBy(*PROFILE_FEATURES).count().select(features, "count")
        )
        if len(first_rows := points.take(n_segments + 1)) <= n_segments:
            centres = sorted(row.features.toArray().tolist() for row in first_rows)
            return cls(means, stddevs, centres or [[0.0] * len(PROFILE_FEATURES)])
        models = [
            KMeans(
                k=n_segments, weightCol="count", seed=seed, maxIter=40, tol=1e-3
            ).fit(points)
            for seed in range(n_init)
        ]
        best = min(models, key=lambda model: model.summary.trainingCost)
        return cls(
            means, stddevs, sorted(centre.tolist() for centre in best.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load the segmentation saved in the directory ``path``."""
        return cls(**Folder(spark, path).read_json(_MODEL_FILE))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the segmentation under ``path``, raising ``FileExistsError`` if one exists."""
        if not Folder(spark, path).create_json(_MODEL_FILE, asdict(self)):
            raise FileExistsError(f"{path} holds a segmentation already")

    def scaled(self) -> list[Column]:
        """Standardize the features to zero mean and unit variance; constant features become 0."""
        feature_stats = zip(
            _feature_columns(), self.means, self.deviations, strict=True
        )
        return [
            (
                (feature - mean) / stddev
                if stddev > _CONSTANT_FEATURE_TOLERANCE
                else F.lit(0.0)
            )
            for feature, mean, stddev in feature_stats
        ]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the nearest centre's index as ``segment``. Also works for unseen authors."""
        features = self.scaled()

        def squared_distance(centre: list[float]) -> Column:
            return sum((x - c) ** 2 for x, c in zip(features, centre, strict=True))

        distances = F.array(*map(squared_distance, self.centres))
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return profiles.withColumn("segment", nearest_index)


def _feature_columns() -> list[Column]:
    *count_cols, share_col = PROFILE_FEATURES
    return [*map(F.log1p, count_cols), F.col(share_col)]
