"""Train a classifier on authors' bot flags to detect unflagged bots."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions import titles
from pagetide.functions.clock import MICROS_PER_SECOND, micros_between
from pagetide.models.quality import Metrics, save_metrics
from pagetide.plans.lineage import materialize
from pagetide.store.pages import has_author

# Hold out one in five authors, selected by user ID, for evaluation.
HOLDOUT_MODULUS = 5

FEATURES = (
    "pages",
    "sittings",
    "busiest_sitting",
    "seconds_per_page",
    "lone_page_share",
    "hours_of_day",
    "sites",
    "numbered_share",
    "namespace_share",
    "title_length",
)


def train_and_score(pages: DataFrame, output_dir: str) -> DataFrame:
    """Train a model, save it and its metrics to a new directory, and score every author."""
    authors = materialize(build_author_features(pages))
    model = train(authors)
    model.save(model_path(output_dir))
    scores = score_authors(model, authors)
    save_metrics(pages.sparkSession, output_dir, evaluate_holdout(scores))
    return scores


def model_path(output_dir: str) -> str:
    """Return the path of the trained ``PipelineModel`` under ``output_dir``."""
    return f"{output_dir}/model"


def build_author_features(pages: DataFrame) -> DataFrame:
    """Return one row per author with ``bot_label``, ``data_split`` and the ``FEATURES`` columns.

    A *sitting* in the feature names is an hourly session: an author's activity on one domain
    within one clock hour. Bot flags, user IDs and user names are not used as features.
    """
    title = F.col("title")
    duration_seconds = (
        micros_between(F.min("created_at"), F.max("created_at")) / MICROS_PER_SECOND
    )
    hourly_sessions = (
        pages.where(has_author())
        .groupBy("user_id", "domain", "event_hour")
        .agg(
            F.bool_or("is_bot").alias("flagged"),
            F.count("*").alias("pages"),
            duration_seconds.alias("span"),
            F.count_if(title.rlike(titles.NUMBER_PATTERN)).alias("numbered"),
            F.count_if(title.rlike(titles.NAMESPACE_PATTERN)).alias("in_namespace"),
            F.sum(F.length(title)).alias("letters"),
        )
    )

    def mean_per_page(total: Column) -> Column:
        return F.coalesce(total / F.sum("pages"), F.lit(0.0))

    features = {
        "pages": F.log(F.sum("pages")),
        "sittings": F.log(F.count("*")),
        "busiest_sitting": F.log(F.max("pages")),
        "seconds_per_page": F.log1p(mean_per_page(F.sum("span"))),
        "lone_page_share": mean_per_page(F.count_if(F.col("pages") == 1)),
        "hours_of_day": F.log(F.size(F.collect_set(F.hour("event_hour")))),
        "sites": F.log1p(F.size(F.collect_set("domain"))),
        "numbered_share": mean_per_page(F.sum("numbered")),
        "namespace_share": mean_per_page(F.sum("in_namespace")),
        "title_length": F.log1p(mean_per_page(F.sum("letters"))),
    }
    is_holdout = F.col("user_id") % HOLDOUT_MODULUS == 0
    return (
        hourly_sessions.groupBy("user_id")
        .agg(
            F.bool_or("flagged").alias("bot_label"),
            *(features[f].alias(f) for f in FEATURES),
        )
        .withColumn("data_split", F.when(is_holdout, "test").otherwise("train"))
    )


def train(authors: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled authors in the training split.

    If either class is absent, return a constant model that scores every author 0.5.
    """
    train_df = _select_labelled_split(authors, "train")
    if train_df.select("label").distinct().count() < 2:
        constant_scorer = SQLTransformer(
            statement="SELECT *, 0.5D AS bot_score FROM __THIS__"
        )
        return PipelineModel([constant_scorer])
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    return Pipeline(stages=[assembler, classifier]).fit(train_df)


def score_authors(model: PipelineModel, authors: DataFrame) -> DataFrame:
    """Return each author's ``bot_score`` from 0 to 1; higher means more likely to be a bot."""
    scored = model.transform(authors)
    if "probability" in scored.columns:
        scored = scored.withColumn("bot_score", vector_to_array("probability")[1])
    return scored.select("user_id", "bot_label", "data_split", "bot_score")


def evaluate_holdout(scores: DataFrame) -> Metrics:
    """Return class counts and ROC AUC for the labelled authors in the test split."""
    test_df = _select_labelled_split(scores, "test")
    n_bots, n_humans = test_df.agg(
        F.count_if("bot_label"), F.count_if(~F.col("bot_label"))
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score")
    auc = evaluator.evaluate(test_df) if n_bots and n_humans else None
    return {"test_bots": n_bots, "test_people": n_humans, "area_under_roc": auc}


def _select_labelled_split(authors: DataFrame, split: str) -> DataFrame:
    labelled = authors.where(
        (F.col("data_split") == split) & F.col("bot_label").isNotNull()
    )
    return labelled.withColumn("label", F.col("bot_label").cast("double"))
