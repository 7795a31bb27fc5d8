"""Helpers that prevent Spark from recomputing intermediate results.

Results are written to the shared folder, never to executor-local disk, so a job can
recover from executor loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.session import get_shared_folder, with_settings, new_work_folder

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse by multiple downstream steps."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    # Re-alias the columns, or joining the checkpoint back to its source can fail.
    return rows.toDF(*rows.columns).checkpoint()


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, for large results or iterative state.

    A checkpoint inherits the size estimate of its plan, and joins multiply estimates, so in
    a loop they grow until planning stalls. Writing a table resets the estimate to its real size.
    Upstream shuffle files are no longer needed afterwards, so shuffle cleanup is enabled.
    ``path`` must not exist yet, and defaults to a new directory in the shared folder.
    """
    spark = rows.sparkSession
    path = path or new_work_folder(spark, "stage")
    with with_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a plain projection into every filter that uses it, which would parse
    a payload once per predicate. It does not inline a generator, even one that yields one row.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline_outer(F.array(fields)))
