"""Compare query results across engines as multisets of rows."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout, suppress
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.plans.cross_check import load_cross_check_sql
from pagetide.schemas import INPUT_TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def reference_sql_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    return run_sql(data_dir, load_cross_check_sql(query_name)).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted so their order does not depend on the query plan."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan, including operator details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_rows_read(spark: SparkSession, seen_job_ids: set[int]) -> int:
    """Count the rows read by jobs not yet in ``seen_job_ids``, and add those jobs to the set.

    Must be called from within the streaming query being measured.
    """
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    job_ids = (
        set(tracker.getJobIdsForGroup(sc.getLocalProperty("spark.jobGroup.id")))
        - seen_job_ids
    )
    seen_job_ids |= job_ids
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    total = 0
    for stage_id in stage_ids:
        # Skipped stages are soon evicted from the status store, but they read no rows anyway.
        with suppress(Py4JJavaError):
            total += (
                sc._jsc.sc().statusStore().lastStageAttempt(stage_id).inputRecords()
            )
    return total


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the shuffle records written by its jobs."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    total = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        with suppress(Py4JJavaError):
            total += (
                sc._jsc.sc()
                .statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )
    return total


def run_concurrently[K](
    cases: Iterable[K], run_case: Callable[[K], object]
) -> dict[K, Future]:
    """Run cases concurrently, as each leaves most cores idle. Errors surface on ``result()``."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, query_name: str
) -> int:
    """Assert that the schema and rows match the named reference query, and return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, load_cross_check_sql(query_name))
    assert _normalize_fields(actual.schema) == _normalize_fields(expected.schema)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return len(actual)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that both lists hold the same multiset of rows, with a tolerance for floats."""
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    extra.sort(key=_non_float_key)
    missing.sort(key=_non_float_key)
    mismatches = [
        (a, b)
        for a, b in zip(extra, missing, strict=False)
        if not _rows_approx_equal(a, b)
    ]
    assert (
        len(extra) == len(missing) and not mismatches
    ), f"{len(actual)} rows for {len(expected)}; extra: {extra[:3]}; missing: {missing[:3]}"


def _normalize_fields(fields) -> list:
    return [(field.name, _normalize_type(field.type)) for field in fields]


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_map(data_type):
        return (
            "map",
            _normalize_type(data_type.key_type),
            _normalize_type(data_type.item_type),
        )
    if pa.types.is_list(data_type):
        return ("list", _normalize_type(data_type.value_type))
    return (
        _normalize_fields(data_type)
        if pa.types.is_struct(data_type)
        else str(data_type)
    )


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-10)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
