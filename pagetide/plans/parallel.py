"""Run independent Spark jobs concurrently, so that small jobs are not queued behind others."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel[T](spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run the jobs concurrently and return their results in input order.

    If a job fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
