"""Run test cases concurrently, since a single case leaves most cores idle."""

import pytest

from tests.compare import run_concurrently
from tests.conftest import LARGE_CLUSTER_CONF


@pytest.fixture(scope="module")
def at_once(spark):
    """Return a runner that calls ``compute`` concurrently, with a separate SparkSession per case."""

    def run_all(compute, cases, like_a_cluster=False):
        def run_case(case):
            session = spark.newSession()
            for setting in LARGE_CLUSTER_CONF.items() if like_a_cluster else ():
                session.conf.set(*setting)
            return compute(session, case)

        return run_concurrently(cases, run_case)

    return run_all
