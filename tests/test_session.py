"""Tests for shared storage of intermediate data, temporary config overrides and parallel jobs."""

from unittest.mock import Mock

import pytest

from pagetide.plans.lineage import materialize, stage
from pagetide.plans.parallel import run_in_parallel
from pagetide.session import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    with_settings,
    new_work_folder,
)
from tests.builders import Crash


def test_intermediate_data_is_written_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert new_work_folder(spark, "job").startswith(shared_folder)
    assert new_work_folder(spark, "job") != new_work_folder(spark, "job")
    assert all(shared_folder in file for file in stage(spark.range(3)).inputFiles())
    assert materialize(spark.range(3)).count() == 3
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_missing_shared_folder_raises_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)


def test_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "77", "spark.pagetide.unset": "1"}
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(Crash), with_settings(spark, overrides):
        raise Crash
    assert {key: spark.conf.get(key, None) for key in overrides} == original_settings


def test_all_parallel_jobs_finish_before_error_is_raised(spark):
    counts = []
    jobs = [Mock(side_effect=Crash), lambda: counts.append(spark.range(5).count())]
    with pytest.raises(Crash):
        run_in_parallel(spark, jobs)
    assert counts == [5]
