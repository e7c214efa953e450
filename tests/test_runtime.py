"""Tests for work folders and concurrent job execution."""

from types import SimpleNamespace

import pytest

from campuslake.runtime import run_concurrently, new_work_folder, get_shared_folder


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (new_work_folder(spark, "trial") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_concurrent_jobs_inherit_local_properties_and_propagate_errors(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("team", "finance")
    try:
        assert run_concurrently(
            spark, lambda _: spark_context.getLocalProperty("team"), "ab"
        ) == {"a": "finance", "b": "finance"}
    finally:
        spark_context.setLocalProperty("team", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])
