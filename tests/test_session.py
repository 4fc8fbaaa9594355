"""Tests for checkpoint directories, scan repartitioning and parallel step execution."""

import atexit
from pathlib import Path
from types import SimpleNamespace

import pytest

from orderloom.session import (
    MAX_TASKS_PER_SPLIT,
    run_in_parallel,
    new_scratch_path,
    get_checkpoint_dir,
    repartition_small_scan,
)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_local_session_removes_only_temporary_checkpoint_dir_at_exit(
    monkeypatch, tmp_path
):
    exit_handlers = []
    monkeypatch.setattr(atexit, "register", exit_handlers.append)
    sc = SimpleNamespace(
        master="local", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    temp_dir, configured_dir = (
        Path(get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf=conf)))
        for conf in ({}, {"spark.checkpoint.dir": str(tmp_path)})
    )
    assert temp_dir.is_dir()
    exit_handlers[-1]()
    assert not temp_dir.exists() and configured_dir.is_dir()


def test_only_scans_with_few_splits_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    large_df = spark.range(100, numPartitions=cores)
    assert repartition_small_scan(large_df, "id") is large_df
    small_df = repartition_small_scan(spark.range(100, numPartitions=1), "id")
    assert small_df.rdd.getNumPartitions() == min(cores, MAX_TASKS_PER_SPLIT)


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
