"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from gridbook.jobs.concurrency import run_concurrently
from gridbook.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    IterationCheckpointer,
    materialize,
    scratch_path,
    scratch_scope,
)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert Path(scratch_path(spark, "anything")).is_relative_to(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_path(mock_spark, "anything")


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, "ab", lambda _: materialize(spark.range(3))
        )
        files = [
            Path(file.removeprefix("file://"))
            for df in scoped_dfs.values()
            for file in df.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.materialize(spark.range(3))
    files = [Path(file.removeprefix("file://")) for file in first_df.inputFiles()]
    assert checkpointer.materialize(first_df.filter("id > 0")).count() == 2
    assert files and not any(file.exists() for file in files)
