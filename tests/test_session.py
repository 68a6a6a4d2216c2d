"""Tests for intermediate data locations and for restoring the session configuration."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from tickloom.session import checkpoint_frame, configured, scratch_folder, shared_root


def test_scratch_dirs_and_checkpoints_are_under_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dirs = {Path(scratch_folder(spark, "work")) for _ in range(2)}
    assert len(scratch_dirs) == 2 and {path.parent for path in scratch_dirs} == {
        shared_dir
    }

    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = checkpoint_frame(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)


def test_session_conf_is_restored_after_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), configured(spark, overrides):
        assert overrides.items() <= spark.conf.getAll.items()
        raise KeyError
    assert spark.conf.getAll == original_conf
