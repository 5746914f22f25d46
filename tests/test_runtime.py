"""Checkpoint directory resolution and error handling in concurrent actions."""

import tempfile
from pathlib import Path
from unittest.mock import Mock

import pytest

from freightlens.runtime import materialize, run_concurrently, get_checkpoint_dir


def session_without_shared_folder(master):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(conf={}, sparkContext=context)


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert list(tmp_path.glob("*/rdd-*")) and materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_shared_folder("yarn"))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    assert Path(checkpoint_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_failed_action_does_not_cancel_other_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), range(4))
    assert sorted(results) == [2, 3, 6]
