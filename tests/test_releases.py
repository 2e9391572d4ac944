"""Tests that releases are published atomically."""

from types import SimpleNamespace

import pytest
from tillmart.scratch import new_scratch_path


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "a [folder] of tables")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")
