"""Shared folders come from the session's checkpoint setting."""

from __future__ import annotations

import pytest

from boxline.session import checkpoint_root, work_dir


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(root + "/boxline/job/") and a != b


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path + "/ctx"


class _Session:
    """Stands in for a session whose checkpoint folder is not set."""

    def __init__(self, master):
        self.conf, self.sparkContext = _Conf(), _Context(master)


def test_unset_root_is_made_only_on_a_local_master():
    local = _Session("local[2]")
    made = checkpoint_root(local)
    assert made.endswith("/ctx") and checkpoint_root(local) == made
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))
