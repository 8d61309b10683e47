"""Scratch-folder rules, on stand-in session objects built here."""

import pytest

from rillet.session import scratch_path, scratch_root


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)


class _Context:
    def __init__(self, master, conf=None, app="app-1"):
        self.master, self._conf, self.applicationId = master, _Conf(conf or {}), app
        self.checkpoint_dir = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self, master, conf=None, app="app-1"):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, conf, app)


def test_configured_folder_is_used():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/chk/"})
    assert scratch_root(session) == "hdfs://nn/shared/chk"
    assert scratch_path(session, "stage").startswith("hdfs://nn/shared/chk/stage-")


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(_Session("spark://cluster:7077"))


def test_local_session_gets_one_private_folder():
    session = _Session("local[2]", app="local-test-app")
    first = scratch_root(session)
    assert scratch_root(session) == first
    assert session.sparkContext.getCheckpointDir().startswith(first)
    assert scratch_root(_Session("local[2]", app="other-app")) != first
