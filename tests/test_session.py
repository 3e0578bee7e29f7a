"""Where jobs write: the shared checkpoint folder from the session, never a local one on a cluster."""

from __future__ import annotations

import pytest

from shelfwise import session


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master, self._checkpoint = master, checkpoint

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """A stand-in exposing only what the folder lookup reads."""

    def __init__(self, master, conf):
        self.sparkContext, self.conf = _Context(master), _Conf(conf)


def test_cluster_without_setting_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(_Session("yarn", {}))


def test_setting_is_read_from_the_session():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert session.checkpoint_dir(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.getCheckpointDir() == "hdfs://shared/ckpt"
    out = session.output_dir(s, "star_report", "/data/retail/")
    assert out.startswith("hdfs://shared/ckpt/shelfwise-out/") and "/star_report/" in out
    assert out == session.output_dir(s, "star_report", "/data/retail")


def test_local_session_without_setting_gets_one_folder():
    s = _Session("local[2]", {})
    first = session.checkpoint_dir(s)
    assert first == session.checkpoint_dir(s)
