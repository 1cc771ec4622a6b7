"""Where jobs keep their state: the session's shared folder, never a machine-local one on a
cluster."""

import pytest

from slicewise.session import work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf):
        self.master = master
        self.applicationId = "app-test"
        self._conf = _Conf(conf)
        self.checkpoint = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf):
        self.sparkContext = _Context(master, conf)


def test_cluster_session_needs_a_shared_folder():
    with pytest.raises(RuntimeError):
        work_dir(_Session("yarn", {}))


def test_configured_folder_is_used_as_is():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/jobs/"})
    assert work_dir(session) == "hdfs:///shared/jobs"
    assert session.sparkContext.checkpoint == "hdfs:///shared/jobs/"


def test_local_session_without_a_folder_gets_one_per_application():
    session = _Session("local[2]", {})
    first = work_dir(session)
    assert first == work_dir(session)
    assert session.sparkContext.checkpoint.startswith(first)
