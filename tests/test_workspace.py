import pytest

from digestline.sources.workspace import checkpoint_root, run_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return None

    def setCheckpointDir(self, path):
        raise AssertionError("must not set a folder on a cluster")


class _Session:
    """Stand-in for a session on a cluster master, for the workspace rules only."""

    def __init__(self, master, values=None):
        self.conf = _Conf(dict(values or {}))
        self.sparkContext = _Context(master)


def test_cluster_session_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))


def test_cluster_session_uses_its_shared_folder():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/checkpoints/"})
    assert checkpoint_root(session) == "hdfs://nn/checkpoints"
    a, b = run_folder(session, "ingest"), run_folder(session, "ingest")
    assert a.startswith("hdfs://nn/checkpoints/digestline/ingest/") and a != b
