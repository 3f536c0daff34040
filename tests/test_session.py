"""The checkpoint folder: taken from the session, never a local folder on a cluster."""

import time

import pytest

from dropgrid.session import checkpoint_dir, materialize


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """Stands in for a SparkContext: only what checkpoint_dir reads and sets."""

    def __init__(self, master, conf=None, current=None):
        self.master = master
        self._conf = _Conf(conf or {})
        self._current = current

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._current

    def setCheckpointDir(self, path):
        self._current = path


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_cluster_setting_is_used():
    ctx = _Context("spark://cluster:7077", conf={"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_dir(_Session(ctx)) == "hdfs:///shared/ckpt"
    assert ctx.getCheckpointDir() == "hdfs:///shared/ckpt"


def test_application_folder_parent_is_used():
    ctx = _Context("yarn", current="hdfs:///shared/ckpt/app-123")
    assert checkpoint_dir(_Session(ctx)) == "hdfs:///shared/ckpt"


def test_cluster_without_setting_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session(_Context("yarn")))


def test_local_session_without_setting_gets_a_folder():
    ctx = _Context("local[2]")
    path = checkpoint_dir(_Session(ctx))
    assert path and ctx.getCheckpointDir() == path


def test_materialize_leaves_no_shuffle_files(spark):
    def shuffle_files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}

    before = shuffle_files()
    stored = materialize(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    until = time.time() + 20
    while shuffle_files() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert stored.count() == 7
