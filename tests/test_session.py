"""Where jobs write: the shared checkpoint folder and per-input table folders."""

import pytest

from skillcast import session


class _Context:
    def __init__(self, conf=None):
        self.dir = None
        self.conf = conf or {}

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return self.conf

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, conf=None):
        self.sparkContext = _Context(conf)


def test_configured_folder_is_used():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared/cp/"})
    assert session.checkpoint_root(s) == "hdfs:///shared/cp"
    assert s.sparkContext.dir == "hdfs:///shared/cp/"
    assert session.output_path(s, "tables", "x") == "hdfs:///shared/cp/skillcast/tables/x"


def test_missing_folder_asks_the_application_then_fails():
    s = _Session()
    try:
        session.when_checkpoint_dir_missing(None)
        with pytest.raises(RuntimeError):
            session.checkpoint_root(s)
        session.when_checkpoint_dir_missing(lambda spark: spark.sparkContext.setCheckpointDir("/chosen"))
        assert session.checkpoint_root(s) == "/chosen"
    finally:
        session.when_checkpoint_dir_missing(None)


def test_dataset_paths_differ_per_input_folder():
    s = _Session({"spark.checkpoint.dir": "/cp"})
    a = session.dataset_path(s, "/data/a", "tables", "t")
    b = session.dataset_path(s, "/data/b/", "tables", "t")
    assert a != b and a.startswith("/cp/skillcast/tables/t/")
    assert session.dataset_path(s, "/data/b", "tables", "t") == b
