"""Where jobs put their tables: the session's checkpoint folder, or a default when unset."""

from workforce.session import checkpoint_root, fresh_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, current=None):
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path


class _Session:
    """A stand-in exposing only what the folder lookup reads."""

    def __init__(self, conf, current=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(current)


def test_setting_wins():
    s = _Session({"spark.checkpoint.dir": "hdfs://nn/ckpt/", "spark.sql.warehouse.dir": "/wh"})
    assert checkpoint_root(s) == "hdfs://nn/ckpt"
    assert s.sparkContext.current is None


def test_context_folder_when_setting_missing():
    s = _Session({"spark.sql.warehouse.dir": "/wh"}, current="s3://b/ckpt/abc")
    assert checkpoint_root(s) == "s3://b/ckpt/abc"


def test_default_under_warehouse_when_unset():
    s = _Session({"spark.sql.warehouse.dir": "s3://b/warehouse/"})
    assert checkpoint_root(s) == "s3://b/warehouse/_checkpoints"
    assert s.sparkContext.current == "s3://b/warehouse/_checkpoints"
    a, b = fresh_folder(s, "x"), fresh_folder(s, "x")
    assert a != b and a.startswith("s3://b/warehouse/_checkpoints/workforce/x-")
