"""Check that intermediate results are written to storage shared by all executors."""

from types import SimpleNamespace

import pytest

from tripmart.scratch import materialize, get_checkpoint_folder


def mock_cluster_session(conf):
    """Return a mock SparkSession for a YARN cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_materialize_writes_to_checkpoint_folder(spark):
    folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_checkpoint_folder_is_read_from_cluster_config():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert get_checkpoint_folder(session) == "hdfs:///scratch"


def test_missing_checkpoint_config_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_cluster_session({}))
