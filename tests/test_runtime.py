from functools import partial
from threading import Event
from types import SimpleNamespace

import pytest

from wardhouse.runtime.files import Folder
from wardhouse.runtime.parallel import run_in_parallel
from wardhouse.runtime.scratch import (
    materialize,
    create_scratch_folder,
    get_shared_folder,
)


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a mock SparkSession for a YARN cluster."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with create_scratch_folder(spark, "test") as scratch:
        assert scratch.path.startswith(Folder(spark, get_shared_folder(spark)).path)
        assert materialize(spark.range(5), scratch).count() == 5
        assert len(scratch.names()) == 1
    assert scratch.names() == []


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "première"


def test_parallel_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        assert run_in_parallel(
            spark, [lambda: 1, partial(sc.getLocalProperty, "owner")]
        ) == [1, "nightly"]
    finally:
        sc.setLocalProperty("owner", None)


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    failed, finished = Event(), Event()

    def fail():
        failed.set()
        raise KeyError

    with pytest.raises(KeyError):
        run_in_parallel(spark, [fail, lambda: failed.wait() and finished.set()])
    assert finished.is_set()
