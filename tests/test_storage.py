"""Tests for write-once versioned storage and the incremental tables built on it."""

from unittest.mock import Mock

import pytest

from flowloom.errors import StorageError
from flowloom.runtime.concurrency import lazy, run_concurrently
from flowloom.runtime.staging import local_table, scratch_folder, shared_folder
from flowloom.sinks.growing import UpsertTable
from flowloom.sinks.versions import Versions


def test_only_committed_versions_are_visible_and_numbers_are_not_reused(
    spark, tmp_path
):
    store = Versions(spark, str(tmp_path / "odd [name]"))
    with pytest.raises(StorageError):
        store.current()
    with store.writing("first"):
        pass
    with pytest.raises(RuntimeError), store.writing("second"):
        raise RuntimeError
    assert store.current().tag == "first" and not store.has("second")
    with store.writing("second"):
        pass
    assert [(version.number, version.tag) for version in store.complete()] == [
        (1, "first"),
        (3, "second"),
    ]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for rows in ([("a", 1), ("b", 2)], [("a", None)], [("a", None)], []):
        table.upsert(local_table(spark, rows, "key string, n long"))
    assert dict(table.read().collect()) == {"a": None, "b": 2}
    table.compact()
    table.upsert(local_table(spark, [("b", 3)], "key string, n long"))
    assert dict(table.read().collect()) == {"a": None, "b": 3}
    assert not any("v000001" in path for path in table.read().inputFiles())


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///scratch"
    shared_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]


def test_lazy_property_is_computed_once_under_concurrent_access(spark):
    computed = []

    class Steps:
        @lazy
        def count(self):
            computed.append(spark.range(3).count())
            return computed[-1]

    steps = Steps()
    assert run_concurrently(spark, *[lambda: steps.count] * 4) == [3] * 4
    assert computed == [3]
