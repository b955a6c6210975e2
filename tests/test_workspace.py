"""Tests for the storage and cleanup of intermediate results."""

from pathlib import Path
from unittest import mock

import pytest

from tallyline import workspace
from tallyline.session import ROWS_PER_TASK_SETTING
from tests.support import to_multiset, session_with_settings


def session_without_a_shared_folder(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_tables_are_written_to_folder_from_session_config(spark, tmp_path):
    workspace.get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.SHARED_FOLDER_SETTING, str(tmp_path))
    table = workspace.materialize_to_parquet(session.range(3))
    assert table.count() == 3
    assert all(str(tmp_path) in path for path in table.inputFiles())


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session_without_a_shared_folder("yarn"))


def test_local_session_creates_default_checkpoint_dir():
    session = session_without_a_shared_folder("local[2]")
    folder = workspace.get_shared_folder(session)
    assert Path(folder).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def get_table_folder(table):
    return Path(table.inputFiles()[0].removeprefix("file:")).parent


def test_scratch_deletes_own_tables_and_restores_config_on_failure(spark):
    session = session_with_settings(spark, {"spark.sql.files.openCostInBytes": "1m"})
    original_conf = session.conf.getAll
    untracked_table = workspace.materialize_to_parquet(session.range(3))
    with pytest.raises(KeyError), workspace.Scratch(session) as scratch:
        tables = [scratch.store(session.range(n)) for n in (3, 4)]
        folders = [get_table_folder(table) for table in (*tables, untracked_table)]
        scratch.remove(tables[0])
        assert [folder.exists() for folder in folders] == [False, True, True]
        scratch.remove(untracked_table)
    assert [folder.exists() for folder in folders] == [False, False, True]
    assert session.conf.getAll == original_conf


def test_store_in_passes_processes_each_key_once_with_one_partition_per_file(spark):
    session = session_with_settings(spark, {ROWS_PER_TASK_SETTING: 10})
    df = session.range(1000).selectExpr("nullif(id % 100, 0) AS key")

    def count_by_key(pass_filter):
        return df.filter(pass_filter).repartition(5, "key").groupBy("key").count()

    with workspace.Scratch(session) as scratch:
        table = scratch.store_in_passes(count_by_key, "key", 1000)
        assert to_multiset(table) == to_multiset(
            (key, 10) for key in (None, *range(1, 100))
        )
        assert table.rdd.getNumPartitions() == len(table.inputFiles()) > 5
