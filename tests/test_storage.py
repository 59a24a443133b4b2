"""Tests for versioned folders, CSV files, scratch space and session defaults."""

from pathlib import Path

import pytest

from corate import session
from corate.errors import NotPublishedError, OptionError
from corate.plans import scratch
from corate.sources import filesystem
from tests.support import rows, setting


def test_readers_see_only_committed_versions(spark, storage):
    folder = storage.folder("numbers")
    with pytest.raises(NotPublishedError):
        folder.current()
    with folder.publish() as first_version:
        first_version.write("rows", spark.range(1))
    with pytest.raises(KeyboardInterrupt), folder.publish() as aborted_version:
        aborted_version.write("rows", spark.range(2))
        raise KeyboardInterrupt
    assert not Path(aborted_version.uri).exists()
    with folder.publish() as second_version:
        second_version.write(
            "rows",
            folder.current().read("rows", "id bigint").selectExpr("id + 5 AS id"),
        )
        assert folder.current() == first_version
    assert rows(folder.current().read("rows", "id bigint")) == [(5,)]
    assert folder.superseded() == [first_version.uri]


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    unscoped_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        scoped_df = scratch.materialize(spark.range(3))
        [scope_dir] = set(checkpoint_dir.iterdir()) - paths_before
        assert all(scope_dir.name in file for file in scoped_df.inputFiles())
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_rolling_store_keeps_only_latest_state_even_after_failure(spark):
    store = scratch.rolling_store()
    initial_df = scratch.materialize(spark.range(3))
    first_df = store(initial_df.selectExpr("id + 1 AS id"))
    first_files = first_df.inputFiles()
    assert first_files and all(filesystem.exists(spark, file) for file in first_files)
    second_df = store(first_df.selectExpr("id * 2 AS id"))
    assert not any(filesystem.exists(spark, file) for file in first_files)
    with pytest.raises(Exception, match="stopped here"):
        store(second_df.where("raise_error('stopped here') IS NULL"))
    assert rows(second_df) == [(2,), (4,), (6,)] and initial_df.count() == 3


def test_cluster_requires_shared_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "an.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_checkpoint_folder(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(OptionError):
        scratch.get_checkpoint_folder(spark)


def test_apply_defaults_preserves_existing_session_config(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.openCostInBytes", "7m")
    session.apply_defaults(new_session)
    assert new_session.conf.get("spark.sql.files.openCostInBytes") == "7m"
    assert "RocksDB" in new_session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
