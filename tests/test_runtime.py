"""Tests for scratch directories, which must be on storage shared by all executors."""

from pathlib import Path
from unittest import mock

import pytest

from tellerlake.runtime import (
    CHECKPOINT_DIR,
    cached,
    run_in_parallel,
    materialize,
    new_scratch_dir,
    temporary_scratch,
)


def mock_session_without_setting(master: str) -> mock.Mock:
    spark = mock.Mock()
    spark.conf.get.return_value = None
    context = spark.sparkContext
    context.master = master
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return spark


def test_scratch_files_use_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in file for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_dir(mock_session_without_setting(master), "test")


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert new_scratch_dir(mock_session_without_setting("local[2]"), "test").startswith(
        str(tmp_path)
    )


def test_failed_action_propagates_error_and_releases_cache(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        run_in_parallel(spark, [df.count, lambda: 1 / 0])
    assert not df.is_cached


def test_temporary_scratch_deletes_only_its_own_files(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with temporary_scratch(spark):
        (temporary_df,) = run_in_parallel(
            spark, [lambda: materialize(spark.range(3), "passing")]
        )
        files = [Path.from_uri(uri) for uri in temporary_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert existing_df.count() == 3
