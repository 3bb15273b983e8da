"""Tests for Spark session configuration and scratch paths."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from logloom.folders import Folder
from logloom.frames import materialize, temporary_intermediates
from logloom.session import CHECKPOINT_DIR, REQUIRED_SETTINGS, configure, scratch_path


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "part")
    second = scratch_path(spark, "part")
    assert first != second and first.startswith(spark.conf.get(CHECKPOINT_DIR))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(cluster_session, "part")


def test_temporary_intermediates_deletes_only_results_created_in_scope(spark):
    retained_df = materialize(spark.range(1))
    with temporary_intermediates():
        temp_file, *_ = materialize(spark.range(1)).inputFiles()
    assert not Folder(spark, temp_file).exists() and retained_df.count() == 1


def test_configure_preserves_user_tuning_and_sql_semantics(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.inMemoryColumnarStorage.batchSize", "77")
    configure(session)
    assert session.conf.get("spark.sql.inMemoryColumnarStorage.batchSize") == "77"
    assert session.conf.get("spark.sql.caseSensitive") == "false"
    assert session.conf.get("spark.sql.mapKeyDedupPolicy") == "EXCEPTION"
    assert {
        key: session.conf.get(key) for key in REQUIRED_SETTINGS
    } == REQUIRED_SETTINGS
