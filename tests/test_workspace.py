"""Tests for the location and cleanup of scratch files."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from wardlake.plans import stays
from wardlake.session import tune_session
from wardlake.workspace import (
    resolve_hadoop_path,
    materialize,
    scratch_scope,
    shared_dir,
)


@pytest.fixture
def shared(spark, tmp_path, monkeypatch):
    """Point ``spark.checkpoint.dir`` at the test's temporary directory and return that path."""
    settings = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", settings.get)
    return tmp_path


def test_materialize_writes_to_configured_directory(spark, shared):
    for file in materialize(spark.range(3)).inputFiles():
        assert Path(urlparse(file).path).is_relative_to(shared)


def test_scratch_scope_removes_only_its_own_tables(spark, shared):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        assert materialize(unscoped_df).count() == 3
    assert len(list(shared.iterdir())) == 1 and unscoped_df.count() == 3


def test_retained_result_outlives_scope_until_application_exit(spark, shared):
    with scratch_scope(spark) as retain:
        result = retain(materialize(spark.range(3)))
    [result_dir] = shared.iterdir()
    filesystem, hadoop_path = resolve_hadoop_path(spark, f"file:{result_dir}")
    assert result.count() == 3 and filesystem.cancelDeleteOnExit(hadoop_path)


def test_job_does_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    stays.care_episodes(session, awkward_dir).count()
    assert session.conf.getAll == original_conf


def test_cluster_requires_shared_directory():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_tuning_scales_shuffle_partitions_and_preserves_explicit_config():
    settings = {"spark.sql.codegen.hugeMethodLimit": "65535"}
    session = Mock(**{"conf.get": settings.get, "conf.set": settings.__setitem__})
    session.sparkContext.master, session.sparkContext.defaultParallelism = "yarn", 4000
    tune_session(session)
    assert settings["spark.sql.codegen.hugeMethodLimit"] == "65535"
    assert settings["spark.sql.shuffle.partitions"] == "32000"
