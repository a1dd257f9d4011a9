"""Storage location and cleanup of intermediate results."""

import pytest

from lakeward.parallel import run_concurrently
from lakeward.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.support.settings import session_settings


@pytest.fixture
def shared(spark, tmp_path):
    allow_core_conf_overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
    }
    with session_settings(spark, allow_core_conf_overrides):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            yield tmp_path


def test_materialize_writes_to_configured_checkpoint_dir(spark, shared):
    (file_path,) = materialize(spark.range(1, numPartitions=1), "example").inputFiles()
    assert str(shared) in file_path


def test_missing_checkpoint_dir_raises_on_cluster(spark, shared, monkeypatch):
    spark.conf.set(CHECKPOINT_SETTING, "")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(spark, "example")


def test_scratch_scope_removes_only_dirs_created_within_it(spark, shared):
    dir_before_scope = create_scratch_folder(spark, "earlier")
    with pytest.raises(ZeroDivisionError), scratch_scope():
        run_concurrently(
            spark, lambda: materialize(spark.range(1), "inner"), lambda: 1 / 0
        )
    dir_after_scope = create_scratch_folder(spark, "later")
    assert sorted(map(str, shared.iterdir())) == [dir_before_scope, dir_after_scope]
