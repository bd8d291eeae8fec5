from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from tests.support import CLUSTER_PLAN_SETTINGS, assert_same_frames, list_data_files
from tillworks.jobs import discover_jobs
from tillworks.scratch import (
    cached,
    new_scratch_path,
    get_shared_dir,
    materialize_to_parquet,
)
from tillworks.session import session_settings


def test_materializes_to_configured_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)

    assert_same_frames(
        materialize_to_parquet(session.range(5), "numbers"), session.range(5)
    )
    assert list_data_files(tmp_path)
    assert new_scratch_path(session, "numbers") != new_scratch_path(session, "numbers")


@pytest.mark.parametrize(
    ("master", "warehouse"),
    [("local[2]", "file:/warehouse"), ("yarn", "hdfs:/warehouse")],
)
def test_shared_dir_falls_back_to_warehouse_dir(master, warehouse):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse}
    )
    assert get_shared_dir(session).startswith(f"{warehouse}/")


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_PLAN_SETTINGS], ids=["small tables", "large tables"]
)
@pytest.mark.parametrize(
    "name",
    ["order_item_join", "items_with_products", "employee_managers", "salary_ranks"],
)
def test_cluster_requires_shared_dir_regardless_of_table_size(
    spark, awkward_dir, monkeypatch, name, settings
):
    monkeypatch.setattr(
        "tillworks.scratch.SHARED_FOLDER_SETTING", "a.setting.that.is.not.set"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with session_settings(spark, settings), pytest.raises(
        RuntimeError, match="every executor"
    ):
        discover_jobs()[name](spark, awkward_dir)


def test_cached_unpersists_when_outermost_context_exits(spark):
    with cached(spark.range(7), StorageLevel.DISK_ONLY) as df:
        with cached(df):
            pass
        assert df.storageLevel == StorageLevel.DISK_ONLY
    assert not df.is_cached


def test_session_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "own.flag": "x"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("own.flag", None),
    ) == ("8", None)
