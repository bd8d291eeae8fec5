import pytest

from tests.support import assert_same_frames
from tillworks.session import session_settings
from tillworks.sources.filesystem import write_text
from tillworks.sources.snapshots import SnapshotTable


def test_read_returns_latest_committed_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), "id bigint")
    assert (table.version(), table.read().count()) == (-1, 0)

    table.commit(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        table.commit(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('stopped midway')) AS id"
            )
        )
    assert table.version() == 0
    assert_same_frames(table.read(), spark.range(3))

    table.commit(table.read().union(spark.range(3, 5)))
    assert table.version() == 1
    assert_same_frames(table.read(), spark.range(5))


def test_commit_is_visible_when_success_markers_are_disabled(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.commit(spark.range(3))
    assert_same_frames(table.read(), spark.range(3))


def test_version_lookup_avoids_directory_listing_unless_pointer_is_corrupt(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for _ in range(3):
        table.append(spark.range(1))

    write_text(spark, f"{tmp_path}/_versions/latest", "")
    assert table.version() == 2
    write_text(spark, f"{tmp_path}/_versions/latest", "0")
    monkeypatch.delattr("tillworks.sources.snapshots.highest_number")
    assert (table.version(), table.read().count()) == (2, 3)
