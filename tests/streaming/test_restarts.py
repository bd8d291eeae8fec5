"""Test that streaming jobs match their equivalent SQL regardless of micro-batch boundaries and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, append_table_file
from tests.tables import EDGE_CASE_TABLES
from tillworks.jobs import equivalent_sql
from tillworks.session import session_settings
from tillworks.streaming.category_revenue import stream_category_revenue
from tillworks.streaming.order_changes import (
    stream_current_orders,
    stream_daily_status_counts,
    stream_update_archive,
)
from tillworks.streaming.runner import CheckpointMismatchError

STREAMS = [
    (stream_update_archive, "order_updates"),
    (stream_daily_status_counts, "order_updates"),
    (stream_current_orders, "order_updates"),
    (stream_category_revenue, "order_items"),
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(file.name)
        for file in (checkpoint_dir / "commits").iterdir()
        if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize(("job", "table"), STREAMS)
def test_restart_fails_if_table_or_checkpoint_is_missing(
    spark, awkward_dir, tmp_path, job, table
):
    job(spark, awkward_dir, str(tmp_path / "whole"))
    for subdir in ("table", "progress"):
        shutil.copytree(
            tmp_path / "whole" / subdir, tmp_path / f"only-{subdir}" / subdir
        )
        with pytest.raises(CheckpointMismatchError):
            job(spark, awkward_dir, str(tmp_path / f"only-{subdir}"))


def test_rejects_checkpoint_from_another_stream_with_same_batch_id(
    spark, awkward_dir, tmp_path
):
    for subdir in ("table", "progress"):
        stream_category_revenue(spark, awkward_dir, str(tmp_path / f"run[{subdir}]"))
        shutil.copytree(
            tmp_path / f"run[{subdir}]" / subdir, tmp_path / "mixed" / subdir
        )
    with pytest.raises(CheckpointMismatchError, match="was not written by"):
        stream_category_revenue(spark, awkward_dir, str(tmp_path / "mixed"))


def test_processes_late_file_with_old_modification_time(spark, tmp_path):
    data_dir = tmp_path / "data"
    updates = EDGE_CASE_TABLES["order_updates"]
    for rows, days_old in ((updates[:5], 0), (updates[5:], 400)):
        append_table_file(data_dir, "order_updates", rows, days_old)
        archive_df = stream_update_archive(
            spark, str(data_dir), str(tmp_path / "output")
        )
    assert_matches_sql(archive_df, equivalent_sql(stream_update_archive), str(data_dir))


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    items = EDGE_CASE_TABLES["order_items"]
    append_table_file(tmp_path, "products", EDGE_CASE_TABLES["products"])
    append_table_file(tmp_path, "order_items", items[:5])

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_category_revenue, spark, str(tmp_path), every_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_table_file(tmp_path, "order_items", items[5:])
            # Wait twice: the first call may return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(
        future.result(), equivalent_sql(stream_category_revenue), str(tmp_path)
    )


def test_archive_is_partitioned_by_status(spark, awkward_dir, tmp_path):
    stream_update_archive(spark, awkward_dir, str(tmp_path))
    statuses = {update[1] or None for update in EDGE_CASE_TABLES["order_updates"]}
    assert len(list((tmp_path / "table").glob("order_status=*"))) == len(statuses)


@pytest.mark.parametrize(("job", "table"), STREAMS)
def test_missing_input_dir_raises_file_not_found(spark, tmp_path, job, table):
    with pytest.raises(FileNotFoundError, match=table):
        job(spark, str(tmp_path / "nowhere"))
