"""Test that jobs tolerate executor loss and do not need this package installed on executors."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_shuffle_loss
from tillworks.llm import jobs
from tillworks.llm.repeats import DedupUnits
from tillworks.session import session_settings


@pytest.fixture(scope="module", autouse=True)
def session_is_not_reused(spark):
    """Stop the session on teardown: a local session is its own executor and cannot return large results once marked lost."""
    yield
    spark.stop()


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['tillworks'] = None; print(pickle.load(sys.stdin.buffer)('a b')[0])"
    pickled_task = cloudpickle.dumps(DedupUnits(line_bytes=1).of)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
        ).strip()
        == b"[(0, 2)]"
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_shards,
        jobs.repeated_text_removal,
        jobs.near_copy_components,
        jobs.page_archive_index,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, cluster_plans, data_root, tmp_path, job
):
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                2 * spark.sparkContext.defaultParallelism
            )
        },
    ):
        result = job(spark, str(data_root / "sf0.001"))
        assert_same_rows(
            simulate_shuffle_loss(result, tmp_path / "lost").collect(), result.collect()
        )
    assert int((tmp_path / "lost").read_text()) > 0
