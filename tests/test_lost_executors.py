"""Test that job results are unchanged when all shuffle output is lost partway through the final stage.

Spark then recomputes the upstream stages. If a salt or slice boundary changed on recomputation, rows
would move between finished and unfinished tasks and be dropped or duplicated.
"""

import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import assert_matches_sql
from tillworks.jobs import discover_jobs, equivalent_sql
from tillworks.session import session_settings


@pytest.fixture(scope="module", autouse=True)
def session_is_not_reused(spark):
    """Stop the local session afterwards: it is its own executor and cannot return large results once marked lost."""
    yield
    spark.stop()


def simulate_shuffle_loss(df, report_path):
    """Delete the shuffle index files after partition 0 is read, and write the file count to `report_path`."""

    def inject_shuffle_loss(batches):
        yield from batches
        if TaskContext.get().partitionId() == 0 and not report_path.exists():
            local_dirs = map(Path, os.environ["SPARK_LOCAL_DIRS"].split(","))
            index_files = [
                file
                for local_dir in local_dirs
                for file in local_dir.glob("*/shuffle_*.index")
            ]
            report_path.write_text(str(len(index_files)))
            for file in index_files:
                file.unlink(missing_ok=True)

    return df.mapInArrow(inject_shuffle_loss, df.schema)


@pytest.mark.parametrize(
    "name",
    [
        "order_item_full_join",
        "orders_sorted_by_status",
        "salary_ranks",
        "salary_neighbours",
        "orders_unconfirmed_copies",
        "customer_order_history",
    ],
)
def test_result_is_unchanged_after_shuffle_loss(
    spark, cluster_plans, skewed_dir, tmp_path, name
):
    job = discover_jobs()[name]
    report_path = tmp_path / "lost"
    multi_wave_partitions = 3 * spark.sparkContext.defaultParallelism
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(multi_wave_partitions)}
    ):
        assert_matches_sql(
            simulate_shuffle_loss(job(spark, skewed_dir), report_path),
            equivalent_sql(job),
            skewed_dir,
        )
    assert int(report_path.read_text()) > 0
