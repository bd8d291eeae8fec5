"""Compare each deterministic job against its equivalent SQL, run by DuckDB on the same files."""

import re

import pytest

from tests.support import assert_matches_sql, physical_plan
from tillworks.jobs import discover_jobs, equivalent_sql
from tillworks.operators.windows import SLICE_ROWS_SETTING
from tillworks.session import session_settings

JOBS = discover_jobs()
DETERMINISTIC_JOBS = [name for name, job in JOBS.items() if equivalent_sql(job)]
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"

NON_DEFAULT_SETTINGS = {
    SLICE_ROWS_SETTING: "1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def assert_job_matches_sql(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, equivalent_sql(JOBS[name]), data_dir)
    assert not re.search(UNSCALABLE_OPERATORS, physical_plan(result_df))


@pytest.mark.parametrize("name", DETERMINISTIC_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_job_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", DETERMINISTIC_JOBS)
def test_matches_sql_on_edge_cases_with_non_default_settings(spark, awkward_dir, name):
    with session_settings(spark, NON_DEFAULT_SETTINGS):
        assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", DETERMINISTIC_JOBS)
def test_matches_sql_on_skewed_data_without_broadcast_joins(
    spark, cluster_plans, skewed_dir, name
):
    assert_job_matches_sql(spark, name, skewed_dir)
