"""Run Spark SQL queries against the input tables and job results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.udfs import register_functions
from tillworks.jobs import discover_jobs
from tillworks.sources.catalog import register_input_views, register_view


def sql(
    spark: SparkSession,
    data_dir: str,
    query: str,
    parameters: Mapping[str, str | float] | None = None,
    jobs: Sequence[str] = (),
) -> DataFrame:
    """Run a Spark SQL query against the input tables, with the `title_case` and `text_length` UDFs registered.

    `parameters` are bound to the query's `:name` markers. The result of each job in `jobs` is
    registered as a temporary view named after the job.
    """
    available_jobs = discover_jobs()
    if unknown := set(jobs) - set(available_jobs):
        raise ValueError(f"there are no jobs named {sorted(unknown)}")

    register_input_views(spark, data_dir)
    register_functions(spark)
    for name in jobs:
        result = available_jobs[name](spark, data_dir)
        # The job may have already registered a view with this name, and a view cannot be replaced by a scan of itself.
        spark.catalog.dropTempView(name)
        register_view(result, name)
    return spark.sql(query, dict(parameters or {}))
