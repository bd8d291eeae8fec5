"""Per-employee metrics within each department. Null departments are treated as one group.

One department may contain a third of all employees, so no job sorts or collects a department in a
single task: order-dependent metrics use a split window, and the rest are aggregated and joined back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.operators.joins import join_group_aggregates
from tillworks.operators.ranges import add_range_sums
from tillworks.operators.windows import SplitWindow, descending, tile
from tillworks.scratch import materialize_to_parquet
from tillworks.sources.tables import read_table

_SALARY_COLUMNS = ["emp_id", "dept", "salary"]


def salary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by descending salary within each department, with percentiles and quartiles."""
    employees = read_table(spark, data_dir, "employees").select(_SALARY_COLUMNS)
    position = col("position")
    rank = col("rank")
    group_size = col("group_size")
    return (
        _build_salary_desc_window(employees)
        .ranked(employees)
        .select(
            *_SALARY_COLUMNS,
            position.alias("salary_position"),
            rank.alias("rank_with_gaps"),
            col("dense_rank").alias("rank_without_gaps"),
            zeroifnull(try_divide(rank - 1, group_size - 1)).alias("relative_rank"),
            (col("last_peer") / group_size).alias("cumulative_share"),
            tile(position, group_size, 4).alias("quartile"),
        )
    )


def salary_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the lag-1 and lead-2 salaries within each department, ordered by descending salary."""
    employees = read_table(spark, data_dir, "employees").select(_SALARY_COLUMNS)
    return _build_salary_desc_window(employees).nearby(
        employees,
        reach=2,
        columns=lambda window: {
            "previous_salary": lag("salary").over(window),
            "second_next_salary": lead("salary", 2, default=0).over(window),
        },
    )


def salary_frame_sums(
    spark: SparkSession, data_dir: str, band_width: int = 500
) -> DataFrame:
    """Sum department salaries over three frames: all rows, up to `band_width` higher, and current plus next row."""
    employees = read_table(spark, data_dir, "employees").select(_SALARY_COLUMNS)

    salary_totals = materialize_to_parquet(
        employees.groupBy("dept", "salary").agg(F.sum("salary").alias("level_total")),
        "salary-levels",
    )
    dept_totals = salary_totals.groupBy("dept").agg(
        F.sum("level_total").alias("dept_total")
    )
    salary_totals = join_group_aggregates(salary_totals, dept_totals, ["dept"])
    salary_totals = add_range_sums(
        salary_totals, ["dept"], "salary", 0, band_width, band_total="level_total"
    ).drop("level_total")

    return SplitWindow(employees, ["dept"], ["salary"], ["emp_id"]).nearby(
        join_group_aggregates(employees, salary_totals, ["dept", "salary"]),
        reach=1,
        columns=lambda window: {
            "pair_total": F.sum("salary").over(window.rowsBetween(0, 1))
        },
    )


def dept_stats_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the department's min, max and total salary, headcount and mean age to each employee."""
    employees = read_table(spark, data_dir, "employees")
    dept_stats = employees.groupBy("dept").agg(
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.sum("salary").alias("sum_salaries"),
        count("emp_name").alias("employee_count"),
        avg("age").alias("avg_age"),
    )
    return join_group_aggregates(
        employees.select(_SALARY_COLUMNS), dept_stats, ["dept"]
    )


def dept_age_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the department's youngest and oldest employees and highest same-age employee ID to each employee."""
    employees = read_table(spark, data_dir, "employees").select("emp_id", "dept", "age")
    id_if_age_known = when(col("age").isNotNull(), col("emp_id"))
    age_groups = employees.groupBy("dept", "age").agg(
        F.min(id_if_age_known).alias("first_id"),
        F.max(id_if_age_known).alias("last_so_far_id"),
    )
    age_groups = materialize_to_parquet(age_groups, "age-groups")
    bounds = age_groups.groupBy("dept").agg(
        min_by("first_id", "age").alias("youngest_id"),
        F.min("age").alias("smallest_age"),
        max_by("last_so_far_id", "age").alias("oldest_id"),
        F.max("age").alias("largest_age"),
    )
    age_stats = join_group_aggregates(age_groups, bounds, ["dept"]).select(
        "age", *bounds.columns, "last_so_far_id"
    )
    return join_group_aggregates(employees, age_stats, ["dept", "age"])


def _build_salary_desc_window(employees: DataFrame) -> SplitWindow:
    return SplitWindow(employees, ["dept"], descending("salary"), ["emp_id"])
