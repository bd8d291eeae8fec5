"""Employee reporting hierarchy. The data may contain dangling manager references and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tillworks.operators.hierarchy import sum_descendants, find_roots
from tillworks.operators.joins import lookup_join
from tillworks.sources.tables import read_table


def employee_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee with their manager's name, which is null if no matching manager exists."""
    employees = read_table(spark, data_dir, "employees").select(
        "emp_id", "emp_name", "manager_id"
    )
    managers = employees.select(
        col("emp_id").alias("manager_id"), col("emp_name").alias("manager_name")
    )
    return lookup_join(employees, managers, "manager_id").select(
        *employees.columns, "manager_name"
    )


def manager_team_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, ages and distinct departments of each manager's direct reports.

    Teams are shuffled as one count per age, regardless of size, and expanded only in the final result.
    """
    employees = read_table(spark, data_dir, "employees").filter(
        col("manager_id").isNotNull()
    )
    age_groups = employees.groupBy("manager_id", "age").agg(
        count("*").alias("reports"), collect_set("dept").alias("depts")
    )
    age_counts = sort_array(
        collect_list(when(col("age").isNotNull(), struct("age", "reports")))
    )
    age_arrays = transform(
        age_counts, lambda x: array_repeat(x["age"], x["reports"].cast("int"))
    )
    return age_groups.groupBy("manager_id").agg(
        F.sum("reports").alias("report_count"),
        flatten(age_arrays).alias("ages"),
        sort_array(array_distinct(flatten(collect_list("depts")))).alias("depts"),
    )


def management_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each employee's root manager and depth in the hierarchy, flagging missing managers and cycles."""
    chains = find_roots(
        read_table(spark, data_dir, "employees"), "emp_id", "manager_id"
    )
    chain_status = (
        when(col("top").isNull(), "loop")
        .when(col("broken"), "missing_manager")
        .otherwise("top")
    )
    return chains.select(
        "emp_id",
        col("top").alias("top_id"),
        col("depth").alias("chain_length"),
        chain_status.alias("chain_end"),
    )


def team_payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each employee's direct reports and roll up headcount and payroll over direct and indirect reports."""
    employees = read_table(spark, data_dir, "employees")
    team_totals = sum_descendants(
        employees, "emp_id", "manager_id", team_size=lit(1), team_payroll="salary"
    )
    return team_totals.withColumnRenamed("children", "direct_reports")
