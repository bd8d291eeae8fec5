"""Company-wide salary statistics and stratified employee sampling for pay analysis."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, pmod, when, zeroifnull

from tillworks.functions.statistics import skew
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranges import aggregate_below
from tillworks.scratch import materialize_to_parquet
from tillworks.sources.tables import read_table

# Sampling fraction per state for the stratified sample; unlisted states are excluded.
STATE_FRACTIONS = MappingProxyType({"NY": 0.5, "AZ": 0.5, "CA": 0.5})


def salary_skew_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary skewness per state and company-wide."""
    employees = read_table(spark, data_dir, "employees")
    # Skewness is shift-invariant; subtracting the minimum salary preserves floating-point precision.
    min_salary = employees.agg(F.min("salary")).scalar()
    employees = employees.select("state", (col("salary") - min_salary).alias("salary"))

    state_stats = employees.groupBy("state").agg(
        count("salary").alias("salary_count"), skew("salary").alias("state_skew")
    )
    return state_stats.withColumn(
        "company_skew", employees.agg(skew("salary")).scalar()
    )


def dept_pay_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each department, count employees in other departments earning below, and at or above, its mean salary.

    To avoid cross joining departments and employees, one sorted pass over the distinct salaries
    counts all employees below each mean, and the department's own employees are then subtracted.
    """
    employees = (
        read_table(spark, data_dir, "employees").select("dept", "salary").dropna()
    )
    dept_salary_counts = materialize_to_parquet(
        employees.groupBy("dept", "salary").count(), "salary-levels"
    )

    headcount = F.sum("count")
    payroll = F.sum(col("salary").cast("decimal(19,0)") * col("count"))
    # An integer salary is below the exact mean if and only if it is below the ceiling of the mean.
    mean_ceiling = call_function("div", payroll + pmod(-payroll, headcount), headcount)
    dept_stats = dept_salary_counts.groupBy("dept").agg(
        headcount.alias("staff_count"),
        (payroll.cast("double") / headcount).alias("avg_salary"),
        mean_ceiling.alias("bar"),
    )

    same_dept_below = F.sum(when(col("salary") < col("bar"), col("count")).otherwise(0))
    dept_stats = (
        lookup_join(dept_salary_counts, dept_stats, "dept")
        .groupBy(dept_stats.columns)
        .agg(same_dept_below.alias("insiders_below"))
    )
    salary_counts = dept_salary_counts.groupBy(col("salary").alias("bar")).agg(
        headcount.alias("heads")
    )
    dept_stats = aggregate_below(
        dept_stats, salary_counts, [], "bar", all_below=("sum", "heads")
    )

    other_dept_below = zeroifnull("all_below") - col("insiders_below")
    other_dept_headcount = dept_salary_counts.agg(headcount).scalar() - col(
        "staff_count"
    )
    return dept_stats.select(
        "dept",
        "staff_count",
        "avg_salary",
        other_dept_below.alias("outsiders_below"),
        (other_dept_headcount - other_dept_below).alias("outsiders_at_or_above"),
    )


def employee_stratified_sample(
    spark: SparkSession,
    data_dir: str,
    fractions: Mapping[str, float] = STATE_FRACTIONS,
    seed: int = 0,
) -> DataFrame:
    """Sample employees stratified by state, using the per-state probabilities in `fractions`."""
    employees = read_table(spark, data_dir, "employees").drop("manager_id")
    return employees.filter(col("state").isin(*fractions)).sampleBy(
        "state", dict(fractions), seed
    )
