"""Employee name formatting, labels and hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, sha1, sha2

from tillworks.functions.udfs import register_functions
from tillworks.sources.tables import read_table


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name in title case and its length, using two UDFs that remain registered for SQL queries."""
    register_functions(spark)
    return read_table(spark, data_dir, "employees").selectExpr(
        "emp_id",
        "title_case(emp_name) AS title_name",
        "text_length(emp_name) AS name_length",
    )


def employee_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's 'salary|age' label, name length and whether the name contains 'Li' or 'li'."""
    return read_table(spark, data_dir, "employees").select(
        "emp_id",
        concat("salary", lit("|"), "age").alias("salary_age"),
        length("emp_name").alias("name_length"),
        col("emp_name").rlike("[Ll]i").alias("name_has_li"),
    )


def employee_name_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHA-1 and SHA-256 digests of each name and a 32-bit hash of name and age for record matching.

    The digests are unsalted and vulnerable to dictionary attacks, so they do not anonymise the names.
    """
    name_bytes = col("emp_name").cast("binary")
    return read_table(spark, data_dir, "employees").select(
        "emp_id",
        sha1(name_bytes).alias("name_sha1"),
        sha2(name_bytes, 256).alias("name_sha256"),
        F.hash("emp_name", "age").alias("name_age_hash"),
    )
