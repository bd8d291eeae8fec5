"""Explode the array and map columns of student profiles into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    posexplode,
    posexplode_outer,
)

from tillworks.sources.tables import read_table


def language_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode languages with their array positions, keeping one row for students with no languages."""
    return read_table(spark, data_dir, "student_profiles").select(
        "student_id",
        "first_name",
        posexplode_outer("languages").alias("list_position", "language_name"),
    )


def property_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each student's properties map into one row per entry."""
    return read_table(spark, data_dir, "student_profiles").select(
        "student_id",
        "first_name",
        explode("properties").alias("property_key", "property_value"),
    )


def attempt_mark_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per score with its 1-based attempt number, keeping one row for attempts with no scores."""
    attempts = read_table(spark, data_dir, "student_profiles").select(
        "student_id", posexplode("attempts").alias("place", "marks")
    )
    return attempts.select(
        "student_id",
        (col("place") + 1).alias("attempt_no"),
        explode_outer("marks").alias("mark"),
    )


def language_property_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students for each combination of language and property.

    Each student's languages are deduplicated first, which avoids a distinct count.
    """
    distinct_languages = array_distinct("languages")
    return (
        read_table(spark, data_dir, "student_profiles")
        .select(explode(distinct_languages).alias("language_name"), "properties")
        .filter(col("language_name").isNotNull())
        .select(
            "language_name",
            explode("properties").alias("property_key", "property_value"),
        )
        .groupBy("language_name", "property_key", "property_value")
        .agg(count("*").alias("student_count"))
    )
