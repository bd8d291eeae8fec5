"""Reshape, aggregate and model test scores. Input rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    least,
    monotonically_increasing_id,
    zeroifnull,
)

from tillworks.operators.joins import lookup_join
from tillworks.operators.regression import fit_linear, predict_linear
from tillworks.operators.summaries import pivot
from tillworks.scratch import new_scratch_path
from tillworks.sources.formats import PARQUET
from tillworks.sources.tables import read_table

CLASSES = ("Algebra", "Biology", "Drawing", "English", "History", "Music")
TESTS = ("test1", "test2", "test3")
MAX_MARK = 100


def score_pivot(
    spark: SparkSession, data_dir: str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return each student's mean `test1` score, with one column per class.

    Column names are lowercased; use `gradebook_export` for class names that differ only in case.
    """
    if len({name.lower() for name in classes}) < len(classes):
        raise ValueError(f"the classes must differ in more than case: {list(classes)}")
    pivoted_df = pivot_mean_first_marks(
        read_table(spark, data_dir, "test_scores"), classes
    )
    return pivoted_df.toDF(*(name.lower() for name in pivoted_df.columns))


def score_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the mean `test1` scores for English and History into rows, keeping nulls."""
    classes = ["English", "History"]
    pivoted_df = pivot_mean_first_marks(
        read_table(spark, data_dir, "test_scores"), classes
    )
    return pivoted_df.unpivot("student_name", classes, "class_name", "test1_avg")


def pivot_mean_first_marks(scores: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Pivot mean `test1` scores to one row per student and one column per class."""
    return pivot(scores, ["student_name"], "class_name", classes, "test1", avg)


def score_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's three test scores as an array, along with their maximum and minimum."""
    return read_table(spark, data_dir, "test_scores").select(
        "student_name",
        "class_name",
        array(*TESTS).alias("marks"),
        greatest(*TESTS).alias("best_mark"),
        least(*TESTS).alias("worst_mark"),
    )


def mark_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count score frequencies across all tests, covering 0 to `MAX_MARK` plus any out-of-range scores."""
    scores = read_table(spark, data_dir, "test_scores")
    observed_scores = scores.selectExpr(
        f"stack({len(TESTS)}, {', '.join(TESTS)}) AS mark"
    ).dropna()
    score_range = spark.range(MAX_MARK + 1, numPartitions=1).select(
        col("id").cast("int").alias("mark")
    )
    counts = score_range.join(observed_scores.groupBy("mark").count(), "mark", "full")
    return counts.select("mark", zeroifnull("count").alias("times_given"))


def score_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a unique 64-bit ID without a shuffle. IDs increase within a file but have gaps."""
    return read_table(spark, data_dir, "test_scores").withColumn(
        "row_id", monotonically_increasing_id()
    )


def final_test_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_training_rows: int = 10,
    mode: str = "error",
) -> DataFrame:
    """Fit a per-class linear regression of `test3` on `test1` and `test2`, and predict missing `test3` scores.

    Writes the `models` and `predictions` subdirectories, and returns the models.
    """
    base_dir = output_dir or new_scratch_path(spark, "final-test-model")
    scores = read_table(spark, data_dir, "test_scores")
    *features, target = TESTS

    fitted_models = fit_linear(scores, "class_name", features, target).filter(
        col("training_rows") >= min_training_rows
    )
    models = PARQUET.export(fitted_models, f"{base_dir}/models", mode)

    missing_target_df = scores.filter(col(target).isNull()).dropna(subset=features)
    predictions = lookup_join(
        missing_target_df, models.dropna(subset=["intercept"]), "class_name", "inner"
    ).select(
        "student_name",
        "class_name",
        *features,
        predict_linear(features).alias(f"predicted_{target}"),
    )
    PARQUET.write(predictions, f"{base_dir}/predictions", mode)

    weights = (
        col("weights")[i].alias(f"{name}_weight") for i, name in enumerate(features)
    )
    return models.select(
        "class_name", "training_rows", "intercept", *weights, "rms_error"
    )
