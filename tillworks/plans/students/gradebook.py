"""Export and read a wide gradebook with one column per class, supporting arbitrary class names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when

from tillworks.scratch import new_scratch_path
from tillworks.sources.filesystem import require_paths_absent
from tillworks.sources.formats import PARQUET
from tillworks.sources.tables import read_table, create_local_dataframe

MAX_CLASSES = 10_000

_COLUMN_MAPPING_SCHEMA = "column_no int, column_name string, class_name string"


def gradebook_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classes: Sequence[str | None] | None = None,
) -> DataFrame:
    """Write each student's mean `test1` score pivoted by class, and read it back in long format.

    `classes` defaults to all classes in the data, in code point order with nulls first. Column names
    are case-insensitive ('English' collides with 'english'), so the `marks` table uses numbered
    columns and the `classes` table maps them to class names. Neither directory may already exist.
    """
    gradebook_dir = output_dir or new_scratch_path(spark, "gradebook")
    require_paths_absent(spark, f"{gradebook_dir}/marks", f"{gradebook_dir}/classes")
    scores = read_table(spark, data_dir, "test_scores")
    if classes is None:
        distinct_classes = (
            scores.select("class_name")
            .distinct()
            .orderBy("class_name")
            .limit(MAX_CLASSES + 1)
        )
        classes = [name for (name,) in distinct_classes.collect()]
    if len(set(classes)) < len(classes) or len(classes) > MAX_CLASSES:
        raise ValueError(
            f"a gradebook needs different classes, and at most {MAX_CLASSES}"
        )

    column_mapping = [
        {"column_no": n, "column_name": f"class_{n}", "class_name": name}
        for n, name in enumerate(classes, 1)
    ]
    agg_exprs = (
        avg(
            when(col("class_name").eqNullSafe(column["class_name"]), col("test1"))
        ).alias(column["column_name"])
        for column in column_mapping
    )
    gradebook = (
        scores.groupBy("student_name").agg(*agg_exprs)
        if column_mapping
        else scores.select("student_name").distinct()
    )
    PARQUET.write(gradebook, f"{gradebook_dir}/marks")
    PARQUET.write(
        create_local_dataframe(spark, column_mapping, _COLUMN_MAPPING_SCHEMA),
        f"{gradebook_dir}/classes",
    )
    return read_gradebook(spark, gradebook_dir)


def read_gradebook(spark: SparkSession, gradebook_dir: str) -> DataFrame:
    """Read an exported gradebook and unpivot it to one row per student and class, keeping null scores."""
    column_mapping = sorted(
        PARQUET.read(
            spark, f"{gradebook_dir}/classes", _COLUMN_MAPPING_SCHEMA
        ).collect()
    )
    schema = ", ".join(
        [
            "student_name string",
            *(f"{column.column_name} double" for column in column_mapping),
        ]
    )
    score_structs = (
        struct(
            lit(column_no),
            lit(class_name).cast("string"),
            col(column_name).alias("cell"),
        )
        for column_no, column_name, class_name in column_mapping
    )
    score_array = array(*score_structs).cast(
        "array<struct<column_no: int, class_name: string, test1_avg: double>>"
    )
    return PARQUET.read(spark, f"{gradebook_dir}/marks", schema).select(
        "student_name", inline(score_array)
    )
