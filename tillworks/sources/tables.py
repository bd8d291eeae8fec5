"""Schemas and readers for the input tables."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.filesystem import literal_pattern, path_exists

SCHEMAS = {
    "retail_orders": "order_id bigint, order_date string, customer_id bigint, order_status string",
    "order_items": (
        "item_id bigint, order_id bigint, product_id bigint, quantity int, "
        "subtotal float, product_price float"
    ),
    "products": (
        "product_id bigint, category_id bigint, product_name string, description string, "
        "price string, image_url string"
    ),
    "order_updates": (
        "update_id bigint, order_status string, customer_id bigint, order_id bigint, order_date string, "
        "changed_at timestamp_ntz, received_at timestamp_ntz, details string"
    ),
    "csv_lines": "line_id bigint, folder string, file_name string, line string",
    "addresses": "customer_id bigint, street string, city string",
    "parcel_checks": (
        "check_id bigint, day_abbrev string, label1 string, label2 string, weight1 double, weight2 double"
    ),
    "day_names": "abbrev string, day_name string",
    "employees": (
        "emp_id bigint, emp_name string, manager_id bigint, dept string, state string, "
        "salary bigint, age bigint"
    ),
    "test_scores": "student_name string, class_name string, test1 int, test2 int, test3 int",
    "student_profiles": (
        "student_id bigint, first_name string, last_name string, languages array<string>, "
        "properties map<string,string>, scores1 array<bigint>, scores2 array<bigint>, "
        "attempts array<array<bigint>>, answers array<struct<question:int,choice:string>>"
    ),
}

ORDER_COLUMNS = ["order_id", "order_date", "customer_id", "order_status"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{literal_pattern(data_dir)}/{name}.parquet"
    )


def filter_by_order_range(
    df: DataFrame, min_order_id: int | None, max_order_id: int | None
) -> DataFrame:
    """Filter by optional, inclusive `order_id` bounds. Parquet predicate pushdown skips data outside the range."""
    if min_order_id is not None:
        df = df.where(col("order_id") >= min_order_id)
    return df if max_order_id is None else df.where(col("order_id") <= max_order_id)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Check whether the table exists in `data_dir`, even if it is empty."""
    return path_exists(spark, f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, processing existing files first and then new files as they arrive."""
    # Fail fast: Spark would treat a nonexistent path as an empty stream.
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    # By default, Spark skips files whose timestamp is more than a week older than the newest file's.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or glob. The braces make this a glob, so a single file works too.
    return reader.parquet(f"{literal_pattern(data_dir)}/{{{name}.parquet}}")


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local records. Arrow avoids a Python worker on each scan."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def physical_row_id() -> Column:
    """Return a row ID that distinguishes duplicate rows and is stable across scans of a Parquet table."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")
