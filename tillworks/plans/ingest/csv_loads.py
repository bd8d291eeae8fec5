"""Load a shop's raw CSV lines into typed tables. Malformed lines never fail a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, trim, when

from tillworks.functions.money import parse_price
from tillworks.plans.ingest.raw_lines import read_lines_from_table
from tillworks.scratch import new_scratch_path
from tillworks.sources.csv_records import parse_records
from tillworks.sources.formats import PARQUET
from tillworks.sources.tables import SCHEMAS


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw order lines, flagging malformed records."""
    return flag_malformed(
        read_lines_from_table(spark, data_dir, ["orders"]), SCHEMAS["retail_orders"]
    )


def load_order_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw order item lines, flagging malformed records."""
    return flag_malformed(
        read_lines_from_table(spark, data_dir, ["order_items"]), SCHEMAS["order_items"]
    )


def load_products_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Parse the raw product lines, return the valid records, and quarantine the rest in `output_dir`."""
    accepted, rejected = validate_product_lines(
        read_lines_from_table(spark, data_dir, ["products"])
    )
    PARQUET.write(
        rejected, output_dir or new_scratch_path(spark, "product-quarantine"), mode
    )
    return accepted


def flag_malformed(lines: DataFrame, schema: str) -> DataFrame:
    """Return the `line_id`, any parseable fields and a `malformed` flag for each non-blank `line`."""
    records = parse_records(
        lines.select("line_id", "line").filter(trim("line") != ""), schema
    )
    return records.withColumn("malformed", col("problem").isNotNull()).drop(
        "line", "problem"
    )


def validate_product_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split product lines into valid typed records and rejected lines with their lineage columns and `problem`."""
    lineage_columns = ["line_id", "file_name", "line"]
    records = parse_records(
        lines.select(lineage_columns), SCHEMAS["products"], {"price": parse_price}
    )
    missing_id_error = when(col("product_id").isNull(), "missing product_id")
    records = records.withColumn("problem", coalesce("problem", missing_id_error))

    accepted = records.filter(col("problem").isNull()).drop(
        "file_name", "line", "problem"
    )
    rejected = records.filter(col("problem").isNotNull()).select(
        *lineage_columns, "problem"
    )
    return accepted, rejected
