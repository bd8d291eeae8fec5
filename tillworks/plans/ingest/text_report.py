"""Summary metrics computed directly from raw text lines, for profiling data before it is loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, split, when, zeroifnull

from tillworks.functions import ColumnOrName
from tillworks.functions.money import MONEY_TYPE
from tillworks.plans.ingest.raw_lines import (
    read_lines_from_files,
    read_lines_from_table,
)

_FOLDERS = ("orders", "order_items")

# A valid line, when split on every comma, has the expected field count and numeric values where required.
_ORDER_LINE_PATTERN = r"\A[0-9]+,[^,]*,[^,]*,[^,]*\z"
_ITEM_LINE_PATTERN = (
    r"\A[^,]*,[0-9]+,[^,]*,-?[0-9]{1,9},-?[0-9]{1,9}(?:\.[0-9]{1,2})?,[^,]*\z"
)


def retail_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join row counts, closed orders, units sold and the maximum subtotal from raw order and item lines."""
    return compute_summary_metrics(read_lines_from_table(spark, data_dir, _FOLDERS))


def report_text_folders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary metrics for the text files in the `orders` and `order_items` subdirectories."""
    return compute_summary_metrics(read_lines_from_files(spark, input_dir, _FOLDERS))


def compute_summary_metrics(lines: DataFrame) -> DataFrame:
    """Aggregate order and item lines into one row of metrics, counting invalid lines in `skipped_lines`.

    Join cardinalities are derived from the line counts per order, so no joins are executed.
    """
    folder = col("folder")
    line = col("line")
    fields = col("fields")
    is_order = col("is_order")
    is_item = col("is_item")
    parsed_lines = lines.select(
        ((folder == "orders") & line.rlike(_ORDER_LINE_PATTERN)).alias("is_order"),
        ((folder == "order_items") & line.rlike(_ITEM_LINE_PATTERN)).alias("is_item"),
        split(line, ",").alias("fields"),
    )
    order_metrics = parsed_lines.groupBy(
        when(is_order, fields[0]).when(is_item, fields[1])
    ).agg(
        count("*").alias("lines"),
        count_if(is_order).alias("orders"),
        count_if(is_item).alias("items"),
        count_if(when(is_order, fields[3] == "CLOSED")).alias("closed"),
        F.sum(when(is_item, fields[3].cast("bigint"))).alias("units"),
        F.max(when(is_item, fields[4].cast(MONEY_TYPE))).alias("subtotal"),
    )

    def sum_or_zero(column: ColumnOrName) -> Column:
        return zeroifnull(F.sum(column))

    match_count = col("orders") * col("items")
    valid_line_count = col("orders") + col("items")
    return order_metrics.agg(
        sum_or_zero(match_count).alias("inner_rows"),
        sum_or_zero(
            when(match_count > 0, match_count).otherwise(valid_line_count)
        ).alias("outer_rows"),
        sum_or_zero("closed").alias("closed_orders"),
        sum_or_zero("units").alias("units_sold"),
        F.max("subtotal").alias("max_subtotal"),
        sum_or_zero(col("lines") - valid_line_count).alias("skipped_lines"),
    )
