"""Order sorting jobs. The sort position is stored in a column, so it survives later shuffles and writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col

from tillworks.operators.top_k import get_top_k
from tillworks.operators.windows import SplitWindow, descending
from tillworks.sources.tables import ORDER_COLUMNS, read_table, physical_row_id


def first_orders_by_customer(
    spark: SparkSession, data_dir: str, count: int = 7
) -> DataFrame:
    """Return the first `count` orders sorted by customer, status and order ID, excluding null customer IDs."""
    orders = read_table(spark, data_dir, "retail_orders").filter(
        col("customer_id").isNotNull()
    )
    return get_top_k(
        orders, ["customer_id", asc_nulls_first("order_status"), "order_id"], count
    )


def orders_sorted_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to orders sorted by status, customer ID (descending) and order ID."""
    orders = read_table(spark, data_dir, "retail_orders").withColumn(
        "copy", physical_row_id()
    )
    window = SplitWindow(
        orders, [], ["order_status", *descending("customer_id"), "order_id"], ["copy"]
    )
    return window.numbered(orders, "sort_position").select(
        "sort_position", *ORDER_COLUMNS
    )
