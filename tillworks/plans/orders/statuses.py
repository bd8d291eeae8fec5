"""Order status counts and codes. Statuses are compared without normalisation, and duplicate rows are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lower, when

from tillworks.operators.windows import SplitWindow, descending
from tillworks.scratch import checkpoint_eagerly
from tillworks.sources.tables import read_table


def completed_orders_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed orders per year, taken from the first four characters of `order_date`."""
    orders = read_table(spark, data_dir, "retail_orders")
    return (
        orders.filter(orders.order_status == "COMPLETE")
        .groupBy(orders.order_date.substr(1, 4).alias("order_year"))
        .agg(count("*").alias("order_count"))
    )


def status_counts_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status and assign row numbers by descending count."""
    by_status = read_table(spark, data_dir, "retail_orders").groupBy("order_status")
    counts = checkpoint_eagerly(by_status.agg(count("*").alias("order_count")))
    # Status is free text, so a malformed export may have too many distinct values to sort in one task.
    window = SplitWindow(counts, [], [*descending("order_count"), "order_status"])
    return window.numbered(counts, "sort_position")


def order_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status with its lowercase form and short code."""
    status = col("order_status")
    status_code = (
        when(status == "CLOSED", "CL")
        .when(status == "COMPLETE", "CO")
        .otherwise("other")
    )
    return read_table(spark, data_dir, "retail_orders").select(
        "order_id",
        status,
        lower(status).alias("status_lower"),
        status_code.alias("status_code"),
    )


def order_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders matching each common report filter in a single scan."""
    status = col("order_status")
    filters = {
        "id_10_to_20": col("order_id").between(10, 20),
        "has_closed": status.contains("CLOSED"),
        "closed_or_pending": status.isin("CLOSED", "PENDING"),
        "begins_pending": status.startswith("PENDING"),
        "ends_complete": status.endswith("COMPLETE"),
        "first_of_month": col("order_date").like("____-__-01%"),
    }
    return read_table(spark, data_dir, "retail_orders").agg(
        count("*").alias("total_rows"),
        *(count_if(predicate).alias(name) for name, predicate in filters.items())
    )
