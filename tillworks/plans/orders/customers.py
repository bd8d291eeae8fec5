"""Customer activity, retention and order history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillworks.functions.dates import leading_day, extract_month_part
from tillworks.functions.money import from_cents, to_cents
from tillworks.plans.orders.items import items_of_orders
from tillworks.sources.tables import read_table

JULY, AUGUST = "07", "08"


def july_august_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who ordered in July, in August, in either month, in both, and in July only.

    Two flags per customer give the union, the intersection and the difference in one shuffle.
    """
    orders = read_table(spark, data_dir, "retail_orders").withColumn(
        "month", extract_month_part("order_date")
    )
    month = col("month")
    in_july = col("july")
    in_august = col("august")
    return (
        orders.filter(col("customer_id").isNotNull() & month.isin(JULY, AUGUST))
        .groupBy("customer_id")
        .agg(
            bool_or(month == JULY).alias("july"),
            bool_or(month == AUGUST).alias("august"),
        )
        .agg(
            count_if(in_july).alias("in_july"),
            count_if(in_august).alias("in_august"),
            count("*").alias("in_either"),
            count_if(in_july & in_august).alias("in_both"),
            count_if(in_july & ~in_august).alias("july_only"),
        )
    )


def monthly_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers retained, gained and churned month over month, from the first order month to the last.

    Each order is exploded into its own month and the following month to avoid a self-join.
    """
    orders = read_table(spark, data_dir, "retail_orders")
    activity = orders.select(
        "customer_id", trunc(leading_day("order_date"), "month").alias("month")
    ).dropna()
    months_ago = col("months_ago")
    is_active = col("now")
    was_active = col("before")
    counts = (
        activity.withColumn("months_ago", explode(lit([0, 1])))
        .groupBy("customer_id", add_months("month", months_ago).alias("order_month"))
        .agg(
            bool_or(months_ago == 0).alias("now"),
            bool_or(months_ago == 1).alias("before"),
        )
        .groupBy("order_month")
        .agg(
            count_if(is_active).alias("customer_count"),
            count_if(is_active & was_active).alias("kept"),
            count_if(is_active & ~was_active).alias("gained"),
            count_if(was_active & ~is_active).alias("lost"),
        )
    )

    # Fill missing months with zeros. The month after the last order has a null lead, so posexplode drops it.
    month = col("order_month")
    span_end = add_months(lead(month).over(Window.orderBy(month)), -1)
    spans = counts.withColumn(
        "span", sequence(month, span_end, expr("INTERVAL 1 MONTH"))
    )
    gap_filled = spans.select(
        *counts.columns[1:], posexplode("span").alias("quiet", "order_month")
    )
    metrics = (
        when(col("quiet") == 0, col(name)).otherwise(0).alias(name)
        for name in counts.columns[1:]
    )
    return gap_filled.select("order_month", *metrics)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, distinct product count, revenue, and first and last dated orders."""
    orders = read_table(spark, data_dir, "retail_orders").filter(
        col("customer_id").isNotNull()
    )
    items = read_table(spark, data_dir, "order_items").select(
        "item_id", "order_id", "product_id", "subtotal"
    )

    purchase_totals = (
        items_of_orders(
            items, orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
        )
        .groupBy("customer_id")
        .agg(
            count_distinct("product_id").alias("products"),
            F.sum(to_cents("subtotal")).alias("cents"),
        )
    )
    dated_order = when(
        col("day").isNotNull(), struct("day", "order_id", "order_status")
    )
    order_summary = (
        orders.select(
            "order_id",
            "customer_id",
            "order_status",
            leading_day("order_date").alias("day"),
        )
        .distinct()
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.min(dated_order).alias("first"),
            F.max(dated_order).alias("last"),
        )
    )
    return order_summary.join(purchase_totals, "customer_id", "left").select(
        "customer_id",
        "order_count",
        zeroifnull("products").alias("product_count"),
        from_cents(zeroifnull("cents")).alias("revenue"),
        col("first.day").alias("first_day"),
        col("first.order_status").alias("first_status"),
        col("last.day").alias("last_day"),
        col("last.order_status").alias("last_status"),
    )
