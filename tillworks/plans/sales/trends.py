"""Gap-filled revenue time series. Rows are deduplicated, and orders without a valid date are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lag,
    trunc,
    unix_date,
    zeroifnull,
)

from tillworks.functions.dates import leading_day
from tillworks.functions.money import from_cents, to_cents
from tillworks.operators.joins import deduplicate_by_key
from tillworks.operators.multisets import append
from tillworks.operators.ranges import add_range_sums
from tillworks.operators.summaries import build_date_spine, cross_join_periods
from tillworks.plans.orders.items import items_of_orders
from tillworks.scratch import checkpoint_eagerly
from tillworks.sources.catalog import register_view
from tillworks.sources.tables import read_table


def category_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category from completed orders, with month-over-month change and monthly rank."""
    completed = read_table(spark, data_dir, "retail_orders").filter(
        col("order_status") == "COMPLETE"
    )
    orders = _order_days(completed).select(
        "order_id", trunc("order_day", "month").alias("order_month")
    )
    items = read_table(spark, data_dir, "order_items").select(
        "item_id", "order_id", "product_id", "subtotal"
    )
    catalog = (
        read_table(spark, data_dir, "products")
        .select("product_id", "category_id")
        .dropna()
    )

    # Pre-aggregate by product and month so hot product keys do not skew the catalog join.
    sales = (
        items_of_orders(items.dropna(), orders)
        .groupBy("product_id", "order_month")
        .agg(F.sum(to_cents("subtotal")).alias("cents"))
        .join(catalog, "product_id")
    )
    category_months = cross_join_periods(
        catalog.select("category_id").distinct(), orders, "order_month"
    )
    monthly_totals = (
        append(sales, category_months, fill_missing=True)
        .groupBy("category_id", "order_month")
        .agg(zeroifnull(F.sum("cents")).alias("cents"))
    )

    prev_month_cents = lag("cents").over(
        Window.partitionBy("category_id").orderBy("order_month")
    )
    rank = F.rank().over(Window.partitionBy("order_month").orderBy(desc("cents")))
    return monthly_totals.select(
        "category_id",
        "order_month",
        from_cents("cents").alias("revenue"),
        from_cents(col("cents") - prev_month_cents).alias("revenue_change"),
        rank.cast("bigint").alias("month_rank"),
    )


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, view: str = "daily_revenue_trend"
) -> DataFrame:
    """Compute order count, revenue and rolling 7-day revenue per calendar day, and register a SQL view.

    Daily totals are checkpointed, so querying the view does not rescan the orders.
    """
    totals = checkpoint_eagerly(_compute_daily_totals(spark, data_dir))
    filled_totals = (
        build_date_spine(totals, "order_day")
        .join(totals, "order_day", "left")
        .fillna(0)
    )
    trend = add_range_sums(
        filled_totals, [], unix_date("order_day"), -6, 0, week_cents="cents"
    ).select(
        "order_day",
        "order_count",
        from_cents("cents").alias("revenue"),
        from_cents("week_cents").alias("revenue_7_days"),
    )
    return spark.table(register_view(trend, view))


def _compute_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _order_days(read_table(spark, data_dir, "retail_orders"))
    items = (
        read_table(spark, data_dir, "order_items")
        .select("item_id", "order_id", "subtotal")
        .dropna()
    )
    revenue = (
        items_of_orders(items, orders)
        .groupBy("order_day")
        .agg(F.sum(to_cents("subtotal")).alias("cents"))
    )
    return (
        orders.groupBy("order_day")
        .agg(count("*").alias("order_count"))
        .join(revenue, "order_day", "left")
    )


def _order_days(orders: DataFrame) -> DataFrame:
    """Return `order_id` and `order_day` for each distinct order with a valid date."""
    # Spark would infer this filter only on join branches. Applying it here lets all consumers reuse one shuffle.
    orders = orders.filter(isnotnull("order_id"))
    return deduplicate_by_key(
        orders.select("order_id", leading_day("order_date").alias("order_day")),
        "order_id",
    ).dropna()
