"""Revenue per product and per order, exact to the cent. Duplicate items are counted unless a job states otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.money import money_sum, money_sum_or_zero
from tillworks.operators.joins import hinted_join
from tillworks.operators.top_k import get_top_k
from tillworks.operators.windows import SplitWindow
from tillworks.scratch import materialize_to_parquet
from tillworks.sources.catalog import register_view
from tillworks.sources.tables import filter_by_order_range, read_table

_REVENUE_BY_STATUS_SQL = """
    SELECT /*+ MERGE(totals) */
           orders.order_status,
           count(*) AS order_count,
           count_if(totals.revenue >= :large_order) AS large_orders,
           CAST(coalesce(sum(totals.revenue), 0) AS DECIMAL(18, 2)) AS revenue
    FROM (SELECT order_id, first(order_status) AS order_status FROM IDENTIFIER(:orders) GROUP BY order_id) orders
    LEFT JOIN IDENTIFIER(:totals) totals USING (order_id)
    GROUP BY orders.order_status
"""


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue per product across all order items."""
    items = read_table(spark, data_dir, "order_items")
    return items.groupBy("product_id").agg(money_sum("subtotal").alias("revenue"))


def best_selling_products(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top `count` catalog products by revenue, with their names and categories."""
    catalog = read_table(spark, data_dir, "products").select(
        "product_id", "category_id", "product_name"
    )
    product_revenue = hinted_join(
        revenue_by_product(spark, data_dir), catalog, "product_id", "inner", "broadcast"
    )
    return get_top_k(product_revenue, [desc_nulls_last("revenue"), "product_id"], count)


def order_revenue_totals(
    spark: SparkSession,
    data_dir: str,
    lowest_order: int | None = None,
    highest_order: int | None = None,
) -> DataFrame:
    """Compute revenue and item count per order."""
    items = filter_by_order_range(
        read_table(spark, data_dir, "order_items"), lowest_order, highest_order
    )
    return items.groupBy("order_id").agg(
        money_sum_or_zero("subtotal").alias("revenue"), F.count("*").alias("item_count")
    )


def order_top_item(
    spark: SparkSession,
    data_dir: str,
    lowest_order: int | None = None,
    highest_order: int | None = None,
) -> DataFrame:
    """Return each order's maximum subtotal and its item ID, or 0 and null if the order has only refunds."""
    sale_struct = when(col("subtotal") >= 0, struct("subtotal", "item_id"))
    items = filter_by_order_range(
        read_table(spark, data_dir, "order_items"), lowest_order, highest_order
    )
    top_items = items.groupBy("order_id").agg(F.max(sale_struct).alias("top"))
    return top_items.select(
        "order_id",
        coalesce("top.subtotal", lit(0).cast("float")).alias("max_subtotal"),
        col("top.item_id").alias("top_item_id"),
    )


def order_range_figures(
    spark: SparkSession,
    data_dir: str,
    lowest_order: int | None = None,
    highest_order: int | None = None,
) -> DataFrame:
    """Compute units sold and maximum subtotal for each order in an ID range, both per order and cumulatively."""
    items = filter_by_order_range(
        read_table(spark, data_dir, "order_items"), lowest_order, highest_order
    )
    agg_exprs = zeroifnull(F.sum("quantity")).alias("units_sold"), F.max(
        "subtotal"
    ).alias("max_subtotal")
    order_stats = materialize_to_parquet(
        items.filter(col("order_id").isNotNull()).groupBy("order_id").agg(*agg_exprs),
        "order-figures",
    )
    window = SplitWindow(order_stats, [], ["order_id"])
    return window.running(
        order_stats,
        range_units=("sum", "units_sold"),
        range_max_subtotal=("max", "max_subtotal"),
    )


def revenue_by_status(
    spark: SparkSession, data_dir: str, large_order_threshold: int = 500
) -> DataFrame:
    """Compute order count, large order count and revenue per status using parameterised SQL over temp views.

    Orders and items are both deduplicated. Per-order totals remain available to
    all sessions as `global_temp.order_revenue`.
    """
    items = (
        read_table(spark, data_dir, "order_items")
        .select("order_id", "item_id", "subtotal")
        .distinct()
    )
    totals = items.groupBy("order_id").agg(
        money_sum_or_zero("subtotal").alias("revenue")
    )
    sql_params = {
        "orders": register_view(
            read_table(spark, data_dir, "retail_orders"), "exported_orders"
        ),
        "totals": register_view(totals, "order_revenue", all_sessions=True),
        "large_order": large_order_threshold,
    }
    return spark.sql(_REVENUE_BY_STATUS_SQL, sql_params)
