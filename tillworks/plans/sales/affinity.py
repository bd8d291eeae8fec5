"""Product affinity: distinct customer estimates, market basket analysis and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

from tillworks.operators.baskets import count_cooccurrences
from tillworks.operators.joins import lookup_join
from tillworks.operators.recommend import recommend_products
from tillworks.scratch import materialize_to_parquet
from tillworks.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches stay small and are exact.
_SKETCH_BITS = 14


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with per-pair and per-product order counts."""
    pairs = count_cooccurrences(
        read_table(spark, data_dir, "order_items"), "order_id", "product_id"
    )
    return pairs.toDF("product_a", "product_b", "shared_orders", "orders_a", "orders_b")


def product_customer_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per product using mergeable HyperLogLog sketches."""
    customer_estimate = hll_sketch_estimate(hll_sketch_agg("customer_id", _SKETCH_BITS))
    items = read_table(spark, data_dir, "order_items")
    purchases = _get_customer_product_pairs(
        read_table(spark, data_dir, "retail_orders"), items
    )
    return purchases.groupBy("product_id").agg(
        customer_estimate.alias("customer_estimate")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend catalog products that each customer has not yet ordered, based on their purchase history.

    Customers who have ordered no catalog products fall back to the products with the most buyers.
    """
    orders = read_table(spark, data_dir, "retail_orders")
    items = read_table(spark, data_dir, "order_items")
    catalog = read_table(spark, data_dir, "products").select(
        "product_id", "category_id"
    )
    purchases = materialize_to_parquet(
        _get_customer_product_pairs(orders, items).distinct(), "purchases"
    )
    return recommend_products(
        orders.select("customer_id").dropna(), catalog, purchases, count
    )


def _get_customer_product_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the customer ID and product ID of each order item where both are non-null."""
    order_customers = (
        orders.select("order_id", "customer_id").dropna().dropDuplicates(["order_id"])
    )
    order_products = items.select("order_id", "product_id").dropna()
    return lookup_join(order_products, order_customers, "order_id", "inner").drop(
        "order_id"
    )
