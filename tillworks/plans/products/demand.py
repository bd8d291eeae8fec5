"""Jobs that join the product catalog with order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillworks.functions.money import from_cents, to_cents
from tillworks.operators.joins import lookup_join
from tillworks.sources.tables import read_table


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order items to the catalog to add the product name, category and an `in_catalog` flag."""
    items = read_table(spark, data_dir, "order_items").select(
        "item_id", "product_id", "subtotal"
    )
    catalog = read_table(spark, data_dir, "products").select(
        "product_id", lit(True).alias("listed"), "category_id", "product_name"
    )
    return lookup_join(items, catalog, "product_id").select(
        *items.columns,
        col("listed").isNotNull().alias("in_catalog"),
        "category_id",
        "product_name"
    )


def products_ever_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog products that appear in at least one order item."""
    catalog = read_table(spark, data_dir, "products").drop("description", "image_url")
    ordered_product_ids = (
        read_table(spark, data_dir, "order_items").select("product_id").distinct()
    )
    return catalog.join(ordered_product_ids, "product_id", "left_semi")


def catalog_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item count, units sold and revenue per catalog product, with zeros for unsold products."""
    sales = (
        read_table(spark, data_dir, "order_items")
        .groupBy("product_id")
        .agg(
            count("*").alias("items"),
            F.sum("quantity").alias("units"),
            F.sum(to_cents("subtotal")).alias("cents"),
        )
    )
    return sales.join(
        read_table(spark, data_dir, "products"), "product_id", "right"
    ).select(
        "product_id",
        "category_id",
        zeroifnull("items").alias("item_count"),
        zeroifnull("units").alias("units_sold"),
        from_cents(zeroifnull("cents")).alias("revenue"),
    )
