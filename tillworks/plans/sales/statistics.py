"""Summary statistics for order items. Duplicate rows are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    sum_distinct,
)

from tillworks.functions.money import to_cents
from tillworks.functions.statistics import deviation, skew, variance
from tillworks.operators.correlation import pair_moments, pooled_correlation
from tillworks.operators.joins import fits_broadcast
from tillworks.operators.summaries import profile_numeric_columns
from tillworks.sources.tables import read_table


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and approximate quartiles for each item column."""
    items = read_table(spark, data_dir, "order_items")
    return profile_numeric_columns(items, items.columns)


def subtotal_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min, max, variance, standard deviation and skewness of subtotals."""
    subtotal = col("subtotal").cast("double")
    return read_table(spark, data_dir, "order_items").agg(
        count(subtotal).alias("value_count"),
        avg(subtotal).alias("mean_value"),
        F.min(subtotal).alias("min_value"),
        F.max(subtotal).alias("max_value"),
        variance(subtotal).alias("population_variance"),
        variance(subtotal, sample=True).alias("sample_variance"),
        deviation(subtotal).alias("population_deviation"),
        deviation(subtotal, sample=True).alias("sample_deviation"),
        skew(subtotal).alias("skew"),
    )


def product_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity and price statistics and the distinct order count per product."""
    by_product = read_table(spark, data_dir, "order_items").groupBy("product_id")
    # Compute the two distinct aggregates separately; in one agg(), Spark would expand each row into three.
    order_counts = by_product.agg(count_distinct("order_id")).toDF(
        "ordered_id", "order_count"
    )
    product_stats = by_product.agg(
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.min("product_price").alias("min_price"),
        avg("product_price").alias("avg_price"),
        sum_distinct("quantity").alias("distinct_quantity_sum"),
    )
    return product_stats.join(
        order_counts, col("product_id").eqNullSafe(col("ordered_id"))
    ).select(
        *product_stats.drop("distinct_quantity_sum").columns,
        "order_count",
        "distinct_quantity_sum"
    )


def high_price_products(
    spark: SparkSession, data_dir: str, price_threshold: int = 200
) -> DataFrame:
    """Return products whose mean selling price exceeds `price_threshold`, with their maximum ordered quantity."""
    total_cents = col("cents")
    price_count = col("prices")
    return (
        read_table(spark, data_dir, "order_items")
        .groupBy("product_id")
        .agg(
            F.max("quantity").alias("max_quantity"),
            F.sum(to_cents("product_price")).alias("cents"),
            count("product_price").alias("prices"),
        )
        .filter(total_cents > price_count * price_threshold * 100)
        .select(
            "product_id",
            "max_quantity",
            (total_cents / (price_count * 100)).alias("avg_price"),
        )
    )


def quantity_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of quantity and unit price per category; unmatched products get a null category."""
    items = read_table(spark, data_dir, "order_items")
    corr_cols = ("quantity", "product_price")
    categories = read_table(spark, data_dir, "products").select(
        "product_id", "category_id"
    )
    if fits_broadcast(categories):
        moments = pair_moments(
            items.join(broadcast(categories), "product_id", "left"),
            "category_id",
            *corr_cols
        )
    else:
        moments = pair_moments(items, "product_id", *corr_cols).join(
            categories, "product_id", "left"
        )
    return pooled_correlation(moments, "category_id")
