"""Product price comparisons. Products whose price does not parse to a valid amount are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.money import MONEY_TYPE, parse_price
from tillworks.operators.joins import join_group_aggregates
from tillworks.operators.ranges import aggregate_below
from tillworks.operators.top_k import get_top_k, get_top_k_per_group
from tillworks.sources.tables import read_table


def top_priced_products(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the `count` most expensive products, breaking ties by lowest product ID."""
    return get_top_k(
        _read_priced_products(spark, data_dir), [desc("price"), "product_id"], count
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the `count` most expensive products per category, breaking ties by lowest product ID."""
    products = _read_priced_products(spark, data_dir)
    top_products = get_top_k_per_group(
        products, ["category_id"], [desc("price"), "product_id"], count
    )
    return top_products.select(
        "category_id", "sort_position", "product_id", "product_name", "price"
    )


def cheaper_alternatives(
    spark: SparkSession, data_dir: str, percent_off: int = 20
) -> DataFrame:
    """Count each product's same-category alternatives up to `percent_off`% cheaper and find the closest in price.

    To avoid a self-join, the count is the number of products below the product's price minus the
    number below the lower bound. Both cumulative counts come from one sorted pass over the prices.
    """
    products = (
        _read_priced_products(spark, data_dir)
        .drop("product_name")
        .dropna(subset=["category_id"])
    )
    price_counts = products.groupBy("category_id", "price").agg(
        F.count("*").alias("products"), F.min("product_id").alias("first_id")
    )

    lower_bound = ceil(col("price") * (100 - percent_off) / 100, 2).cast(MONEY_TYPE)
    bounds = array(
        struct(col("price").alias("bound"), lit(1).alias("sign")),
        struct(lower_bound.alias("bound"), lit(-1).alias("sign")),
    )
    cumulative_stats = aggregate_below(
        price_counts.select("category_id", "price", inline(bounds)),
        price_counts.withColumn("bound", col("price")),
        ["category_id"],
        "bound",
        cheaper=("sum", "products"),
        dearest=("max", struct("price", "first_id")),
    )
    alternatives = cumulative_stats.groupBy("category_id", "price").agg(
        F.sum(col("sign") * zeroifnull("cheaper")).alias("alternative_count"),
        F.max("dearest").alias("dearest"),
    )

    closest = when(col("alternative_count") > 0, col("dearest"))
    return join_group_aggregates(
        products, alternatives, ["category_id", "price"]
    ).select(
        *products.columns,
        "alternative_count",
        closest["first_id"].alias("closest_id"),
        closest["price"].alias("closest_price"),
    )


def _read_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    parsed = products.select(
        "product_id", "category_id", "product_name", parse_price("price").alias("price")
    )
    return parsed.filter(col("price").isNotNull())
