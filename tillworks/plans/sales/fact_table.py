"""Sales fact table partitioned by month, with support for reloading individual partitions."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.functions.dates import leading_day
from tillworks.functions.money import to_money
from tillworks.operators.joins import lookup_join
from tillworks.plans.orders.items import items_of_orders
from tillworks.scratch import cached, new_scratch_path
from tillworks.sources.catalog import create_table, replace_partitions
from tillworks.sources.formats import PARQUET
from tillworks.sources.tables import read_table

SALES_TABLE = "sales_by_month"


def sales_fact_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = SALES_TABLE,
) -> DataFrame:
    """Load all sales into a table partitioned by month, then reload the latest month, which may be incomplete.

    Each run writes to a new subdirectory: table data goes to `sales`, and items without a matching
    order with a valid date go to `quarantine`. Orders and items are deduplicated.
    """
    run_dir = (
        f"{output_dir}/{uuid.uuid4().hex}"
        if output_dir
        else new_scratch_path(spark, "sales")
    )
    items = read_table(spark, data_dir, "order_items")
    orders = _get_dated_orders(read_table(spark, data_dir, "retail_orders"))
    has_order_date = col("order_day").isNotNull()
    with cached(
        lookup_join(items, orders, "order_id", distinct_by="item_id")
    ) as deduped_items:
        PARQUET.write(
            deduped_items.filter(~has_order_date).select(items.columns),
            f"{run_dir}/quarantine",
        )
        sales = _build_sales_facts(
            deduped_items.filter(has_order_date),
            read_table(spark, data_dir, "products"),
        )
        create_table(sales, table, f"{run_dir}/sales", ["order_month"], replace=True)

    (latest_month,) = spark.table(table).agg(F.max("order_month")).first()
    return reload_sales_months(
        spark, [latest_month] if latest_month else [], data_dir, table
    )


def reload_sales_months(
    spark: SparkSession, months: Sequence[str], data_dir: str, table: str = SALES_TABLE
) -> DataFrame:
    """Overwrite the given yyyy-MM partitions, even if the new data is empty, leaving other files untouched."""
    if invalid_months := [
        month for month in months if not re.fullmatch("[0-9]{4}-[0-9]{2}", month)
    ]:
        raise ValueError(f"months are written as yyyy-MM, unlike {invalid_months}")
    if months:
        # The range predicate is redundant with isin(), but can be pushed down to the scan.
        date = col("order_date")
        month_filter = date.between(min(months), f"{max(months)}-99") & date.substr(
            1, 7
        ).isin(list(months))
        orders = _get_dated_orders(
            read_table(spark, data_dir, "retail_orders").filter(month_filter)
        )
        items = items_of_orders(read_table(spark, data_dir, "order_items"), orders)
        replace_partitions(
            _build_sales_facts(items, read_table(spark, data_dir, "products")),
            table,
            "order_month",
            months,
        )
    return spark.table(table)


def _get_dated_orders(orders: DataFrame) -> DataFrame:
    parsed = orders.withColumn("order_day", leading_day("order_date")).drop(
        "order_date"
    )
    return parsed.filter(col("order_day").isNotNull()).dropDuplicates(["order_id"])


def _build_sales_facts(items: DataFrame, products: DataFrame) -> DataFrame:
    sales = lookup_join(
        items,
        products.select("product_id", "category_id", "product_name"),
        "product_id",
    ).select(
        "item_id",
        "order_id",
        "order_day",
        "customer_id",
        "order_status",
        "product_id",
        "category_id",
        "product_name",
        "quantity",
        to_money("subtotal").alias("revenue"),
        col("order_day").cast("string").substr(1, 7).alias("order_month"),
    )
    # Rebalance so each task writes to few month partitions, while large months are still split across tasks.
    return sales.hint("rebalance", "order_month")
