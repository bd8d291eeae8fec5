"""Jobs that combine orders with order items. Duplicate rows are retained unless a job states otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from tillworks.functions.money import to_money
from tillworks.operators.cogroup import cogroup, cogroup_pages
from tillworks.operators.joins import balanced_join, lookup_join
from tillworks.sources.tables import (
    ORDER_COLUMNS,
    filter_by_order_range,
    read_table,
    physical_row_id,
)


def items_of_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join items to orders and deduplicate by item ID; `orders` must have one row per order.

    Duplicate items have the same order ID, so deduplicating after the join reuses its shuffle.
    """
    # Null join keys never match and must not be mistaken for a hot key.
    items = items.filter(isnotnull("order_id"))
    return lookup_join(items, orders, "order_id", "inner", distinct_by="item_id")


def order_item_join(
    spark: SparkSession,
    data_dir: str,
    lowest_order: int | None = None,
    highest_order: int | None = None,
) -> DataFrame:
    """Inner join items to orders to add the customer ID to each item."""
    orders = read_table(spark, data_dir, "retail_orders").select(
        "order_id", "customer_id"
    )
    items = read_table(spark, data_dir, "order_items").select(
        "order_id", "item_id", "subtotal"
    )
    items, orders = (
        filter_by_order_range(df, lowest_order, highest_order) for df in (items, orders)
    )
    return balanced_join(items, orders, "order_id").select(
        "order_id", "customer_id", "item_id", "subtotal"
    )


def order_item_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders and items, labelling each row as matched, order-only or item-only."""
    orders = read_table(spark, data_dir, "retail_orders").select(
        "order_id", "customer_id", "order_status", lit(True).alias("has_order")
    )
    items = read_table(spark, data_dir, "order_items").select(
        "order_id", "item_id", "subtotal"
    )
    match_kind = (
        when(col("has_order").isNull(), "item_only")
        .when(col("item_id").isNull(), "order_only")
        .otherwise("both")
    )
    return (
        balanced_join(orders, items, "order_id", "full")
        .withColumn("match_kind", match_kind)
        .drop("has_order")
    )


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no matching items."""
    item_order_ids = (
        read_table(spark, data_dir, "order_items").select("order_id").distinct()
    )
    return lookup_join(
        read_table(spark, data_dir, "retail_orders"),
        item_order_ids,
        "order_id",
        "left_anti",
    )


def order_item_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup orders and items by order ID, returning one array of records from each table."""
    return cogroup(
        "order_id",
        order_rows=read_table(spark, data_dir, "retail_orders"),
        item_rows=read_table(spark, data_dir, "order_items"),
    )


def order_item_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Cogroup orders and items by order ID into bounded pages, for orders too large to fit in one row."""

    def read_with_sort_keys(table: str, id_col: str) -> DataFrame:
        return read_table(spark, data_dir, table).withColumns(
            {"id": col(id_col), "copy": physical_row_id()}
        )

    orders = read_with_sort_keys("retail_orders", "order_id")
    items = read_with_sort_keys("order_items", "item_id")
    return cogroup_pages(
        "order_id", page_size, ["id", "copy"], order_rows=orders, item_rows=items
    )


def order_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each distinct order as compact JSON, nesting its deduplicated items sorted by item ID."""
    item_struct = struct(
        "item_id", "product_id", "quantity", to_money("subtotal").alias("subtotal")
    )
    items = read_table(spark, data_dir, "order_items").filter(
        col("order_id").isNotNull()
    )
    items_by_order = items.groupBy("order_id").agg(
        sort_array(collect_set(item_struct)).alias("items")
    )

    orders = read_table(spark, data_dir, "retail_orders").dropDuplicates(["order_id"])
    order_struct = struct(*ORDER_COLUMNS, coalesce("items", array()).alias("items"))
    return orders.join(items_by_order.hint("merge"), "order_id", "left").select(
        "order_id",
        to_json(order_struct, {"ignoreNullFields": "true"}).alias("document"),
    )
