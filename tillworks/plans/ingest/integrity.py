"""Data quality checks and deduplication to run before reporting on the retail tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, zeroifnull

from tillworks.functions.dates import leading_day
from tillworks.functions.money import to_cents
from tillworks.operators.joins import lookup_join
from tillworks.operators.multisets import append, count_row_occurrences
from tillworks.scratch import materialize_to_parquet
from tillworks.sources.tables import read_table


def distinct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order items by `item_id`; rows with the same ID are assumed to be identical."""
    return read_table(spark, data_dir, "order_items").dropDuplicates(["item_id"])


def retail_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing values, orphan foreign keys and subtotal mismatches in orders and order items."""
    orders = read_table(spark, data_dir, "retail_orders")
    items = read_table(spark, data_dir, "order_items")
    flagged_items = items
    for key, parent_df in (
        ("order_id", orders),
        ("product_id", read_table(spark, data_dir, "products")),
    ):
        orphan_keys = _find_orphan_keys(items, parent_df, key).withColumn(
            f"dangling_{key}", lit(True)
        )
        flagged_items = lookup_join(flagged_items, orphan_keys, key, keys_like=items)

    subtotal_mismatch = to_cents("subtotal") != col("quantity") * to_cents(
        "product_price"
    )
    order_checks = {
        "order_without_customer": isnull("customer_id"),
        "order_bad_date": isnull(leading_day("order_date")),
    }
    item_checks = {
        "item_unknown_order": isnull("order_id") | col("dangling_order_id"),
        "item_unknown_product": isnull("product_id") | col("dangling_product_id"),
        "item_missing_number": isnull(subtotal_mismatch),
        "item_wrong_subtotal": subtotal_mismatch,
    }
    return append(
        count_check_failures(orders, "order_id", "repeated_orders", order_checks),
        count_check_failures(flagged_items, "item_id", "repeated_items", item_checks),
    )


def count_check_failures(
    df: DataFrame, id_column: str, dup_check_name: str, checks: dict[str, Column]
) -> DataFrame:
    """Return a `failure_count` per `check_name`: extra duplicate rows, then distinct rows failing each check.

    Rows with the same `id_column` value are assumed identical, so only the ID and check results are shuffled.
    """
    deduplicated = df.groupBy(
        id_column, *(condition.alias(name) for name, condition in checks.items())
    ).count()
    totals = deduplicated.agg(
        zeroifnull(F.sum(col("count") - 1)).alias(dup_check_name),
        *(count_if(name).alias(name) for name in checks),
    )
    return totals.unpivot([], totals.columns, "check_name", "failure_count")


def _find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the `key` values in `child_df` that are missing from `parent_df`.

    The result is materialized so that the optimizer sees its small size when planning a join.
    """
    counts = count_row_occurrences(child_df.select(key), parent_df.select(key))
    return materialize_to_parquet(
        counts.filter(col("right_copies") == 0).select(key), "dangling-ids"
    )
