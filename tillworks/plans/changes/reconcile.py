"""Reconciliation of the order export with the change records, compared as multisets of full order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, lit, zeroifnull

from tillworks.operators.joins import hinted_join
from tillworks.operators.multisets import (
    append,
    count_row_occurrences,
    except_all,
    intersect_all,
    subtract,
)
from tillworks.sources.tables import ORDER_COLUMNS, read_table


def orders_union_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all rows of the export and the change records, tagging each with its origin."""
    export, updates = _read_orders_and_updates(spark, data_dir)
    return append(
        export.select(lit("export").alias("origin"), "*"),
        updates.select(lit("update").alias("origin"), "*"),
    )


def orders_common_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row present in both tables, with the number of occurrences they share."""
    counts = count_row_occurrences(*_read_orders_and_updates(spark, data_dir))
    common_count = least("left_copies", "right_copies")
    return counts.filter(common_count > 0).select(
        *ORDER_COLUMNS, common_count.alias("common_copies")
    )


def orders_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row that occurs more often in the export than in the change records, with the difference."""
    counts = count_row_occurrences(*_read_orders_and_updates(spark, data_dir))
    surplus_count = col("left_copies") - col("right_copies")
    is_absent = col("right_copies") == 0
    return counts.filter(surplus_count > 0).select(
        *ORDER_COLUMNS,
        surplus_count.alias("surplus_copies"),
        is_absent.alias("absent_from_updates")
    )


def orders_confirmed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows matched one-to-one by a change record (INTERSECT ALL)."""
    return intersect_all(*_read_orders_and_updates(spark, data_dir))


def orders_unconfirmed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows left after removing one occurrence per matching change record (EXCEPT ALL)."""
    return except_all(*_read_orders_and_updates(spark, data_dir))


def orders_never_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that match no change record, preserving duplicates."""
    return subtract(*_read_orders_and_updates(spark, data_dir))


def order_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order in either table was exported, its change count, and its first and last change."""
    exported = read_table(spark, data_dir, "retail_orders").groupBy("order_id").count()
    changes = (
        read_table(spark, data_dir, "order_updates")
        .groupBy("order_id")
        .agg(
            count_distinct("update_id").alias("changes"),
            F.min("changed_at").alias("first_change"),
            F.max("changed_at").alias("last_change"),
        )
    )
    # Both sides have one narrow row per order, so a shuffle hash join is cheaper than a sort-merge join.
    return hinted_join(exported, changes, "order_id", "full", "shuffle_hash").select(
        "order_id",
        col("count").isNotNull().alias("in_export"),
        zeroifnull("changes").alias("change_count"),
        "first_change",
        "last_change",
    )


def _read_orders_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    export = read_table(spark, data_dir, "retail_orders")
    return export, read_table(spark, data_dir, "order_updates").select(ORDER_COLUMNS)
