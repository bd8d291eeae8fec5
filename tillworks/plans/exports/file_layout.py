"""File layout jobs: clustering, compaction and partition skew analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from tillworks.operators.layout import (
    repartition_and_sort,
    compact_partitions,
    file_partition_id,
    partition_sizes,
    row_number_in_file,
)
from tillworks.operators.multisets import append
from tillworks.scratch import new_scratch_path
from tillworks.sources.formats import PARQUET
from tillworks.sources.tables import read_table

# Override any session-level limit on records per file so that these jobs control the file count.
_ONE_FILE_PER_TASK = PARQUET.using(maxRecordsPerFile="0")


def items_clustered_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_files: int = 8,
    mode: str = "error",
) -> DataFrame:
    """Write order items to sorted files clustered by order ID, and return each item's file and row number."""
    items = repartition_and_sort(
        read_table(spark, data_dir, "order_items"),
        num_files,
        "order_id",
        then_by=["item_id"],
    )
    exported = _ONE_FILE_PER_TASK.export(
        items, output_dir or new_scratch_path(spark, "items-clustered"), mode
    )
    return exported.select(
        "item_id",
        "order_id",
        "subtotal",
        file_partition_id().alias("file_no"),
        row_number_in_file().alias("row_no"),
    )


def closed_orders_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_files: int = 4,
    mode: str = "error",
) -> DataFrame:
    """Compact closed orders into a few files instead of one per input split, and return file statistics."""
    closed_orders = read_table(spark, data_dir, "retail_orders").filter(
        col("order_status") == "CLOSED"
    )
    output_path = output_dir or new_scratch_path(spark, "closed-orders")
    exported = _ONE_FILE_PER_TASK.export(
        compact_partitions(closed_orders, num_files), output_path, mode
    )

    rows_per_file = exported.groupBy("_metadata.file_path").count()
    return rows_per_file.agg(
        zeroifnull(F.sum("count")).alias("row_count"),
        exported.agg(count_distinct("order_id")).scalar().alias("order_count"),
        count("*").alias("file_count"),
        zeroifnull(F.min("count")).alias("smallest_file_rows"),
        zeroifnull(F.max("count")).alias("largest_file_rows"),
    )


def item_partition_balance(
    spark: SparkSession, data_dir: str, num_partitions: int = 8
) -> DataFrame:
    """Count order items per partition for the current layout and for each candidate partition key.

    This shows which keys would cause skew without repartitioning the data.
    """
    items = read_table(spark, data_dir, "order_items")
    layouts = {"as stored": partition_sizes(items)}
    for key in ("item_id", "order_id", "product_id"):
        layouts[f"by {key}"] = partition_sizes(items, num_partitions, key)
    return append(
        *(
            sizes.select(lit(name).alias("layout"), "*")
            for name, sizes in layouts.items()
        )
    )
