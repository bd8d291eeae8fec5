"""Publish orders in multiple batches to a single catalog table or directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from tillworks.operators.multisets import append
from tillworks.scratch import checkpoint_eagerly, new_scratch_path
from tillworks.sources.catalog import create_table, insert_rows
from tillworks.sources.filesystem import require_paths_absent
from tillworks.sources.formats import PARQUET
from tillworks.sources.partitions import (
    decode_partition_values,
    build_surrogate_mapping,
    encode_partition_values,
)
from tillworks.sources.tables import read_table, create_local_dataframe

_WRITE_LOG_SCHEMA = "write_no int, write_mode string, outcome string, rows_after bigint"


def orders_catalog_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "orders_by_status",
    current_year: str = "2025",
) -> DataFrame:
    """Build a catalog table of orders partitioned by status.

    Creates the table from prior years, appends the current year, then overwrites it with deduplicated
    orders. Returns the row and distinct customer counts per status after each of the three stages.
    Each run uses a new subdirectory as the table location, so files from previous runs are preserved.
    The surrogate mapping for statuses that are invalid as directory names is written to `<location>-stand-ins`.
    """
    table_path = (
        f"{output_dir}/{uuid.uuid4().hex}"
        if output_dir
        else new_scratch_path(spark, "orders-table")
    )
    orders = read_table(spark, data_dir, "retail_orders")
    surrogate_mapping = build_surrogate_mapping(orders, "order_status").distinct()
    if not surrogate_mapping.isEmpty():
        PARQUET.write(surrogate_mapping, f"{table_path}-stand-ins")
    orders = encode_partition_values(
        orders.withColumn("order_status", nullif("order_status", lit(""))),
        "order_status",
    )
    in_initial_load = col("order_date").isNull() | (col("order_date") < current_year)

    create_table(
        orders.filter(in_initial_load),
        table,
        table_path,
        ["order_status"],
        replace=True,
    )
    counts_after_create = _snapshot_status_counts(spark, table, table_path, "created")
    insert_rows(orders.filter(~in_initial_load), table)
    counts_after_append = _snapshot_status_counts(spark, table, table_path, "appended")
    insert_rows(orders.distinct(), table, overwrite=True)
    return append(
        counts_after_create,
        counts_after_append,
        _snapshot_status_counts(spark, table, table_path, "replaced"),
    )


def order_write_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five order batches to a new directory, each with its own save mode, and return a log of the outcomes."""
    output_path = output_dir or new_scratch_path(spark, "published-orders")
    # The last batch overwrites the directory, so require a new path to avoid deleting unrelated data.
    require_paths_absent(spark, output_path)
    orders = read_table(spark, data_dir, "retail_orders")
    status = col("order_status")
    batches = [
        (orders.filter(status == "CLOSED"), "error"),
        (orders.filter(status == "PENDING"), "append"),
        (orders.filter(status == "COMPLETE"), "ignore"),
        (orders.filter(status == "COMPLETE"), "error"),
        (orders, "overwrite"),
    ]
    write_log = []
    for write_no, (batch, mode) in enumerate(batches, start=1):
        outcome = PARQUET.publish(batch, output_path, mode)
        rows_after = PARQUET.read(spark, output_path, orders.schema).count()
        write_log.append(
            {
                "write_no": write_no,
                "write_mode": mode,
                "outcome": outcome,
                "rows_after": rows_after,
            }
        )
    return create_local_dataframe(spark, write_log, _WRITE_LOG_SCHEMA)


def _snapshot_status_counts(
    spark: SparkSession, table: str, table_path: str, stage: str
) -> DataFrame:
    """Eagerly checkpoint the counts per status before the next stage modifies the table."""
    counts = decode_partition_values(
        spark.table(table), "order_status", f"{table_path}-stand-ins"
    ).groupBy("order_status")
    counts = counts.agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customer_count"),
    )
    return checkpoint_eagerly(counts.select(lit(stage).alias("load_stage"), "*"))
