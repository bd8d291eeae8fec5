"""Streaming jobs for order changes. A change may be redelivered or arrive arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, to_date

from tillworks.plans.changes.current_orders import DELTAS_PER_COMPACTION, CurrentOrders
from tillworks.scratch import new_scratch_path
from tillworks.sources.filesystem import literal_pattern
from tillworks.sources.formats import PARQUET
from tillworks.sources.partitions import (
    decode_partition_values,
    build_surrogate_mapping,
    encode_partition_values,
)
from tillworks.sources.snapshots import SnapshotTable
from tillworks.sources.tables import read_table, stream_table
from tillworks.streaming.deduplicate import deduplicate_stream
from tillworks.streaming.runner import (
    build_parquet_writer,
    build_snapshot_writer,
    run_streams,
)

_DAILY_COUNTS_SCHEMA = (
    "change_day date, order_status string, update_count bigint, late_count bigint"
)


def stream_update_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append each incoming change exactly once to a Parquet archive partitioned by status.

    A second stream reads only the status column and writes a surrogate mapping to `status_stand_ins`
    for statuses that cannot be used in partition directory names.
    """
    base_dir = output_dir or new_scratch_path(spark, "update-archive")
    # Spark would treat such a path as a glob pattern and also read files from uncommitted batches.
    if literal_pattern(base_dir) != base_dir:
        raise ValueError(
            f"the path of an archive cannot hold the characters of a glob pattern: {base_dir}"
        )
    raw_updates = stream_table(spark, data_dir, "order_updates", files_per_batch)
    updates = deduplicate_stream(raw_updates, "update_id")

    encoded_updates = encode_partition_values(updates, "order_status")
    table_path = f"{base_dir}/table"
    checkpoint_dir = f"{base_dir}/progress"
    mapping_path = f"{base_dir}/status_stand_ins"
    mapping_checkpoint_dir = f"{base_dir}/status_stand_ins_progress"
    writers = {
        checkpoint_dir: build_parquet_writer(
            encoded_updates, table_path, checkpoint_dir
        ).partitionBy("order_status"),
        mapping_checkpoint_dir: build_parquet_writer(
            build_surrogate_mapping(raw_updates, "order_status"),
            mapping_path,
            mapping_checkpoint_dir,
        ),
    }
    run_streams(spark, writers, every_seconds)
    return decode_partition_values(
        PARQUET.read(spark, table_path, encoded_updates.schema),
        "order_status",
        mapping_path,
    ).select(updates.columns)


def stream_daily_status_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of change counts per day and status, including how many arrived over an hour late."""
    base_dir = output_dir or new_scratch_path(spark, "daily-status-counts")
    is_late = col("received_at") > col("changed_at") + expr("INTERVAL 1 HOUR")
    changes = (
        stream_table(spark, data_dir, "order_updates", files_per_batch)
        .filter(col("changed_at").isNotNull())
        .select(
            "update_id",
            to_date("changed_at").alias("change_day"),
            "order_status",
            is_late.alias("late"),
        )
    )
    counts = (
        deduplicate_stream(changes, "update_id")
        .groupBy("change_day", "order_status")
        .agg(count("*").alias("update_count"), count_if("late").alias("late_count"))
    )

    table = SnapshotTable(spark, f"{base_dir}/table", _DAILY_COUNTS_SCHEMA)
    checkpoint_dir = f"{base_dir}/progress"
    run_streams(
        spark,
        {
            checkpoint_dir: build_snapshot_writer(
                counts, table, checkpoint_dir
            ).outputMode("complete")
        },
        every_seconds,
    )
    return table.read()


def stream_current_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    compact_at: int = DELTAS_PER_COMPACTION,
) -> DataFrame:
    """Incrementally update the current orders table, reading only changes that are new since the last run.

    Each micro-batch is stored as a delta; once `compact_at` deltas accumulate, they are compacted into the table.
    """
    base_dir = output_dir or new_scratch_path(spark, "streamed-orders")
    updates = stream_table(spark, data_dir, "order_updates", files_per_batch).drop(
        "received_at", "details"
    )

    def merge_batch(table: SnapshotTable, batch_df: DataFrame) -> None:
        CurrentOrders(table).merge(batch_df)
        CurrentOrders(table).compact(compact_at)

    orders = CurrentOrders.at(spark, f"{base_dir}/table")
    checkpoint_dir = f"{base_dir}/progress"
    writer = build_snapshot_writer(updates, orders.table, checkpoint_dir, merge_batch)
    orders.start_from(read_table(spark, data_dir, "retail_orders"))
    run_streams(spark, {checkpoint_dir: writer}, every_seconds)
    return orders.read()
