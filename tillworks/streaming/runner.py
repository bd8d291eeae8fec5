"""Run streaming queries and keep their output tables consistent with their checkpoints."""

import json
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillworks.session import session_settings
from tillworks.sources.filesystem import highest_number, path_exists, read_text
from tillworks.sources.snapshots import SnapshotTable

# Unbounded state, such as deduplication keys, must stay off the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CheckpointMismatchError(RuntimeError):
    """Raised when a table's batches do not match the stream's checkpoint, which would lose or duplicate rows."""


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    every_seconds: int | None = None,
) -> None:
    """Run `writers`, keyed by checkpoint directory, one at a time until each has processed all available input.

    If `every_seconds` is set, the queries run concurrently at that trigger interval until one is stopped.
    """
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        queries = []
        for checkpoint_dir, writer in writers.items():
            with session_settings(spark, _ROCKSDB_STATE_SETTINGS):
                queries.append(
                    writer.option("checkpointLocation", checkpoint_dir)
                    .trigger(**trigger)
                    .start()
                )
            stack.callback(queries[-1].stop)
            if not every_seconds:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            continue


def build_snapshot_writer(
    stream: DataFrame,
    table: SnapshotTable,
    checkpoint_dir: str,
    apply_batch: Callable[[SnapshotTable, DataFrame], None] = SnapshotTable.commit,
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch to `table` using `apply_batch`.

    Writes are idempotent: the table records the stream ID and batch ID, so a batch replayed after a crash
    leaves it unchanged. A table written by another stream, or missing an earlier batch, is rejected.
    """
    spark, version = table.spark, table.current()
    if version.stream_id not in (None, _read_stream_id(spark, checkpoint_dir)):
        raise CheckpointMismatchError(
            f"{table.path} was not written by the stream whose progress is in {checkpoint_dir}"
        )
    validate_checkpoint(spark, table.path, version.batch, checkpoint_dir)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.current().batch
        if last_batch_id == batch_id - 1:
            apply_batch(
                table.for_batch(_read_stream_id(spark, checkpoint_dir), batch_id),
                batch_df,
            )
        elif last_batch_id == batch_id:
            # Stateful operators commit their state only if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise CheckpointMismatchError(
                f"{table.path} ends with batch {last_batch_id} and cannot take batch {batch_id}"
            )

    return stream.writeStream.foreachBatch(commit_batch)


def build_parquet_writer(
    stream: DataFrame, table_path: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet directory, whose committed batches must match the checkpoint."""
    spark = stream.sparkSession
    validate_checkpoint(
        spark,
        table_path,
        highest_number(spark, f"{table_path}/_spark_metadata"),
        checkpoint_dir,
    )
    return stream.writeStream.format("parquet").option("path", table_path)


def validate_checkpoint(
    spark: SparkSession, table_path: str, last_batch_id: int, checkpoint_dir: str
) -> None:
    """Raise unless the table's last batch is the checkpoint's last committed batch or a later one already started."""
    last_committed_id, last_started_id = (
        highest_number(spark, f"{checkpoint_dir}/{log}")
        for log in ("commits", "offsets")
    )
    if not last_committed_id <= last_batch_id <= last_started_id:
        raise CheckpointMismatchError(
            f"{table_path} holds {last_batch_id + 1} batches, but {checkpoint_dir} records {last_committed_id + 1}; "
            "restore the two together, or start again in a new folder"
        )


def _read_stream_id(spark: SparkSession, checkpoint_dir: str) -> str | None:
    path = f"{checkpoint_dir}/metadata"
    return (
        json.loads(read_text(spark, path))["id"] if path_exists(spark, path) else None
    )
