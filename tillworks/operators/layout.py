"""Partitioning and file layout helpers. None of them modify row contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, regexp_extract, spark_partition_id


def repartition_and_sort(
    df: DataFrame, num_partitions: int, key: str, then_by: Sequence[str] = ()
) -> DataFrame:
    """Hash-partition by `key`, then sort within each partition by `key` and `then_by`."""
    return df.repartition(num_partitions, key).sortWithinPartitions(key, *then_by)


def compact_partitions(
    df: DataFrame, num_partitions: int, shuffle: bool = True
) -> DataFrame:
    """Compact `df` into at most `num_partitions` partitions.

    Shuffling balances the partitions and preserves upstream parallelism. Coalescing without a
    shuffle also limits upstream parallelism, so it only suits results that are already small.
    """
    return df.repartition(num_partitions) if shuffle else df.coalesce(num_partitions)


def partition_sizes(
    df: DataFrame, num_partitions: int | None = None, *keys: str
) -> DataFrame:
    """Return the `row_count` for each non-empty `partition_id`.

    Given `num_partitions` and `keys`, compute the sizes that `repartition` would produce with the
    same arguments, without shuffling the input rows.
    """
    partition_id = (
        pmod(F.hash(*keys), num_partitions) if num_partitions else spark_partition_id()
    )
    partition_ids_df = df.select(partition_id.alias("partition_id"))
    return partition_ids_df.groupBy("partition_id").agg(count("*").alias("row_count"))


def file_partition_id() -> Column:
    """Return the ID of the partition that wrote the row's file, when scanning the output of one Spark write."""
    return regexp_extract("_metadata.file_name", r"\Apart-([0-9]+)", 1).cast("int")


def row_number_in_file() -> Column:
    """Return the row's 1-based position in its file during a Parquet scan, regardless of file splits."""
    return col("_metadata.row_index") + 1
