"""Multiset operations on DataFrames with duplicate rows. Entire rows are compared using null-safe equality."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence

from tillworks.session import get_shuffle_partitions

_COPIES_PER_BATCH = 10_000


def append(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates; `fill_missing` fills missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def append_by_position(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column position, using the column names of the first.

    Column types must match by position, since Spark would silently cast swapped columns.
    """
    column_types = {tuple(data_type for _, data_type in df.dtypes) for df in dfs}
    if len(column_types) > 1:
        raise ValueError(f"the column types differ by position: {sorted(column_types)}")
    return reduce(lambda acc, df: acc.union(df), dfs)


def count_row_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row of either DataFrame with its counts, `left_copies` and `right_copies`.

    Every set operation is a filter on this result. Counts are partially aggregated before the single shuffle.
    """
    tagged_df = append(
        left.withColumn("_is_left", lit(True)), right.withColumn("_is_left", lit(False))
    )
    return tagged_df.groupBy(*left.columns).agg(
        count_if("_is_left").alias("left_copies"),
        count_if(~col("_is_left")).alias("right_copies"),
    )


def intersect_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows present in both DataFrames, each repeated by the smaller of its two occurrence counts."""
    return repeat_rows(
        count_row_occurrences(left, right), least("left_copies", "right_copies")
    ).select(left.columns)


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `left`, removing one occurrence for each occurrence in `right`."""
    remaining_copies = col("left_copies") - col("right_copies")
    return repeat_rows(count_row_occurrences(left, right), remaining_copies).select(
        left.columns
    )


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `left` that never appear in `right`, preserving duplicates."""
    left_only_df = count_row_occurrences(left, right).filter(col("right_copies") == 0)
    return repeat_rows(left_only_df, col("left_copies")).select(left.columns)


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times, adding a 0-based `copy_no`.

    Spark's `intersectAll` and `exceptAll` generate all copies of a row in one task. Here only the first
    10,000 are generated in the row's partition, and further batches are distributed across tasks.
    `df` is read twice, so it should be materialized or be the direct output of a shuffle.
    """
    batch_offsets = sequence(
        lit(_COPIES_PER_BATCH), num_copies - 1, lit(_COPIES_PER_BATCH)
    )
    extra_batches = df.filter(num_copies > _COPIES_PER_BATCH).withColumn(
        "_start", explode(batch_offsets)
    )
    repartitioned_batches = extra_batches.repartition(
        get_shuffle_partitions(df.sparkSession), *extra_batches.columns
    )
    batches = append(
        df.filter(num_copies > 0).withColumn("_start", lit(0)), repartitioned_batches
    )
    batch_end = least(num_copies, col("_start") + _COPIES_PER_BATCH)
    return batches.select(
        *df.columns, explode(sequence("_start", batch_end - 1)).alias("copy_no")
    )
