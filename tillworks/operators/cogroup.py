"""Cogroup multiple DataFrames by a shared key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, collect_list, lit, sort_array, struct

from tillworks.operators.joins import split_by_key_size
from tillworks.operators.multisets import append
from tillworks.operators.windows import SplitWindow
from tillworks.scratch import materialize_to_parquet


def cogroup(key: str, **sides: DataFrame) -> DataFrame:
    """Return one row per non-null key with a sorted array of each side's rows, empty if it has none.

    All sides share one shuffle. Each output row holds all the data for its key, and Spark limits
    a row to 2 GB: use `cogroup_pages` if a key may exceed that.
    """
    return _union_sides(key, sides).groupBy(key).agg(*_collect_side_lists(sides))


def cogroup_pages(
    key: str, page_size: int, order_by: Sequence[str], **sides: DataFrame
) -> DataFrame:
    """Cogroup into pages of at most `page_size` rows, so that no task has to hold all rows of a large key.

    Each key's pages are filled in side order, and `page_no` starts at 1. Every side must have the
    `order_by` columns, which are excluded from the arrays and should break ties even between duplicates.
    """
    single_page_df, multi_page_df = split_by_key_size(
        _union_sides(key, sides, *order_by), key, page_size
    )
    multi_page_df = materialize_to_parquet(multi_page_df.drop("key_size"), "paged-rows")
    numbered_df = SplitWindow(multi_page_df, [key], ["_side", *order_by]).numbered(
        multi_page_df, "_place"
    )
    paged_df = append(
        single_page_df.select(key, lit(1).alias("page_no"), *sides),
        numbered_df.select(
            key, ceil(col("_place") / page_size).alias("page_no"), *sides
        ),
    )
    return paged_df.groupBy(key, "page_no").agg(*_collect_side_lists(sides))


def _union_sides(key: str, sides: dict[str, DataFrame], *shared_cols: str) -> DataFrame:
    """Union all rows with a non-null key, packing each side's columns into a struct named after that side."""
    packed_dfs = (
        df.withColumn("_side", lit(side_index)).select(
            key,
            "_side",
            *shared_cols,
            struct(*df.drop(key, *shared_cols).columns).alias(name)
        )
        for side_index, (name, df) in enumerate(sides.items())
    )
    return append(*packed_dfs, fill_missing=True).filter(col(key).isNotNull())


def _collect_side_lists(sides: dict[str, DataFrame]) -> list[Column]:
    return [sort_array(collect_list(name)).alias(name) for name in sides]
