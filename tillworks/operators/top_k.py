"""Top-k selection, globally or per group, without a full sort or shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillworks.functions import ColumnOrName


def get_top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "sort_position",
) -> DataFrame:
    """Return the first `k` rows by `order_by`, numbered from 1. Each task keeps only its local top `k`."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def get_top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "sort_position",
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered from 1.

    Spark also applies the `row_number` limit before the shuffle, so each task sends at most `k`
    rows for a skewed group. This holds up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the highest by `order_by`. Nulls sort lowest.

    Unlike `dropDuplicates(keys)`, this is deterministic because the remaining columns break ties.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order_by, *other_cols)).alias("_last"))
    return latest.select(*keys, "_last.*").select(df.columns)
