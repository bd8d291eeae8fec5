"""Range aggregations that replace inequality joins and range-based window frames.

An inequality join compares every pair of rows. When the pairs are only counted or summed,
sorting gives the same aggregates without generating any pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, shiftright, when, xxhash64

from tillworks.functions import ColumnOrName, as_column
from tillworks.operators.windows import SplitWindow
from tillworks.scratch import checkpoint_eagerly

# A block spans this many bands (window frames), so about one row in this many is replicated to an adjacent block.
_BANDS_PER_BLOCK = 16


def aggregate_below(
    probes: DataFrame,
    facts: DataFrame,
    group_cols: Sequence[str],
    key: str,
    **aggregates: tuple[str, ColumnOrName],
) -> DataFrame:
    """Add aggregates to each probe row over the fact rows in its group with a strictly lower `key`.

    Both DataFrames must have `group_cols` and a non-null `key`. Aggregates are specified as
    name=('sum'|'min'|'max', column of facts), and are null if no fact row has a lower key.
    """
    agg_inputs = (
        as_column(value).alias(f"_{name}") for name, (_, value) in aggregates.items()
    )
    facts = facts.select(*group_cols, key, *agg_inputs, lit(True).alias("_is_fact"))
    events = probes.withColumn("_is_fact", lit(False)).unionByName(
        facts, allowMissingColumns=True
    )
    events = checkpoint_eagerly(events)

    # Probes sort before facts on equal keys; the hash tiebreaker lets many tied probes be split across tasks.
    window = SplitWindow(
        events, group_cols, [key, "_is_fact"], [xxhash64(*probes.columns)]
    )
    cumulative_df = window.running(
        events,
        **{name: (agg_type, f"_{name}") for name, (agg_type, _) in aggregates.items()},
    )
    return cumulative_df.filter(~col("_is_fact")).select(*probes.columns, *aggregates)


def add_range_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: ColumnOrName,
    start: int,
    end: int,
    **sums: str,
) -> DataFrame:
    """Add rolling sums within each group over the inclusive range `order_col + start` to `order_col + end`.

    `df` must have one row per group and integer `order_col` value, and `start <= 0 <= end`. Rows are
    partitioned into fixed-width blocks that overlap their neighbours, which bounds the rows per
    task regardless of group size. Rows with a null `order_col` get null sums.
    """
    if not start <= 0 <= end:
        raise ValueError("the band must include the row's own level")
    order_col = as_column(order_col).cast("bigint")
    block_bits = ((end - start + 1) * _BANDS_PER_BLOCK).bit_length()
    block_width = 2**block_bits

    offset = col("_offset")
    replicated_df = (
        df.withColumn("_shift", explode(lit([-1, 0, 1])))
        .withColumn("_block", shiftright(order_col, block_bits) + col("_shift"))
        .withColumn(
            "_offset", pmod(order_col, block_width) - col("_shift") * block_width
        )
        .filter((col("_shift") == 0) | offset.between(start, block_width - 1 + end))
    )
    window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(offset)
        .rangeBetween(start, end)
    )
    totals = {
        name: when(offset.isNotNull(), F.sum(value).over(window))
        for name, value in sums.items()
    }
    return (
        replicated_df.withColumns(totals)
        .filter(col("_shift") == 0)
        .select(*df.columns, *sums)
    )
