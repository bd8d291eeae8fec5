"""Ordered window functions for groups that are too large for one task.

A native Spark window sorts each group in a single task. `SplitWindow` range-partitions the rows
into balanced slices, one per task, runs the native window within each slice, and corrects the result
with a few aggregates from the other slices. The rows are shuffled once, as in a native window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    rank,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillworks.functions import ColumnOrName, as_column
from tillworks.scratch import checkpoint_eagerly, get_shared_dir
from tillworks.session import get_shuffle_partitions

# Sorting this many rows in one task is faster than sampling range boundaries. Configurable per session.
SLICE_ROWS_SETTING = "spark.tillworks.window.smallestSliceRows"
_MIN_SLICE_ROWS = 20_000

_SAMPLED_ROWS_PER_SLICE = 32

# For each cumulative aggregate: its aggregate function, and how to combine it with preceding slices' result.
_CUMULATIVE_AGGREGATES = {
    "sum": (
        F.sum,
        lambda local, preceding: coalesce(local + preceding, local, preceding),
    ),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def descending(int_col: ColumnOrName) -> list[Column]:
    """Return `SplitWindow` sort keys that put an integer column in descending order, nulls last."""
    return [as_column(int_col).isNull(), bitwise_not(int_col)]


def tile(row_number: Column, group_size: Column, num_tiles: int) -> Column:
    """Compute `ntile` from a row number and group size. Tiles are near-equal, with the larger ones first."""
    base_size = call_function("div", group_size, lit(num_tiles))
    num_large_tiles = group_size % num_tiles
    in_large_tile = row_number <= num_large_tiles * (base_size + 1)
    tile_index = when(
        in_large_tile, call_function("div", row_number - 1, base_size + 1)
    ).otherwise(
        call_function(
            "div", row_number - 1 - num_large_tiles, greatest(base_size, lit(1))
        )
    )
    return (tile_index + 1).cast("int")


class SplitWindow:
    """A window over `partition_by` that sorts ascending, nulls first, by `order_by` and `tie_break`.

    Rows that are equal in `order_by` share a rank. A slice boundary can fall between any two rows that
    differ in some sort key, so a unique `tie_break` spreads even a long run of ties across slices.

    Boundaries are sampled once from `reference_df` and checkpointed, so retried tasks see the same ones.
    They only affect load balance: results are correct for any DataFrame that has the sort columns.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[ColumnOrName],
        tie_break: Sequence[ColumnOrName] = (),
    ):
        get_shared_dir(reference_df.sparkSession)
        self._group = _to_struct_key(partition_by or [lit(0)])
        self._value = _to_struct_key(order_by)
        self._key = struct(
            self._group.alias("group"),
            _to_struct_key([*order_by, *tie_break]).alias("place"),
        )

        # Spark reuses a sort across windows only if they order by plain column references.
        self._sort_columns = {
            f"_sort{n}": as_column(key) for n, key in enumerate([*order_by, *tie_break])
        }
        self._partition_by = list(partition_by)
        local_window = Window.partitionBy("_slice", *partition_by)
        self._by_value = local_window.orderBy(list(self._sort_columns)[: len(order_by)])
        self._by_row = local_window.orderBy(*self._sort_columns)

        spark = reference_df.sparkSession
        row_count = reference_df.count()
        min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
        self._slices = max(
            min(get_shuffle_partitions(spark), row_count // min_slice_rows), 1
        )
        self._cuts = (
            self._draw_cuts(reference_df, row_count) if self._slices > 1 else None
        )

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col`, a consecutive 1-based row number within each group."""
        return self.running(rows, **{output_col: ("sum", lit(1))})

    def running(
        self, rows: DataFrame, **aggregates: tuple[str, ColumnOrName]
    ) -> DataFrame:
        """Add cumulative aggregates within each group, given as name=('sum'|'min'|'max', column)."""
        agg_specs = {
            name: (*_CUMULATIVE_AGGREGATES[kind], value)
            for name, (kind, value) in aggregates.items()
        }
        sliced = self._sliced(rows)

        slice_stats = self._split_groups(sliced).groupBy("_slice", "_group")
        slice_stats = slice_stats.agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, _, value) in agg_specs.items()
            )
        )
        preceding_slices = (
            Window.partitionBy("_group")
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_exprs = {
            name: agg_func(name).over(preceding_slices)
            for name, (agg_func, _, _) in agg_specs.items()
        }

        running_window = self._by_row.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_exprs = {
            name: agg_func(value).over(running_window)
            for name, (agg_func, _, value) in agg_specs.items()
        }
        return self._with_carry(
            self._shuffled(sliced).withColumns(local_exprs), slice_stats, carry_exprs
        ).select(
            *rows.columns,
            *(
                combine(col(name), col("_carry")[name]).alias(name)
                for name, (_, combine, _) in agg_specs.items()
            ),
        )

    def ranked(self, rows: DataFrame) -> DataFrame:
        """Add the columns from which every ranking function can be derived.

        They are `position` (row_number), `rank`, `dense_rank`, `last_peer` (the position of the
        last row that ties with this one) and `group_size`.
        """
        sliced = self._sliced(rows)
        unbounded_window = self._by_value.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        local_ranks = self._shuffled(sliced).withColumns(
            {
                "position": F.row_number().over(self._by_row),
                "rank": rank().over(self._by_value),
                "dense_rank": dense_rank().over(self._by_value),
                "last_peer": count("*").over(self._by_value),
                "group_size": count("*").over(unbounded_window),
            }
        )
        row_offset = zeroifnull("_carry.rows_before")
        tied_before = when(col("rank") == 1, col("_carry.tied_before"))
        tied_after = when(
            col("last_peer") == col("group_size"), col("_carry.tied_after")
        )
        return self._with_carry(local_ranks, *self._rank_carry(sliced)).select(
            *rows.columns,
            (row_offset + col("position")).alias("position"),
            (row_offset + col("rank") - zeroifnull(tied_before)).alias("rank"),
            (zeroifnull("_carry.values_before") + col("dense_rank")).alias(
                "dense_rank"
            ),
            (row_offset + col("last_peer") + zeroifnull(tied_after)).alias("last_peer"),
            coalesce("_carry.group_size", "group_size").alias("group_size"),
        )

    def nearby(
        self,
        rows: DataFrame,
        reach: int,
        columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns that look at most `reach` rows back or ahead: lag, lead and row frames.

        `columns` takes an ordered window and returns the new columns by name. Rows near a slice
        boundary are computed separately, using only the few rows on either side of the boundaries.
        """
        partitioned = self._shuffled(self._sliced(rows))
        helper_cols = ["_slice", "_near", *self._sort_columns]
        if self._cuts is None:
            return partitioned.withColumns(columns(self._by_row)).drop(*helper_cols)

        interior_rows = partitioned.withColumns(
            {"_near": self._near_cut(reach), **columns(self._by_row)}
        ).filter("NOT _near")
        flagged = partitioned.withColumns(
            {"_near": self._near_cut(reach), "_needed": self._near_cut(2 * reach)}
        )
        group_window = Window.partitionBy(self._partition_by).orderBy(
            *self._sort_columns
        )
        boundary_rows = (
            flagged.filter("_needed")
            .drop("_needed")
            .withColumns(columns(group_window))
            .filter("_near")
        )
        return interior_rows.unionByName(boundary_rows).drop(*helper_cols)

    def _near_cut(self, distance: int) -> Column:
        """Return whether the row is within `distance` rows of a slice boundary in its group."""
        lagged, leading = (
            offset_func("_slice", distance).over(self._by_row)
            for offset_func in (lag, lead)
        )
        return (lagged.isNull() & self._cut_before()) | (
            leading.isNull() & self._cut_after()
        )

    def _draw_cuts(self, reference_df: DataFrame, row_count: int) -> Column:
        """Sample the range boundaries: a sorted array of the start keys of all slices but the first."""
        sample = reference_df.sample(
            min(_SAMPLED_ROWS_PER_SLICE * self._slices / row_count, 1.0), 0
        )
        keys = col("keys")
        slice_ids = sequence(lit(1), lit(self._slices - 1))
        boundaries = transform(
            slice_ids, lambda n: get(keys, (n / self._slices * size(keys)).cast("int"))
        )
        sorted_sample = sample.agg(sort_array(collect_list(self._key)).alias("keys"))
        return checkpoint_eagerly(
            sorted_sample.select(boundaries.alias("cuts"))
        ).scalar()

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before the row, using binary search in generated code."""
        slice_id = col("_slice")
        rows = rows.withColumns({"_slice": lit(0), "_key": self._key})
        for bit in reversed(range((self._slices - 1).bit_length())):
            candidate_id = slice_id + 2**bit
            reached_boundary = get(self._cuts, candidate_id - 1) <= col("_key")
            rows = rows.withColumn(
                "_slice", when(reached_boundary, candidate_id).otherwise(slice_id)
            )
        # The explode blocks predicate pushdown on `_slice`, which would triple the filter's size at each step.
        return rows.drop("_key").withColumn("_slice", explode(array(slice_id)))

    def _shuffled(self, sliced: DataFrame) -> DataFrame:
        return sliced.repartitionById(self._slices, "_slice").withColumns(
            self._sort_columns
        )

    def _cut_before(self) -> Column:
        return self._cut_in_group(col("_slice") - 1)

    def _cut_after(self) -> Column:
        return self._cut_in_group(col("_slice"))

    def _cut_in_group(self, boundary_index: Column) -> Column:
        # With no boundaries, the constant lets the optimizer prune the whole correction from the plan.
        if self._cuts is None:
            return lit(False)
        return get(self._cuts, boundary_index)["group"].eqNullSafe(self._group)

    def _split_groups(self, sliced: DataFrame) -> DataFrame:
        """Return the rows of groups that span a slice boundary; a slice has at most two such groups."""
        return sliced.filter(self._cut_before() | self._cut_after()).withColumn(
            "_group", self._group
        )

    def _with_carry(
        self, rows: DataFrame, slice_stats: DataFrame, carry_exprs: dict[str, Column]
    ) -> DataFrame:
        """Join the `_carry` correction struct to split groups. The broadcast has at most two rows per slice."""
        carry_df = slice_stats.select(
            struct("_slice", "_group").alias("_piece"),
            struct(*(value.alias(name) for name, value in carry_exprs.items())).alias(
                "_carry"
            ),
        )
        join_key = struct("_slice", self._group.alias("_group"))
        return rows.join(broadcast(carry_df), join_key == col("_piece"), "left")

    def _rank_carry(self, sliced: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return per-slice statistics and rank corrections for split groups, handling ties across boundaries."""
        value_counts = (
            self._split_groups(sliced)
            .groupBy("_slice", "_group", self._value.alias("value"))
            .count()
        )
        slice_stats = value_counts.groupBy("_slice", "_group").agg(
            F.sum("count").alias("rows"),
            count("*").alias("values"),
            F.min(struct("value", "count")).alias("head"),
            F.max(struct("value", "count")).alias("tail"),
        )
        slice_stats = slice_stats.repartition("_group").withColumns(
            {
                "tail_run": F.sum("tail.count").over(
                    Window.partitionBy("_group", "tail.value").orderBy("_slice")
                ),
                "head_run": F.sum("head.count").over(
                    Window.partitionBy("_group", "head.value").orderBy(desc("_slice"))
                ),
            }
        )
        group_window = Window.partitionBy("_group").orderBy("_slice")
        ties_with_previous = lag("tail.value").over(group_window) == col("head.value")
        ties_with_next = lead("head.value").over(group_window) == col("tail.value")
        slice_stats = slice_stats.withColumn(
            "tied_before", when(ties_with_previous, lag("tail_run").over(group_window))
        )
        double_counted = count("tied_before").over(group_window)
        return slice_stats, {
            "rows_before": F.sum("rows").over(group_window) - col("rows"),
            "values_before": F.sum("values").over(group_window)
            - col("values")
            - double_counted,
            "tied_before": col("tied_before"),
            "tied_after": when(ties_with_next, lead("head_run").over(group_window)),
            "group_size": F.sum("rows").over(Window.partitionBy("_group")),
        }


def _to_struct_key(columns: Sequence[ColumnOrName]) -> Column:
    """Pack the columns into a struct key with lexicographic ordering and null-safe equality."""
    return struct(
        *(as_column(column).alias(f"key{n}") for n, column in enumerate(columns))
    )
