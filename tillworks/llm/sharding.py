"""Assign rows to equally sized shards using consistent hashing with virtual nodes and bounded loads.

Rows are assigned in order of their position on the hash ring. Each goes to the first virtual node
clockwise whose shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing
with Bounded Loads", 2018). All rows between two adjacent nodes probe the same sequence of nodes, so
the allocation needs only the row count of each arc. It produces ranges of consecutive rows, and each
row is mapped to its range by rank. Row-level processing uses only DataFrame functions.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillworks.functions import ColumnOrName, as_column
from tillworks.llm.expressions import nested_literal
from tillworks.operators.windows import SplitWindow
from tillworks.scratch import materialize_to_parquet


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the virtual nodes as (position, shard) in clockwise order. Adding shards never moves existing nodes."""
    if num_shards < 1 or virtual_nodes < 1:
        raise ValueError(
            "a ring needs at least one shard and one virtual node per shard"
        )
    return sorted(
        (xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: ColumnOrName = "doc_id",
    virtual_nodes: int = 256,
    tie_break: ColumnOrName | None = None,
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, the row's contiguous zero-based index within its shard.

    Shard sizes differ by at most one row regardless of key skew: null is treated like any other
    key, and rows with a hot key overflow into other shards. Adding a shard moves only that shard's
    share of the rows, plus the few percent that overflow differently. Empty input gives empty output.

    Rows with equal keys are ordered by `tie_break`, which should be unique and stable across scans,
    such as `physical_row_id()`. If it is omitted, the rows are given ids and materialized first.
    """
    node_positions, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes))
    row_id = (
        monotonically_increasing_id() if tie_break is None else as_column(tie_break)
    )
    hashed_df = df.select(
        struct("*").alias("row"), xxhash64(key).alias("point"), row_id.alias("serial")
    )
    if tie_break is None:
        hashed_df = materialize_to_parquet(hashed_df, "ring-points")

    # Collects at most one row per virtual node, plus one for the wraparound arc.
    arc_sizes = sorted(
        hashed_df.groupBy(_bisect_left(node_positions, col("point"))).count().collect()
    )
    row_ranges = list(_allocate_arcs_to_shards(arc_sizes, node_shards, num_shards))

    ranked_df = SplitWindow(hashed_df, [], ["point"], ["serial"]).numbered(
        hashed_df, "rank"
    )
    range_index = (
        _bisect_left(
            [row_range["rows_before"] for row_range in row_ranges], col("rank")
        )
        - 1
    )
    row_range = nested_literal(
        row_ranges, "array<struct<rows_before: bigint, shard: int, first_slot: bigint>>"
    )[range_index]
    slot = col("run.first_slot") + col("rank") - col("run.rows_before") - 1
    assigned_row = (
        col("row").withField("shard", col("run.shard")).withField("slot", slot)
    )
    return (
        ranked_df.withColumn("run", row_range)
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def _allocate_arcs_to_shards(
    arc_sizes: Sequence[tuple[int, int]], node_shards: Sequence[int], num_shards: int
) -> Iterator[dict]:
    """Allocate each arc's rows clockwise from its end node, yielding row ranges that each belong to one shard."""
    base_capacity, remainder = divmod(sum(size for _, size in arc_sizes), num_shards)
    loads = [0] * num_shards
    assigned_rows = 0
    node = 0
    for arc, remaining_rows in arc_sizes:
        node = max(node, arc)
        while remaining_rows:
            shard = node_shards[node % len(node_shards)]
            range_size = min(
                remaining_rows, base_capacity + (shard < remainder) - loads[shard]
            )
            if range_size:
                yield {
                    "rows_before": assigned_rows,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
                loads[shard] += range_size
                assigned_rows += range_size
                remaining_rows -= range_size
            else:
                node += 1


def _bisect_left(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of `sorted_values` that are less than `value`, using binary search."""
    sorted_array = nested_literal(list(sorted_values), "array<bigint>")
    steps = nested_literal(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(sorted_array, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )
