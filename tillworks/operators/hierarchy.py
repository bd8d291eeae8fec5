"""Traversal of parent-child hierarchies of any depth, tolerating missing parents and cycles.

Most nodes of a hierarchy are leaves, so both traversals run on the parent nodes only and add the
leaves in a final join. Each iteration doubles the distance that every link spans (pointer jumping):
a path of length d takes about log2(d) iterations, and the transitive closure is never built. Each
iteration is materialized in the shared directory and processes only nodes that have not reached a root.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions import ColumnOrName, as_column
from tillworks.operators.joins import lookup_join
from tillworks.operators.multisets import append
from tillworks.scratch import materialize_to_parquet

# Sums within a cycle double on every iteration until they are replaced, so use a wide type to avoid overflow.
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Find each node's root by following `parent_col`; `node_col` must be unique and non-null.

    Returns `node_col`, `top` (the root), `depth` (the number of edges to it) and `broken` (whether
    that root references a missing parent). All three are null for nodes in or below a cycle.
    """
    initial_paths = nodes.select(
        col(node_col).alias("node"),
        col(node_col).alias("top"),
        col(parent_col).alias("ancestor"),
        lit(0).cast("bigint").alias("depth"),
        isnull(parent_col).alias("arrived"),
    )
    parents = initial_paths.join(
        nodes.select(col(parent_col).alias("node")).distinct(), "node", "left_semi"
    )
    paths = _extend_ancestor_paths(
        initial_paths, _traverse_to_roots(materialize_to_parquet(parents, "hierarchy"))
    )
    root_cols = {
        "top": col("top"),
        "depth": col("depth"),
        "broken": isnotnull("ancestor"),
    }
    return paths.select(
        col("node").alias(node_col),
        *(when(col("arrived"), value).alias(name) for name, value in root_cols.items()),
    )


def sum_descendants(
    nodes: DataFrame, node_col: str, parent_col: str, **measures: ColumnOrName
) -> DataFrame:
    """Sum integer measures over each node's descendants, excluding the node itself.

    `node_col` must be a unique integer, and null measures count as 0. Nodes in a cycle are descendants
    of each other, so each gets the total of the cycle and all its descendants, minus its own value.
    Returns `node_col`, `children` (the number of direct children other than itself), and the measures.
    """
    measure_cols = list(measures)
    node_values = nodes.select(
        col(node_col).alias("node"),
        col(parent_col).alias("ancestor"),
        *(zeroifnull(as_column(value)).alias(name) for name, value in measures.items()),
    )
    child_totals = node_values.groupBy("ancestor").agg(
        count_if(col("node") != col("ancestor")).alias("children"),
        *(F.sum(name).cast(_WIDE_DECIMAL_TYPE).alias(name) for name in measure_cols),
    )
    child_totals = child_totals.withColumnRenamed("ancestor", "node")
    parents = materialize_to_parquet(
        node_values.select("node", "ancestor").join(child_totals, "node"), "hierarchy"
    )

    # Each parent starts with its children's sums, so its total includes its own value only if it is in a cycle.
    totals = _compute_subtree_totals(parents.drop("children"), measure_cols).join(
        parents.select("node", "children"), "node"
    )
    totals = totals.select(
        "node", "children", "in_loop", struct(*measure_cols).alias("total")
    )

    def descendant_total(name: str) -> Column:
        self_contribution = when(col("in_loop"), col(name)).otherwise(0)
        return (
            zeroifnull(col("total")[name].cast("bigint")) - self_contribution
        ).alias(name)

    return node_values.join(totals, "node", "left").select(
        col("node").alias(node_col),
        zeroifnull("children").alias("children"),
        *map(descendant_total, measure_cols),
    )


def _traverse_to_roots(paths: DataFrame) -> DataFrame:
    """Extend paths until each has reached a root (`arrived`) or is known to lead into a cycle."""
    at_root = col("arrived")
    # Detecting a missing parent takes one extra hop.
    hops = col("depth") + isnotnull("ancestor").cast("int")
    completed_dfs, hop_limit = [], 1
    while True:
        known_paths = append(*completed_dfs, paths)
        completed_dfs.append(paths.filter(at_root))
        paths, metrics = _materialize_iteration(
            _extend_ancestor_paths(paths.filter(~at_root), known_paths),
            longest=F.max(when(at_root, hops)),
        )
        hop_limit *= 2
        # All paths shorter than `hop_limit` are complete. If none has the maximum length, no longer path terminates.
        if metrics.get("longest") != hop_limit - 1:
            return append(*completed_dfs, paths)


def _extend_ancestor_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path, which currently ends at `top`, with the known path of its next `ancestor`."""
    ancestor_paths = known_paths.select(
        col("node").alias("ancestor"),
        struct(*known_paths.drop("node").columns).alias("next"),
    )
    is_terminal = isnull("next")
    return lookup_join(paths, ancestor_paths, "ancestor").select(
        "node",
        coalesce("next.top", "top").alias("top"),
        when(is_terminal, col("ancestor"))
        .otherwise(col("next.ancestor"))
        .alias("ancestor"),
        (col("depth") + zeroifnull(col("next.depth") + 1)).alias("depth"),
        (is_terminal | col("next.arrived")).alias("arrived"),
    )


def _compute_subtree_totals(
    node_values: DataFrame, measure_cols: list[str]
) -> DataFrame:
    """Return each `node` with its cycle flag (`in_loop`) and the sums over itself and all its descendants."""
    is_active = col("ancestor").isNotNull()
    paths = node_values.withColumn("lowest", col("node"))
    completed_dfs = []
    previous_metrics = None
    while True:
        paths, metrics = _materialize_iteration(
            _propagate_to_ancestors(paths, measure_cols),
            climbing=count_if(is_active),
            reached=count_if(is_active & col("reached")),
            lowest=F.sum(when(is_active, col("lowest").cast(_WIDE_DECIMAL_TYPE))),
        )
        completed_dfs.append(paths.filter(~is_active))
        paths = paths.filter(is_active)
        # These three metrics never increase. Once they converge, the nodes still flagged `reached` are
        # exactly the cycle members, and `loop` identifies each node's cycle by its minimum node ID.
        if not metrics.get("climbing") or metrics == previous_metrics:
            break
        previous_metrics = metrics

    sum_exprs = [F.sum(name).alias(name) for name in measure_cols]
    cycle_totals = (
        paths.select("node", "loop")
        .join(node_values, "node")
        .groupBy("loop")
        .agg(*sum_exprs)
    )
    cyclic_df = lookup_join(
        paths.filter("reached").select("node", "loop"), cycle_totals, "loop", "inner"
    )
    acyclic_df = (
        append(*completed_dfs, paths.filter(~col("reached")))
        .groupBy("node")
        .agg(*sum_exprs)
    )
    return append(
        cyclic_df.drop("loop").withColumn("in_loop", lit(True)),
        acyclic_df.withColumn("in_loop", lit(False)),
    )


def _propagate_to_ancestors(paths: DataFrame, measure_cols: list[str]) -> DataFrame:
    """Add each node's sums to its ancestor's, and advance its pointer to the ancestor's ancestor.

    If pointers and sums each cover k levels before this step, they cover 2k afterwards.
    `lowest` is the minimum node ID on the path that a pointer spans.
    """
    ancestor_paths = paths.select(
        col("node").alias("ancestor"), struct("ancestor", "lowest").alias("next")
    )
    extended_paths = lookup_join(
        paths.select("node", "ancestor", "lowest", *measure_cols),
        ancestor_paths,
        "ancestor",
    ).select(
        "node",
        "next.ancestor",
        least("lowest", "next.lowest").alias("lowest"),
        col("next.lowest").alias("loop"),
        lit(False).alias("reached"),
        *measure_cols,
    )
    contributions = paths.select(
        col("ancestor").alias("node"), lit(True).alias("reached"), *measure_cols
    )
    return (
        extended_paths.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("ancestor", "lowest", "loop", "reached")
            ),
            *(F.sum(name).alias(name) for name in measure_cols),
        )
    )


def _materialize_iteration(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize one iteration and collect its observed metrics during the same write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize_to_parquet(observed_df, "hierarchy"), observation.get
