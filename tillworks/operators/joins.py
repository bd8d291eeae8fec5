"""Skew-aware equi-joins for data in which a few hot keys account for a large share of the rows.

Each join uses the first applicable strategy:

1. Broadcast join: a side that passes a size check is broadcast, so the other side is not shuffled.
2. Salted join: if sampling finds hot keys, their rows are salted across several tasks and the
   matching rows are replicated to each of them. Other keys are neither salted nor replicated.
3. Plain shuffle join, whose partitioning downstream steps can reuse.

Sampling only affects partitioning. The result always matches `DataFrame.join`.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    grouping_id,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from tillworks.operators.multisets import append
from tillworks.scratch import checkpoint_eagerly, get_shared_dir, materialize_to_parquet
from tillworks.session import get_shuffle_partitions

# A deduplicating join holds about 500 bytes per row in each task. The row limit can be overridden per session.
ROWS_PER_TASK_SETTING = "spark.tillworks.join.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 4
# Salt buckets are hashed to tasks, so keep them well below one task's share to balance the load.
_SALT_BUCKETS_PER_TASK = 8

_SIDES = ("left", "right")
_SALT_COLUMNS = ("_left_salt", "_right_salt")
_PAIRING_JOINS = ("inner", "left", "right", "full")
_FILTERING_JOINS = ("left_semi", "left_anti")
_STRATEGIES = ("broadcast", "shuffle_hash", "merge")


class KeySample:
    """Detects hot keys on one or both sides of a join. Sampling runs once, when a join first needs it."""

    def __init__(
        self,
        key: str,
        left: DataFrame,
        right: DataFrame | None = None,
        tasks: int | None = None,
    ):
        self._key = key
        self._watched = (
            {"left": left} if right is None else {"left": left, "right": right}
        )
        self._tasks = tasks

    @cached_property
    def hot_keys(self) -> DataFrame | None:
        """The hot keys with their salt bucket count for each side, or None if there are none."""
        hot_keys = _find_hot_keys(self._watched, self._key, self._tasks)
        return None if hot_keys.isEmpty() else hot_keys


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner puts the size of `rows` within `spark.sql.autoBroadcastJoinThreshold`.

    The figure derives from file sizes. It takes no credit for filters or grouping, but it does not
    see rows multiplied by `explode` either: store such a result before asking.
    """
    return _fits_memory(rows, 1)


def balanced_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, right or full join on a key that may be skewed on either or both sides.

    Either side may be broadcast, so both need reliable size estimates (see `fits_broadcast`).
    """
    if how not in _PAIRING_JOINS:
        raise ValueError(f"how must be one of {_PAIRING_JOINS}, not {how!r}")
    get_shared_dir(left.sparkSession)
    if how in ("inner", "right") and fits_broadcast(left) and not fits_broadcast(right):
        return broadcast(left).join(right, key, how)
    return _join(left, right, key, how, KeySample(key, left, right))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    keys_like: DataFrame | KeySample | None = None,
    may_broadcast: bool = True,
    distinct_by: str | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to a `lookup` table with few rows per key.

    The planner's size estimate for `rows` is never trusted, so it may be the output of an `explode`.
    If it is expensive to compute, pass `keys_like`: a cheaper DataFrame to sample for hot keys,
    such as its source table, or a `KeySample` shared by several joins.
    With `may_broadcast=False`, small tables use the same plan as large ones.

    With `distinct_by`, the result is deduplicated on `key` and that column. Each task must hold
    its rows in memory for this, so `rows` is counted first to choose the number of partitions.
    """
    if how not in _PAIRING_JOINS + _FILTERING_JOINS:
        raise ValueError(
            f"how must be one of {_PAIRING_JOINS + _FILTERING_JOINS}, not {how!r}"
        )
    # Right and full joins keep unmatched lookup rows, so they may only replicate keys that exist in `rows`.
    sample_source = rows if keys_like is None or how in ("right", "full") else keys_like
    get_shared_dir(rows.sparkSession)
    tasks = _estimate_required_partitions(rows) if distinct_by else None
    key_sample = (
        sample_source
        if isinstance(sample_source, KeySample)
        else KeySample(key, sample_source, tasks=tasks)
    )
    if tasks:
        return _distinct_join(
            rows, lookup, key, how, key_sample.hot_keys, distinct_by, tasks
        )
    joined_df = _join(rows, lookup, key, how, key_sample, may_broadcast)
    return joined_df.dropDuplicates([key, distinct_by]) if distinct_by else joined_df


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, counting `rows` first to choose the number of partitions.

    Plain `dropDuplicates` holds every key of a file split before its shuffle, and of a coalesced partition after it.
    """
    get_shared_dir(rows.sparkSession)
    tasks = _estimate_required_partitions(rows)
    if not tasks:
        return rows.dropDuplicates([key])
    if KeySample(key, rows, tasks=tasks).hot_keys is not None:
        # Deduplicate per input partition first, so that a hot key does not overload one task.
        salted_df = rows.withColumn("_copy_salt", spark_partition_id()).repartition(
            tasks, key, "_copy_salt"
        )
        rows = salted_df.dropDuplicates([key, "_copy_salt"]).drop("_copy_salt")
    return rows.repartition(tasks, key).dropDuplicates([key])


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each group's aggregates back to its rows, using null-safe key matching.

    Aggregating and joining back is equivalent to a window partitioned by `keys`, but avoids
    moving a whole group into one task.
    """
    if not fits_broadcast(aggregates):
        # The planner cannot estimate the number of groups; materialize the aggregates to get their actual size.
        aggregates = materialize_to_parquet(aggregates, "group-figures")
    rows, aggregates = (
        df.withColumn("_group_key", struct(*keys)) for df in (rows, aggregates)
    )
    return lookup_join(rows, aggregates.drop(*keys), "_group_key").drop("_group_key")


def split_by_key_size(
    rows: DataFrame, key: str, size_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into keys with at most `size_threshold` rows, and larger keys with their `key_size` added.

    The first DataFrame has no hot keys, so it needs no skew handling. `key` must be non-null.
    """
    sizes = rows.groupBy(key).agg(count("*").alias("key_size"))
    large_keys = materialize_to_parquet(
        sizes.filter(col("key_size") > size_threshold), "large-keys"
    )
    return lookup_join(rows, large_keys, key, "left_anti"), lookup_join(
        rows, large_keys, key, "inner"
    )


def hinted_join(
    left: DataFrame, right: DataFrame, key: str, how: str, strategy: str
) -> DataFrame:
    """Join two DataFrames without hot keys using a strategy hint; `right` is the smaller side.

    'shuffle_hash' avoids both sorts but holds each partition of `right` in memory; 'merge' sorts
    and can spill. 'broadcast' and 'shuffle_hash' fall back to 'merge' if the data they would hold
    in memory (all of `right` or one partition of it) exceeds the `fits_broadcast` threshold.
    """
    if strategy not in _STRATEGIES:
        raise ValueError(f"strategy must be one of {_STRATEGIES}, not {strategy!r}")
    if not _fits_memory(
        right,
        get_shuffle_partitions(right.sparkSession) if strategy == "shuffle_hash" else 1,
    ):
        strategy = "merge"
    return left.join(right.hint(strategy), key, how)


def _fits_memory(rows: DataFrame, num_partitions: int) -> bool:
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes))
        <= num_partitions * rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_required_partitions(rows: DataFrame) -> int | None:
    """Return the partition count `rows` needs (at least the session's shuffle partitions), or None if one suffices."""
    spark = rows.sparkSession
    num_partitions = math.ceil(
        rows.count()
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )
    return (
        max(num_partitions, get_shuffle_partitions(spark))
        if num_partitions > 1
        else None
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    key_sample: KeySample,
    may_broadcast: bool = True,
) -> DataFrame:
    if may_broadcast and how not in ("right", "full") and fits_broadcast(right):
        return left.join(broadcast(right), key, how)
    return _salted_join(left, right, key, how, key_sample.hot_keys, may_broadcast).drop(
        *_SALT_COLUMNS
    )


def _distinct_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot_keys: DataFrame | None,
    row_id: str,
    tasks: int,
) -> DataFrame:
    """Join and deduplicate in `tasks` partitions. A second shuffle is needed only if salting separates duplicates."""
    joined_df = _salted_join(
        left, right, key, how, hot_keys, may_broadcast=False, tasks=tasks
    )
    if hot_keys is not None:
        # Deduplicate per salt bucket first, so that a heavily duplicated row does not overload one task.
        joined_df = (
            joined_df.dropDuplicates([key, row_id, *_SALT_COLUMNS])
            .drop(*_SALT_COLUMNS)
            .repartition(tasks, key, row_id)
        )
    return joined_df.dropDuplicates([key, row_id])


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot_keys: DataFrame | None,
    may_broadcast: bool,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting any `hot_keys` and leaving the salt columns in the result."""
    if hot_keys is None:
        return _shuffle_join(left, right, [key], how, may_broadcast, tasks)

    left = _add_salt_columns(left, key, hot_keys, "left", "right")
    right = _add_salt_columns(right, key, hot_keys, "right", "left")
    joined_df = _shuffle_join(
        left, right, [key, *_SALT_COLUMNS], how, may_broadcast, tasks
    )
    if how in _PAIRING_JOINS:
        # A row is replicated only if its key was sampled on the other side, so it always has a match.
        # Drop replicas whose salt matched nothing, or an outer join would report them as unmatched rows.
        is_matched = col("_left_copied").isNotNull() & col("_right_copied").isNotNull()
        joined_df = joined_df.filter(
            is_matched | ~coalesce("_left_copied", "_right_copied")
        )
    return joined_df.drop("_left_copied", "_right_copied")


def _shuffle_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    may_broadcast: bool,
    tasks: int | None,
) -> DataFrame:
    """Join so that Spark can broadcast `left` only based on runtime statistics, never on an estimate."""
    if tasks:
        # AQE coalesces partitions by compressed size unless the partition count is explicit.
        left = left.repartition(tasks, *keys)
        right = right.repartition(tasks, *keys)
    return left.join(
        right.hint("merge") if fits_broadcast(left) or not may_broadcast else right,
        keys,
        how,
    )


def _find_hot_keys(
    sides: dict[str, DataFrame], key: str, tasks: int | None
) -> DataFrame:
    """Find keys with at least half of one task's share of rows, and their salt bucket count for each side.

    This threshold allows at most twice as many hot keys as tasks, so the result can be broadcast.
    """
    samples = (
        df.select(col(key).alias("_hot_key"), lit(side).alias("side")).sample(
            _SAMPLE_FRACTION, 0
        )
        for side, df in sides.items()
    )
    sample_df = append(*samples)
    tasks = tasks or get_shuffle_partitions(sample_df.sparkSession)
    key_counts = sample_df.rollup("_hot_key").agg(
        count("*").alias("sampled"),
        (grouping_id() == 0).alias("is_key"),
        *(count_if(col("side") == side).alias(side) for side in _SIDES),
    )
    # The rollup's grand total is the largest count, so it is always among these rows.
    top_keys = key_counts.orderBy(desc("sampled")).limit(2 * tasks + 1)
    top_keys = top_keys.withColumn(
        "task_share", F.max("sampled").over(Window.partitionBy()) / tasks
    )

    task_share = col("task_share")
    is_hot = col("sampled") >= greatest(task_share / 2, lit(_MIN_SAMPLED_ROWS))
    bucket_counts = (
        greatest(ceil(col(side) * _SALT_BUCKETS_PER_TASK / task_share), lit(1)).alias(
            f"_{side}_pieces"
        )
        for side in _SIDES
    )
    return checkpoint_eagerly(
        top_keys.filter(col("is_key") & is_hot).select("_hot_key", *bucket_counts)
    )


def _add_salt_columns(
    rows: DataFrame, key: str, hot_keys: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Assign each row to one salt bucket of `side` and replicate it across all buckets of `other_side`."""
    # Hashing the partition ID spreads out duplicate rows. Unlike a random salt it does not depend on
    # row order, so a retried task assigns every row to the same bucket as before.
    hash_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *hash_cols), col(f"_{side}_pieces"))
    num_replicas = coalesce(
        when(col(key).isNotNull(), col(f"_{other_side}_pieces")), lit(1)
    )
    return rows.join(
        broadcast(hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
    ).select(
        *rows.columns,
        (num_replicas > 1).alias(f"_{side}_copied"),
        zeroifnull(salt).alias(f"_{side}_salt"),
        explode(sequence(lit(0), num_replicas - 1)).alias(f"_{other_side}_salt"),
    )
