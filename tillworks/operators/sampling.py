"""Fixed-size sampling. To sample a fraction of the rows, use Spark's `sample` or `sampleBy`.

Rows that share a `key` must be exact duplicates, and count as one. Randomness comes from seeded
hashes of the key, so samples are deterministic regardless of partitioning or task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    log1p,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from tillworks.operators.top_k import get_top_k


def draw_without_replacement(
    rows: DataFrame, key: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` distinct rows, or all if there are fewer, numbered by `draw_no`."""
    return _bottom_k_sample(
        rows, key, _deterministic_uniform(seed, key), size, "draw_no"
    )


def draw_with_replacement(rows: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows with replacement, numbered by `draw_no`. Empty input gives an empty sample.

    Each row is an independent Poisson process, so the next arrival is equally likely to be any
    row's, and the sample is the first `size` arrivals. The n-th distinct row to arrive can be
    drawn at most `size` + 1 - n times. Suitable for samples of up to a few thousand rows.
    """
    candidates = _bottom_k_sample(
        rows, key, _deterministic_uniform(seed, key, lit(1)), size, "_place"
    )
    arrivals = candidates.withColumn(
        "_turn", explode(sequence(lit(1), size + 1 - col("_place")))
    )
    interarrival_time = -log1p(-_deterministic_uniform(seed, key, col("_turn")))
    arrival_times = arrivals.withColumn(
        "_time", F.sum(interarrival_time).over(Window.partitionBy(key).orderBy("_turn"))
    )
    return get_top_k(arrival_times, ["_time", key], size, "draw_no").select(
        "draw_no", *rows.columns
    )


def _deterministic_uniform(seed: int, key: str, *extra_cols: Column) -> Column:
    """Hash the arguments to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key, *extra_cols), 11) / 2**53


def _bottom_k_sample(
    rows: DataFrame, key: str, random_value: Column, size: int, rank_col: str
) -> DataFrame:
    """Return the `size` distinct rows with the lowest `random_value`, without a full shuffle.

    The minimums of different hash buckets belong to distinct rows, so the `size`-th smallest
    minimum is an upper bound that can be used to prefilter the rows.
    """
    bucket_mins = rows.groupBy(pmod(F.hash(key), 4 * size)).agg(
        F.min(random_value).alias("low")
    )
    upper_bound = bucket_mins.agg(
        get(sort_array(collect_list("low")), size - 1)
    ).scalar()
    candidates = rows.filter(random_value <= coalesce(upper_bound, lit(1.0))).distinct()
    return get_top_k(candidates, [random_value, key], size, rank_col)
