"""Two-stage covariance and correlation, pre-aggregated so that an intermediate join sees one row per key.

Per-key moments are pooled using the law of total covariance: the mean of the within-key
covariances plus the covariance of the per-key means. Centring those means on the group mean
keeps the result numerically stable when values are large and their variance is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillworks.operators.joins import join_group_aggregates
from tillworks.scratch import materialize_to_parquet

_AXES = ("x", "y")


def pair_moments(df: DataFrame, key: str, x_col: str, y_col: str) -> DataFrame:
    """Aggregate rows where both columns are non-null into one row of moments per `key`."""
    pairs = (
        df.select(key, x_col, y_col)
        .toDF(key, *_AXES)
        .filter(isnotnull("x") & isnotnull("y"))
    )
    agg_funcs = {"mean": avg, "low": F.min, "high": F.max}
    return pairs.groupBy(key).agg(
        count("*").alias("pairs"),
        *(
            agg_func(axis).alias(f"{name}_{axis}")
            for name, agg_func in agg_funcs.items()
            for axis in _AXES
        ),
        var_pop("x").alias("within_xx"),
        var_pop("y").alias("within_yy"),
        covar_pop("x", "y").alias("within_xy"),
    )


def pooled_correlation(moments: DataFrame, group_col: str) -> DataFrame:
    """Pool the output of `pair_moments` by a grouping column that has been joined to it.

    Returns `group_col`, `pair_count`, `population_covariance`, `sample_covariance` and Pearson's
    `correlation`. If either variable is constant within a group, the correlation is null.
    """
    moments = materialize_to_parquet(moments, "pair-moments")
    pair_count = F.sum("pairs")

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("pairs") * value) / pair_count

    def centred_mean(axis: str) -> Column:
        return col(f"mean_{axis}") - col(f"centre_{axis}")

    def pooled_covariance(axis_a: str, axis_b: str) -> Column:
        return weighted_mean(
            col(f"within_{axis_a}{axis_b}")
            + centred_mean(axis_a) * centred_mean(axis_b)
        )

    # Floating-point error can give a constant a non-zero variance, so detect constants by min and max.
    both_vary = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    covariance = when(both_vary, pooled_covariance("x", "y")).otherwise(0.0)
    coefficient = try_divide(
        covariance, sqrt(pooled_covariance("x", "x") * pooled_covariance("y", "y"))
    )

    group_means = moments.groupBy(group_col).agg(
        *(weighted_mean(col(f"mean_{axis}")).alias(f"centre_{axis}") for axis in _AXES)
    )
    return (
        join_group_aggregates(moments, group_means, [group_col])
        .groupBy(group_col)
        .agg(
            pair_count.alias("pair_count"),
            covariance.alias("population_covariance"),
            try_divide(covariance * pair_count, pair_count - 1).alias(
                "sample_covariance"
            ),
            when(both_vary, greatest(lit(-1.0), least(lit(1.0), coefficient))).alias(
                "correlation"
            ),
        )
    )
