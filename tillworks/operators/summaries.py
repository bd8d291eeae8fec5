"""Column profiles, pivot tables and gap filling for reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    explode,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillworks.functions.statistics import deviation

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A KLL sketch of this size has a rank error of about 0.03%, and is exact for fewer values than this.
_SKETCH_SIZE = 8192
# Merging all scan tasks' sketches would overload one task, so they are first merged in this many groups.
_MERGE_GROUPS = 512


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one typed row per column: count, mean, standard deviation, min, max and approximate quartiles.

    The exact statistics use a separate scan so that they stay in whole-stage codegen.
    """
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    sketches = _build_quantile_sketches(numeric_df)

    def build_profile(name: str) -> Column:
        def get_quantile(rank: float) -> Column:
            return when(
                count(name) > 0,
                kll_sketch_get_quantile_double(sketches[name], lit(rank)),
            )

        return struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            deviation(name, sample=True).alias("sample_deviation"),
            F.min(name).alias("min_value"),
            *(get_quantile(rank).alias(label) for label, rank in _QUARTILES.items()),
            F.max(name).alias("max_value"),
        )

    return numeric_df.agg(array(*map(build_profile, columns)).alias("profiles")).select(
        inline("profiles")
    )


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence[str],
    value_col: str,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Pivot to one row per key, aggregating `value_col` into a column for each of `pivot_values`.

    `agg_func` must ignore nulls. Spark's built-in `pivot` shuffles twice, first by key and pivot
    column and then by key; one conditional aggregate per column needs only a single shuffle.
    """
    agg_exprs = (
        agg_func(when(col(pivot_col) == name, col(value_col))).alias(name)
        for name in pivot_values
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest value of `date_col`."""
    return df.agg(sequence(F.min(date_col), F.max(date_col)).alias(date_col)).select(
        explode(date_col).alias(date_col)
    )


def cross_join_periods(
    keys_df: DataFrame, periods_df: DataFrame, period_col: str
) -> DataFrame:
    """Pair each row of `keys_df` with every distinct value of the date column `period_col` in `periods_df`.

    The calendar bounds the number of periods, so they are exploded from a single array to avoid a join.
    """
    periods = periods_df.agg(collect_set(period_col)).scalar()
    return keys_df.withColumn(period_col, explode(periods))


def _build_quantile_sketches(df: DataFrame) -> Column:
    """Return a struct with one KLL sketch per column, covering all its values."""
    grouped = df.withColumn(
        "_merge_group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_merge_group")
    partial = grouped.agg(
        *(kll_sketch_agg_double(name, _SKETCH_SIZE).alias(name) for name in df.columns)
    )
    merged = (
        kll_merge_agg_double(name, _SKETCH_SIZE).alias(name) for name in df.columns
    )
    return partial.agg(struct(*merged)).scalar()
