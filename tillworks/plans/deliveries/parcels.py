"""Enrich, compare and clean parcel readings from two scanners."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    isnull,
    nanvl,
    zeroifnull,
)

from tillworks.scratch import new_scratch_path
from tillworks.sources.formats import JSON_LINES, PARQUET
from tillworks.sources.tables import read_table, create_local_dataframe

logger = logging.getLogger(__name__)

_LABEL_COLUMNS = ["label1", "label2"]
_WEIGHT_COLUMNS = ["weight1", "weight2"]
_COUNTERS_SCHEMA = "rows_read bigint, rows_unmatched bigint, check_id_sum decimal(38,0)"


def weekday_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Look up the full weekday name for each check and report total and unmatched row counts.

    Writes the `rows` and `counters` subdirectories, logs the counters, and returns the rows.
    """
    output_path = output_dir or new_scratch_path(spark, "weekday-lookup")
    checks = read_table(spark, data_dir, "parcel_checks").select(
        "check_id", "day_abbrev"
    )
    enriched, observation = add_weekday_names(
        checks, read_table(spark, data_dir, "day_names")
    )

    exported = PARQUET.export(enriched, f"{output_path}/rows", mode)
    logger.info("weekday lookup: %s", observation.get)
    JSON_LINES.write(
        create_local_dataframe(spark, [observation.get], _COUNTERS_SCHEMA),
        f"{output_path}/counters",
        mode,
    )
    return exported


def add_weekday_names(
    checks: DataFrame, day_names: DataFrame
) -> tuple[DataFrame, Observation]:
    """Add `day_name` (null for unknown abbreviations) and attach an Observation populated by the first action.

    Metrics are collected in the final stage of that action, where Spark does not double-count retried tasks.
    """
    # Broadcast the lookup table: with only seven weekdays, it stays small at any scale.
    day_lookup = broadcast(day_names.withColumnRenamed("abbrev", "day_abbrev"))
    enriched = checks.join(day_lookup, "day_abbrev", "left")
    observation = Observation()
    observed = enriched.select(*checks.columns, "day_name").observe(
        observation,
        count("*").alias("rows_read"),
        count_if(col("day_name").isNull()).alias("rows_unmatched"),
        zeroifnull(F.sum(col("check_id").cast("decimal(38,0)"))).alias("check_id_sum"),
    )
    return observed, observation


def parcel_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scanner labels and weights, distinguishing missing readings (null) from scanner faults (NaN)."""
    return read_table(spark, data_dir, "parcel_checks").select(
        "check_id",
        (col("label1") == col("label2")).alias("labels_equal"),
        col("label1").eqNullSafe(col("label2")).alias("labels_same"),
        isnull("weight1").alias("weight_is_null"),
        isnan("weight1").alias("weight_is_nan"),
        nanvl(*_WEIGHT_COLUMNS).alias("nan_fallback"),
        coalesce(*_WEIGHT_COLUMNS).alias("null_fallback"),
    )


def parcel_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel values with null, drop checks with fewer than two readings, and fill remaining nulls."""
    reading_columns = _LABEL_COLUMNS + _WEIGHT_COLUMNS
    return (
        read_table(spark, data_dir, "parcel_checks")
        .na.replace(["", "N/A"], None, _LABEL_COLUMNS)
        .na.replace([-1.0, float("nan")], None, _WEIGHT_COLUMNS)
        .dropna(thresh=2, subset=reading_columns)
        .withColumn(
            "filled_count", sum(isnull(name).cast("int") for name in reading_columns)
        )
        .fillna("unknown", _LABEL_COLUMNS)
        .fillna(0.0, _WEIGHT_COLUMNS)
    )
