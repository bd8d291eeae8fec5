"""Import a shop's raw CSV lines into the three retail tables used by downstream jobs.

Those jobs assume that IDs are non-null, rows with the same ID are identical, and each product appears
once in the catalog. Lines that are malformed or would violate these constraints are quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, trim, when

from tillworks.operators.joins import lookup_join
from tillworks.operators.multisets import append
from tillworks.plans.ingest.raw_lines import (
    read_lines_from_files,
    read_lines_from_table,
)
from tillworks.scratch import new_scratch_path, materialize_to_parquet
from tillworks.sources.csv_records import parse_records
from tillworks.sources.formats import PARQUET
from tillworks.sources.tables import SCHEMAS

FOLDER_TO_TABLE = {
    "orders": "retail_orders",
    "order_items": "order_items",
    "products": "products",
}


def import_shop_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Build the retail tables from the `csv_lines` table and return loaded and rejected row counts."""
    output_path = output_dir or new_scratch_path(spark, "imported-shop")
    return import_shop(
        read_lines_from_table(spark, data_dir, FOLDER_TO_TABLE), output_path, mode
    )


def import_shop_folders(
    spark: SparkSession, input_dir: str, output_dir: str, mode: str = "error"
) -> DataFrame:
    """Build the retail tables from headerless CSV in the `orders`, `order_items` and `products` subdirectories."""
    return import_shop(
        read_lines_from_files(spark, input_dir, FOLDER_TO_TABLE), output_dir, mode
    )


def import_shop(lines: DataFrame, output_dir: str, mode: str) -> DataFrame:
    """Write the tables to `output_dir`, which can then be used as a `data_dir`, and invalid lines to `rejected`.

    Returns the `row_count` per `table_name` and `outcome`, which is 'loaded' or the rejection reason.
    """
    outcomes = []
    for folder, table in FOLDER_TO_TABLE.items():
        valid_df, invalid_df = _validate_lines(
            lines.filter(col("folder") == folder), SCHEMAS[table]
        )
        if table == "products":
            valid_df = valid_df.distinct()
        loaded = PARQUET.export(valid_df, f"{output_dir}/{table}.parquet", mode)
        rejected = PARQUET.export(invalid_df, f"{output_dir}/rejected/{table}", mode)
        for df, outcome in ((loaded, lit("loaded")), (rejected, col("problem"))):
            outcomes.append(
                df.select(lit(table).alias("table_name"), outcome.alias("outcome"))
            )
    return (
        append(*outcomes)
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"))
    )


def _validate_lines(lines: DataFrame, schema: str) -> tuple[DataFrame, DataFrame]:
    """Split non-blank lines into valid typed records and rejected lines with their `file_name` and `problem`."""
    lineage_columns = ["file_name", "line"]
    is_valid = col("problem").isNull()
    # Materialize the records because parsing is expensive and the result is read three times.
    records = materialize_to_parquet(
        parse_records(lines.select(lineage_columns).filter(trim("line") != ""), schema),
        "records",
    )
    columns = records.drop(*lineage_columns, "problem").columns
    id_column = columns[0]

    version_counts = (
        records.filter(is_valid).select(columns).distinct().groupBy(id_column).count()
    )
    conflicting_ids = materialize_to_parquet(
        version_counts.filter(col("count") > 1), "disputed-ids"
    )
    id_error = when(col(id_column).isNull(), "missing id").when(
        col("count") > 1, "conflicting id"
    )
    validated = lookup_join(records, conflicting_ids, id_column).withColumn(
        "problem", coalesce("problem", id_error)
    )
    return validated.filter(is_valid).select(columns), validated.filter(
        ~is_valid
    ).select(*lineage_columns, "problem")
