"""Read a shop's raw CSV lines from the `csv_lines` table or from its input directories."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.operators.multisets import append
from tillworks.sources.formats import read_lines
from tillworks.sources.tables import read_table


def read_lines_from_table(
    spark: SparkSession, tables_dir: str, folders: Iterable[str]
) -> DataFrame:
    """Read (`line_id`, `folder`, `file_name`, `line`) from the `csv_lines` table, filtered to `folders`."""
    return read_table(spark, tables_dir, "csv_lines").filter(
        col("folder").isin(*folders)
    )


def read_lines_from_files(
    spark: SparkSession, input_dir: str, folders: Iterable[str]
) -> DataFrame:
    """Read (`folder`, `file_name`, `line`) from the given subdirectories of `input_dir`."""
    dfs = (
        read_lines(spark, f"{input_dir}/{name}").withColumn("folder", lit(name))
        for name in folders
    )
    return append(*dfs)
