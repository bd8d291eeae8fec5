"""Manage catalog tables and views for Spark SQL users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.scratch import materialize_to_parquet
from tillworks.session import session_settings
from tillworks.sources.filesystem import require_paths_absent
from tillworks.sources.tables import SCHEMAS, has_table, read_table

_STATIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "static"}


def register_view(df: DataFrame, name: str, all_sessions: bool = False) -> str:
    """Register `df` as a temporary view (global if `all_sessions` is set) and return the name to query."""
    if all_sessions:
        df.createOrReplaceGlobalTempView(name)
        return f"{df.sparkSession.conf.get('spark.sql.globalTempDatabase')}.{name}"
    df.createOrReplaceTempView(name)
    return name


def register_input_views(spark: SparkSession, data_dir: str) -> None:
    """Register each input table in `data_dir` as a temporary view with the same name."""
    for name in SCHEMAS:
        if has_table(spark, data_dir, name):
            register_view(read_table(spark, data_dir, name), name)


def create_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> None:
    """Save `df` as an external Snappy-compressed Parquet table at `path`, which must not exist.

    With `replace`, an existing external table of that name is dropped, leaving its files intact.
    Managed tables are never replaced, because dropping one would delete its data.
    """
    spark = df.sparkSession
    require_paths_absent(spark, path)
    if (
        replace
        and spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    df.write.saveAsTable(
        name,
        "parquet",
        "error",
        list(partition_by) or None,
        path=path,
        compression="snappy",
    )


def insert_rows(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Append to or fully overwrite a table, failing if it does not exist.

    Spark inserts by position and puts partition columns last, so columns are first aligned by name.
    """
    spark = df.sparkSession
    with session_settings(spark, _STATIC_OVERWRITE):
        df.select(spark.table(name).columns).write.insertInto(name, overwrite)


def replace_partitions(
    df: DataFrame, name: str, column: str, values: Sequence[str]
) -> None:
    """Overwrite only the partitions of an existing table where `column` is in `values`.

    Unlike dynamic partition overwrite, this also truncates listed partitions that have no rows in `df`.
    """
    spark = df.sparkSession
    statement = f"INSERT OVERWRITE TABLE IDENTIFIER({{name}}) PARTITION (`{column}` = {{value}}) SELECT * FROM {{rows}}"
    # Stage the data first so it is computed only once and a failed computation cannot truncate a partition.
    staged_df = materialize_to_parquet(
        df.select(spark.table(name).columns), "new-partitions"
    )
    with session_settings(spark, _STATIC_OVERWRITE):
        for value in dict.fromkeys(values):
            spark.sql(
                statement,
                name=name,
                value=value,
                rows=staged_df.filter(col(column) == value).drop(column),
            )
