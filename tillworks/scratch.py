"""Intermediate results that outlive executors, kept in the shared folder `spark.checkpoint.dir`."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.filesystem import literal_pattern, remove_at_exit

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory shared by all executors: the checkpoint directory if set, else one in the warehouse.

    A warehouse on local disk is rejected on a cluster. Operators that only need the directory for
    large tables still request it up front, so that a job does not start failing as its data grows.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/tillworks-scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under this application's subdirectory of the shared directory."""
    root = get_shared_dir(spark).rstrip("/")
    return f"{root}/tillworks-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating the lineage so that all downstream actions see identical data."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage by writing `rows` to a temporary Parquet table and reading it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner
    accurate size statistics, so it suits large results and join inputs. It is
    deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(literal_pattern(path))


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block; lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()
