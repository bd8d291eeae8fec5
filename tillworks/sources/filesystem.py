"""Path and small-file utilities for any filesystem Spark is configured for (local, HDFS, object stores)."""

import re
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`, even if it is empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def highest_number(spark: SparkSession, directory: str) -> int:
    """Return the highest numeric file name in `directory`, ignoring extensions, or -1 if there is none."""
    paths = glob_paths(spark, f"{literal_pattern(directory)}/[0-9]*")
    stems = (path.rpartition("/")[2].partition(".")[0] for path in paths)
    return max((int(stem) for stem in stems if stem.isdigit()), default=-1)


def read_text(spark: SparkSession, path: str, strict: bool = True) -> str | None:
    """Read a small text file. If `strict` is false, return None when it is missing or unreadable."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    except Py4JJavaError:
        if strict:
            raise
        return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing content."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Delete `temp_dir` when the application exits. Only pass uniquely named directories created by this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file to `new_path`, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise FileExistsError if any path exists, so a job with multiple outputs can fail before writing any."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"{path} exists already")
