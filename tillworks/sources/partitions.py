"""Encode arbitrary strings for use as partition values.

Spark names a partition directory after each value, and values that fit in a directory name are unchanged.
A value that is too long or contains a NUL character would fail the entire write (on every restart,
for a streaming query), and Spark's default partition name would be read back as null. These
values are replaced with a surrogate made of their prefix and SHA-256 digest. A small mapping table
alongside the output stores the original value for each surrogate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_count,
    replace,
    sha2,
    substring,
    when,
)

from tillworks.operators.joins import lookup_join
from tillworks.sources.filesystem import literal_pattern, glob_paths, path_exists
from tillworks.sources.formats import PARQUET

_MAX_DIR_NAME_LENGTH = 255
# Characters that Spark percent-encodes in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DIGEST_MARKER = "~sha256-"


def encode_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Replace unsafe partition values in the string column `column` with surrogates."""
    return df.withColumn(
        column,
        when(
            _is_unsafe_partition_value(column), _build_surrogate_value(column)
        ).otherwise(col(column)),
    )


def build_surrogate_mapping(df: DataFrame, column: str) -> DataFrame:
    """Return the surrogate (`stand_in`) and original (`full_text`) for each row `encode_partition_values` changes."""
    return df.filter(_is_unsafe_partition_value(column)).select(
        _build_surrogate_value(column).alias("stand_in"), col(column).alias("full_text")
    )


def has_surrogate_partitions(spark: SparkSession, table_dir: str) -> bool:
    """Check whether any partition directory in `table_dir` uses a surrogate value."""
    return bool(glob_paths(spark, f"{literal_pattern(table_dir)}/*{_DIGEST_MARKER}*"))


def decode_partition_values(df: DataFrame, column: str, mapping_dir: str) -> DataFrame:
    """Reverse `encode_partition_values` using the surrogate mapping in `mapping_dir`, if it exists."""
    if not path_exists(df.sparkSession, mapping_dir):
        return df
    mapping_df = PARQUET.read(
        df.sparkSession, mapping_dir, "stand_in string, full_text string"
    ).distinct()
    joined_df = lookup_join(df, mapping_df.toDF(column, "_full_text"), column)
    return joined_df.withColumn(column, coalesce("_full_text", column)).select(
        df.columns
    )


def _is_unsafe_partition_value(column: str) -> Column:
    value = col(column)
    max_bytes = _MAX_DIR_NAME_LENGTH - len(f"{column}=")
    num_bytes = octet_length(value)
    is_too_long = (3 * num_bytes > max_bytes) & (
        num_bytes + 2 * regexp_count(value, lit(_ESCAPED_CHARS_PATTERN)) > max_bytes
    )
    return is_too_long | value.contains("\0") | (value == _HIVE_DEFAULT_PARTITION)


def _build_surrogate_value(column: str) -> Column:
    return concat(
        replace(substring(column, 1, 24), lit("\0")),
        lit(_DIGEST_MARKER),
        sha2(column, 256),
    )
