"""Recurring extract of order CSV files into human-readable status counts and Parquet for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract, when

from tillworks.functions.text import escape_line_breaks, unescape_line_breaks
from tillworks.operators.layout import compact_partitions
from tillworks.operators.multisets import append
from tillworks.scratch import cached
from tillworks.sources.csv_folders import read_checked_csv
from tillworks.sources.filesystem import path_exists
from tillworks.sources.formats import CSV, PARQUET, TEXT
from tillworks.sources.partitions import (
    decode_partition_values,
    has_surrogate_partitions,
    build_surrogate_mapping,
    encode_partition_values,
)
from tillworks.sources.tables import SCHEMAS

_COUNTS_CSV = CSV.using(header=True)
_COUNTS_TEXT = TEXT.using(compression="gzip")
_ESCAPED = "escaped"


def extract_orders(
    spark: SparkSession, input_dir: str, output_dir: str, line_break: str | None = None
) -> DataFrame:
    """Convert a directory of headerless order CSVs to Parquet partitioned by status, and write counts per status.

    Overwrites `orders_parquet`, `counts_csv` (at most four files) and `counts_text` (one gzip file),
    regardless of the state left by a previous run, and returns the counts read back from all three
    subdirectories. Input with malformed quoting is rejected before anything is overwritten.

    Each text line holds the raw status and the count, separated by a tab. Only statuses containing a
    line break are backslash-escaped, and their lines end with a tab and the marker 'escaped'. The
    surrogate mapping for statuses that are invalid as directory names is written to `status_stand_ins`.
    """
    orders = read_checked_csv(spark, input_dir, SCHEMAS["retail_orders"], line_break)
    orders_path = f"{output_dir}/orders_parquet"
    PARQUET.write(
        encode_partition_values(orders, "order_status"),
        orders_path,
        "overwrite",
        partition_by=["order_status"],
    )
    mapping_path = f"{output_dir}/status_stand_ins"
    if has_surrogate_partitions(spark, orders_path):
        PARQUET.write(
            build_surrogate_mapping(orders, "order_status").distinct(),
            mapping_path,
            "overwrite",
        )
    elif path_exists(spark, mapping_path):
        PARQUET.write(
            build_surrogate_mapping(orders, "order_status").limit(0),
            mapping_path,
            "overwrite",
        )

    # Counting from the Parquet output needs very little I/O and avoids parsing the CSV again.
    with cached(
        compact_partitions(_count_parquet_orders_by_status(spark, output_dir), 4)
    ) as counts:
        _COUNTS_CSV.write(counts, f"{output_dir}/counts_csv", "overwrite")
        escaped_line = concat_ws(
            "\t", escape_line_breaks("order_status"), "count", lit(_ESCAPED)
        )
        plain_line = concat_ws("\t", "order_status", "count")
        lines = counts.select(
            when(col("order_status").rlike("[\r\n]"), escaped_line).otherwise(
                plain_line
            )
        )
        _COUNTS_TEXT.write(
            compact_partitions(lines, 1, shuffle=False),
            f"{output_dir}/counts_text",
            "overwrite",
        )
    return read_extracted_counts(spark, output_dir)


def read_extracted_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read order counts per status from the CSV, text and Parquet outputs; all three should match."""
    line_pattern = rf"(?s)\A(?:(.*)\t)?([0-9]+)(\t{_ESCAPED})?\z"
    status, count, escape_marker = (
        regexp_extract("line", line_pattern, group) for group in (1, 2, 3)
    )
    outputs = {
        "csv": _COUNTS_CSV.read(
            spark, f"{output_dir}/counts_csv", "order_status string, count bigint"
        ),
        "text": TEXT.read(spark, f"{output_dir}/counts_text", "line string").select(
            when(escape_marker != "", unescape_line_breaks(status))
            .when(status != "", status)
            .alias("order_status"),
            count.cast("bigint").alias("count"),
        ),
        "parquet": _count_parquet_orders_by_status(spark, output_dir),
    }
    tagged_counts = (
        counts.select(lit(kind).alias("output_kind"), "*")
        for kind, counts in outputs.items()
    )
    return append(*tagged_counts).withColumnRenamed("count", "order_count")


def read_extracted_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the extracted orders from Parquet and decode their status partition values."""
    orders = PARQUET.read(
        spark, f"{output_dir}/orders_parquet", SCHEMAS["retail_orders"]
    )
    return decode_partition_values(
        orders, "order_status", f"{output_dir}/status_stand_ins"
    )


def _count_parquet_orders_by_status(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_extracted_orders(spark, output_dir).groupBy("order_status").count()
