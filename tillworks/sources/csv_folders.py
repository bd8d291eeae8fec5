"""Read CSV files in parallel splits where safe, and reject files with malformed quoting.

A file is splittable only if no field contains a line break. In multiline mode, one unclosed quote
would cause the rest of the file to be parsed as a single field, so quoting is validated first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)

from tillworks.sources.csv_records import has_valid_quoting
from tillworks.sources.formats import CSV, TEXT


class CsvQuotingError(ValueError):
    """Raised when a CSV file violates RFC 4180 with a misplaced or unclosed quote."""


def read_checked_csv(
    spark: SparkSession, input_dir: str, schema: str, line_sep: str | None = None
) -> DataFrame:
    """Validate quoting and read headerless CSV. Only files with multiline fields are read without splitting.

    Unless `line_sep` is given, each such file is assumed to use its first line's separator throughout.
    """
    quoted_lines = (
        TEXT.using(lineSep=line_sep)
        .read(spark, input_dir, "line string")
        .filter(col("line").contains('"'))
    )
    file_path = col("_metadata.file_path")
    unsplittable_paths = [
        path
        for (path,) in quoted_lines.filter(~has_valid_quoting(col("line")))
        .select(file_path)
        .distinct()
        .collect()
    ]

    single_line_df = CSV.using(lineSep=line_sep, multiLine=False).read(
        spark, input_dir, schema
    )
    if not unsplittable_paths:
        return single_line_df
    if malformed_paths := _find_malformed_files(
        quoted_lines.filter(file_path.isin(unsplittable_paths))
    ):
        raise CsvQuotingError(
            f"{len(malformed_paths)} file(s) have stray or unclosed quotes: {', '.join(malformed_paths[:5])}"
        )
    multiline_df = (
        CSV.using(lineSep=line_sep)
        .read(spark, input_dir, schema)
        .filter(file_path.isin(unsplittable_paths))
    )
    return single_line_df.filter(~file_path.isin(unsplittable_paths)).union(
        multiline_df
    )


def _find_malformed_files(lines: DataFrame) -> list[str]:
    """Return the sorted paths of files with malformed quoting.

    A line starts inside a quoted field if an odd number of quotes precedes it in the file. That parity is
    unknown at the start of a split, so each split is validated for both cases and the results are combined per file.
    """
    line = col("line")
    quote_count = (length(line) - length(replace(line, lit('"')))).alias("quotes")
    line_order = monotonically_increasing_id().alias("place")
    line_stats = lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "line",
        quote_count,
        line_order,
    )
    split_window = Window.partitionBy("file_path", "file_block_start").orderBy("place")
    line_stats = line_stats.withColumn("so_far", F.sum("quotes").over(split_window))

    def is_split_valid(initial_parity: int) -> Column:
        running_count = col("so_far") + initial_parity
        opening_quote, closing_quote = (
            when(count % 2 == 1, '"').otherwise("")
            for count in (running_count - col("quotes"), running_count)
        )
        return bool_and(has_valid_quoting(concat(opening_quote, line, closing_quote)))

    split_stats = line_stats.groupBy("file_path", "file_block_start").agg(
        F.sum("quotes").alias("quotes"),
        array(is_split_valid(0), is_split_valid(1)).alias("sound"),
    )
    file_window = Window.partitionBy("file_path")
    preceding_quotes = F.sum("quotes").over(
        file_window.orderBy("file_block_start")
    ) - col("quotes")
    is_valid = col("sound")[(preceding_quotes % 2).cast("int")] & (
        F.sum("quotes").over(file_window) % 2 == 0
    )
    malformed_files = (
        split_stats.withColumn("sound", is_valid)
        .filter("NOT sound")
        .select("file_path")
        .distinct()
    )
    return sorted(path for (path,) in malformed_files.collect())
