"""Export July and August orders keyed by customer, for tools that read key-value files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, split

from tillworks.functions.dates import extract_month_part
from tillworks.functions.text import escape_line_breaks, unescape_line_breaks
from tillworks.operators.multisets import append_by_position
from tillworks.plans.orders.customers import AUGUST, JULY
from tillworks.scratch import cached, new_scratch_path
from tillworks.sources.filesystem import require_paths_absent
from tillworks.sources.formats import TEXT, read_sequence_files, write_sequence_files
from tillworks.sources.tables import ORDER_COLUMNS, read_table


def july_august_export(
    spark: SparkSession,
    data_dir: str,
    text_dir: str | None = None,
    sequence_dir: str | None = None,
    num_files: int = 5,
) -> DataFrame:
    """Write deduplicated July and August orders, keyed by customer, as text files and SequenceFiles.

    Each text line holds the customer key, a tab, and the order with its line breaks escaped.
    Neither output directory may already exist.
    """
    text_dir = text_dir or new_scratch_path(spark, "summer-customers-text")
    sequence_dir = sequence_dir or new_scratch_path(spark, "summer-customers-sequence")
    require_paths_absent(spark, text_dir, sequence_dir)

    # Repartition by order rather than customer to keep file sizes balanced when customer keys are skewed.
    pairs = format_summer_order_lines(
        read_table(spark, data_dir, "retail_orders")
    ).repartition(num_files, "order_line")
    with cached(pairs):
        TEXT.write(
            pairs.select(
                concat_ws("\t", "customer_key", escape_line_breaks("order_line"))
            ),
            text_dir,
        )
        write_sequence_files(pairs, sequence_dir)

    key_and_line = split("line", "\t", 2)
    text_df = TEXT.read(spark, text_dir, "line string").select(
        lit("text"), key_and_line[0], unescape_line_breaks(key_and_line[1])
    )
    sequence_df = read_sequence_files(spark, sequence_dir, pairs.schema)
    return append_by_position(
        sequence_df.select(lit("sequence").alias("output_kind"), "*"), text_df
    )


def format_summer_order_lines(orders: DataFrame) -> DataFrame:
    """Format each distinct July or August order as a `customer_key` and a comma-separated `order_line`."""
    string_cols = {
        name: coalesce(col(name).cast("string"), lit("")) for name in ORDER_COLUMNS
    }
    return (
        orders.filter(extract_month_part("order_date").isin(JULY, AUGUST))
        .distinct()
        .select(
            string_cols["customer_id"].alias("customer_key"),
            concat_ws(",", *string_cols.values()).alias("order_line"),
        )
    )
