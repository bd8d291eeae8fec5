"""Running revenue totals per category from a stream of order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tillworks.functions.money import MONEY_TYPE, money_sum_or_zero
from tillworks.operators.multisets import append
from tillworks.scratch import new_scratch_path
from tillworks.sources.snapshots import SnapshotTable
from tillworks.sources.tables import read_table, stream_table
from tillworks.streaming.runner import build_snapshot_writer, run_streams

_TOTALS_SCHEMA = (
    f"category_id bigint, item_count bigint, units_sold bigint, revenue {MONEY_TYPE}"
)


def stream_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of item count, units sold and revenue per category; unknown products get a null category."""
    base_dir = output_dir or new_scratch_path(spark, "category-revenue")
    items = stream_table(spark, data_dir, "order_items", files_per_batch)
    products = read_table(spark, data_dir, "products").select(
        "product_id", "category_id"
    )

    table = SnapshotTable(spark, f"{base_dir}/table", _TOTALS_SCHEMA)
    sales = items.select("product_id", "quantity", "subtotal")

    def update_totals(totals_table: SnapshotTable, batch_df: DataFrame) -> None:
        totals_table.commit(_add_sales(totals_table.read(), batch_df, products))

    checkpoint_dir = f"{base_dir}/progress"
    run_streams(
        spark,
        {
            checkpoint_dir: build_snapshot_writer(
                sales, table, checkpoint_dir, update_totals
            )
        },
        every_seconds,
    )
    return table.read()


def _add_sales(totals: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Add a micro-batch to the running totals, pre-aggregating by product to avoid skew in the join."""
    product_totals = items.groupBy("product_id").agg(
        count("*").alias("item_count"),
        zeroifnull(F.sum("quantity")).alias("units_sold"),
        money_sum_or_zero("subtotal").alias("revenue"),
    )
    batch_totals = product_totals.join(products, "product_id", "left").drop(
        "product_id"
    )
    return (
        append(totals, batch_totals)
        .groupBy("category_id")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
    )
