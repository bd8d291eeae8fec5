"""Lossless full-table exports in the formats required by downstream systems."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from tillworks.functions.collections import sorted_entries
from tillworks.functions.money import money_sum_or_zero
from tillworks.scratch import new_scratch_path
from tillworks.sources.formats import AVRO, CSV, JSON_LINES, ORC
from tillworks.sources.tables import read_table, create_local_dataframe

_UPDATES_CSV = CSV.using(
    header=True, compression="gzip", timestampNTZFormat="yyyy/MM/dd HH:mm:ss.SSSSSS"
)


class ControlTotalsMismatchError(RuntimeError):
    """Raised when the control totals read back from an export differ from those observed during the write."""


def items_orc_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Archive order items as ORC and reconcile the output against control totals observed during the write."""
    observation = Observation()
    items = read_table(spark, data_dir, "order_items").observe(
        observation, *_item_control_totals()
    )
    archive = ORC.export(
        items, output_dir or new_scratch_path(spark, "items-orc"), mode
    )

    totals = archive.agg(*_item_control_totals())
    totals_by_stage = {"write": observation.get, "read_back": totals.first().asDict()}
    if totals_by_stage["write"] != totals_by_stage["read_back"]:
        raise ControlTotalsMismatchError(
            f"the ORC archive differs from the order items: {totals_by_stage}"
        )
    report = [
        {"measured_at": stage, **metrics} for stage, metrics in totals_by_stage.items()
    ]
    return create_local_dataframe(
        spark, report, f"measured_at string, {totals.schema.toDDL()}"
    )


def updates_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Export order updates as gzip CSV with a header. All values round-trip except empty strings, which become null."""
    updates = read_table(spark, data_dir, "order_updates")
    return _UPDATES_CSV.export(
        updates, output_dir or new_scratch_path(spark, "updates-csv"), mode
    )


def profiles_json_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Export the nested student profiles as JSON Lines; `properties` is returned as sorted map entries."""
    profiles = read_table(spark, data_dir, "student_profiles")
    exported = JSON_LINES.export(
        profiles, output_dir or new_scratch_path(spark, "profiles-json"), mode
    )
    return exported.withColumn("properties", sorted_entries("properties"))


def products_avro_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Export the product catalog as Avro container files."""
    products = read_table(spark, data_dir, "products")
    return AVRO.export(
        products, output_dir or new_scratch_path(spark, "products-avro"), mode
    )


def _item_control_totals() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_if(col("subtotal").isNull()).alias("null_subtotals"),
        zeroifnull(F.sum("quantity")).alias("quantity_sum"),
        zeroifnull(F.sum(col("item_id").cast("decimal(38,0)"))).alias("item_id_sum"),
        money_sum_or_zero("subtotal").alias("revenue"),
    ]
