"""Derived columns for order items. Amounts are rounded to the cent first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    cbrt,
    ceil,
    col,
    exp,
    factorial,
    floor,
    format_number,
    format_string,
    lpad,
    rpad,
    signum,
    sqrt,
    when,
)

from tillworks.functions.money import to_money
from tillworks.functions.text import mask_prefix
from tillworks.sources.tables import read_table


def receipt_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each item's receipt fields: padded and masked codes, amounts and a line description."""
    item_code = lpad(col("item_id").cast("string"), 20, "0")
    quantity = col("quantity")
    amount = to_money("subtotal")
    price = to_money("product_price")
    line_text = when(
        quantity.isNotNull() & price.isNotNull(),
        format_string("%d items at %s", quantity, price),
    )
    return read_table(spark, data_dir, "order_items").select(
        "item_id",
        item_code.alias("item_code"),
        mask_prefix(item_code, 16).alias("masked_code"),
        rpad(quantity.cast("string"), 6, ".").alias("quantity_field"),
        format_number(amount, 2).alias("amount_text"),
        # Round before formatting so a small refund is not printed as '-0'.
        format_number(bround(amount), 0).alias("whole_text"),
        line_text.alias("line_text"),
    )


def item_math_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric features per item: sign, rounded values and roots of the amount, and powers of the quantity."""
    amount = col("amount")
    quantity = col("quantity")
    items = read_table(spark, data_dir, "order_items").withColumn(
        "amount", to_money("subtotal")
    )
    return items.select(
        "item_id",
        F.abs(amount).alias("magnitude"),
        signum(amount).cast("int").alias("direction"),
        floor(amount).cast("bigint").alias("whole_down"),
        ceil(amount).cast("bigint").alias("whole_up"),
        F.round(amount).cast("bigint").alias("half_up"),
        bround(amount).cast("bigint").alias("half_even"),
        when(amount >= 0, sqrt(amount)).alias("square_root"),
        cbrt(amount).alias("cube_root"),
        F.pow(quantity, 2).alias("quantity_squared"),
        exp(-F.abs(quantity.cast("double"))).alias("quantity_decay"),
        factorial(quantity).alias("arrangements"),
    )
