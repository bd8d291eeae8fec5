"""Calendar attributes for each order. Orders with an invalid date string are retained with null attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_diff,
    date_format,
    date_sub,
    date_trunc,
    dayofmonth,
    dayofweek,
    dayofyear,
    last_day,
    lit,
    make_date,
    month,
    months_between,
    next_day,
    quarter,
    to_date,
    trunc,
    unix_timestamp,
    weekofyear,
    when,
    year,
)

from tillworks.functions.dates import leading_day, parse_utc, to_utc_ntz, utc_now
from tillworks.sources.tables import read_table

# Order date formats written by point-of-sale systems, most common first.
DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.S",
    "yyyy-MM-dd",
    "yyyy/MM/dd HH:mm:ss",
    "dd-MM-yyyy",
)


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive year, quarter, month, week and day attributes from each order date."""
    day = col("order_day")
    return _order_days(read_table(spark, data_dir, "retail_orders")).withColumns(
        {
            "order_year": year(day),
            "order_quarter": quarter(day),
            "order_month": month(day),
            "day_of_month": dayofmonth(day),
            "day_of_year": dayofyear(day),
            "day_of_week": dayofweek(day),
            "iso_week": weekofyear(day),
            "next_thursday": next_day(day, "Thursday"),
            "month_end": last_day(day),
        }
    )


def halloween_countdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days and months from each order to 31 October of its year, plus date offsets used by campaigns."""
    day = col("order_day")
    halloween = col("halloween")
    return (
        _order_days(read_table(spark, data_dir, "retail_orders"))
        .withColumn("halloween", make_date(year(day), lit(10), lit(31)))
        .withColumns(
            {
                "days_left": date_diff(halloween, day),
                "months_left": months_between(halloween, day),
                "ten_days_later": date_add(day, 10),
                "ten_days_earlier": date_sub(day, 10),
                "month_later": add_months(day, 1),
                "month_earlier": add_months(day, -1),
                "year_start": trunc(day, "year"),
                "month_start": trunc(day, "month"),
                "year_month": date_format(trunc(day, "month"), "yyyy/MM"),
            }
        )
        .drop("order_day")
    )


def pending_order_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age in days of each pending order as of the UTC run date."""
    pending_orders = read_table(spark, data_dir, "retail_orders").filter(
        col("order_status") == "PENDING"
    )
    return (
        _order_days(pending_orders)
        .distinct()
        .withColumn("run_time", utc_now())
        .withColumn("run_day", to_date("run_time"))
        .withColumn("age_days", date_diff("run_day", "order_day"))
    )


def order_date_repair(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse each order date with the first matching format, recovering dates that other jobs treat as invalid.

    Returns the matched format, the UTC timestamp, epoch seconds, and the week start date (Monday).
    """
    timestamps = {fmt: parse_utc("order_date", fmt) for fmt in date_formats}
    matching_formats = (when(ts.isNotNull(), fmt) for fmt, ts in timestamps.items())
    return (
        read_table(spark, data_dir, "retail_orders")
        .select("order_id", "order_date", coalesce(*matching_formats).alias("layout"))
        .withColumn("instant", coalesce(*timestamps.values()))
        .withColumn("placed_at", to_utc_ntz("instant"))
        .withColumn("epoch_seconds", unix_timestamp("instant"))
        .withColumn("week_start", to_date(date_trunc("week", "placed_at")))
        .drop("instant")
    )


def _order_days(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", leading_day("order_date").alias("order_day"))
