"""Parsing of the JSON details of order changes, which may have schema drift or be truncated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    from_json,
    get_json_object,
    json_tuple,
    schema_of_json,
    transform,
    zeroifnull,
)

from tillworks.functions.json_values import (
    as_boolean,
    as_integer,
    as_number,
    as_string,
    json_type,
    parse_object,
    shorten_numbers,
    fit_to_parser_limits,
)
from tillworks.sources.tables import read_table

_DETAILS_SCHEMA = """struct<
    channel: variant, attempt: variant, refund: variant, gift: variant, tags: array<variant>,
    ship: struct<carrier: variant, boxes: variant>
>"""
_EXAMPLE_JSON = '{"attempt": 1, "gift": true, "refund": 0.5, "ship": {"boxes": 1}}'


def update_details_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed fields from each change's details; a field with an unexpected JSON type is null."""
    updates = read_table(spark, data_dir, "order_updates")
    return updates.withColumn(
        "object", parse_object("details", _DETAILS_SCHEMA)
    ).select(
        "update_id",
        col("object").isNotNull().alias("is_object"),
        as_string("object.channel").alias("channel"),
        as_integer("object.attempt").alias("attempt"),
        as_number("object.refund").alias("refund"),
        transform("object.tags", as_string).alias("tags"),
        as_string("object.ship.carrier").alias("carrier"),
        as_integer("object.ship.boxes").alias("boxes"),
    )


def update_details_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schema of the details by counting rows per top-level field and JSON type."""
    return (
        read_table(spark, data_dir, "order_updates")
        .select(shorten_numbers("details").alias("outline"))
        .select(explode(parse_object("outline")).alias("field_name", "value"))
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(count("*").alias("row_count"))
    )


def update_shipping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes, gifts and boxes per sales channel and carrier, for changes with parseable details.

    As in `update_details_fields`, a field with an unexpected JSON type is null. Duplicate change
    records are counted once.
    """
    # The explode blocks predicate pushdown, so the following filter does not parse the JSON again.
    parsed = explode(array(parse_object("details", _DETAILS_SCHEMA))).alias("object")
    valid_updates = (
        read_table(spark, data_dir, "order_updates")
        .select("update_id", parsed)
        .filter("object IS NOT NULL")
    )
    changes = valid_updates.select(
        "update_id",
        as_string("object.channel").alias("channel"),
        as_string("object.ship.carrier").alias("carrier"),
        as_boolean("object.gift").alias("gift"),
        as_integer("object.ship.boxes").alias("boxes"),
    )
    return (
        changes.distinct()
        .groupBy("channel", "carrier")
        .agg(
            count("*").alias("change_count"),
            count_if("gift").alias("gift_count"),
            zeroifnull(F.sum("boxes")).alias("box_count"),
        )
    )


def update_details_texts(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("attempt", "refund", "gift"),
) -> DataFrame:
    """Extract the given top-level fields as strings, regardless of JSON type, to inspect schema drift."""
    raw_values = json_tuple(fit_to_parser_limits("details"), *keys)
    return (
        read_table(spark, data_dir, "order_updates")
        .select("update_id", raw_values)
        .toDF("update_id", *keys)
    )


def update_value_counts(
    spark: SparkSession, data_dir: str, path: str = "$.ship.carrier"
) -> DataFrame:
    """Count change records by the value at a JSON path in their details, read as a string."""
    value = get_json_object(fit_to_parser_limits("details"), path).alias("value")
    values = read_table(spark, data_dir, "order_updates").select(value)
    return values.groupBy("value").agg(count("*").alias("row_count"))


def update_details_by_example(
    spark: SparkSession, data_dir: str, example: str = _EXAMPLE_JSON
) -> DataFrame:
    """Parse each change's details into columns using a schema inferred from `example`, to explore new fields.

    Uses Spark's permissive mode: a type mismatch yields null, but a string field accepts any value.
    """
    fields = from_json(fit_to_parser_limits("details"), schema_of_json(example)).alias(
        "fields"
    )
    return (
        read_table(spark, data_dir, "order_updates")
        .select("update_id", fields)
        .select("update_id", "fields.*")
    )
