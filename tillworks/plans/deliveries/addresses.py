"""Delivery addresses."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.text import expand_suffix
from tillworks.sources.tables import read_table

# Maps street suffix abbreviations to their full forms.
STREET_SUFFIXES = {"Rd": "Road", "St": "Street"}


def street_suffix_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand a trailing Rd or St in each street name, leaving other occurrences unchanged."""
    addresses = read_table(spark, data_dir, "addresses")
    return addresses.withColumn("new_street", expand_suffix("street", STREET_SUFFIXES))
