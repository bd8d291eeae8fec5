"""Product name formatting and image URL parsing for search, links and storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    initcap,
    instr,
    locate,
    lower,
    ltrim,
    reverse,
    rtrim,
    split,
    trim,
    upper,
)

from tillworks.functions.text import (
    file_extension,
    slug,
    url_file_name,
    url_host,
    url_query,
)
from tillworks.sources.tables import read_table

_HOST_START_POSITION = len("https://") + 1


def product_name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed, case-converted, reversed, hex-encoded and slugified variants of each product name."""
    name = trim("product_name")
    return read_table(spark, data_dir, "products").select(
        "product_id",
        ltrim("product_name").alias("left_trimmed"),
        rtrim("product_name").alias("right_trimmed"),
        name.alias("trimmed"),
        lower(name).alias("lower_name"),
        upper(name).alias("upper_name"),
        initcap(name).alias("capitalized"),
        reverse(name).alias("reversed_name"),
        F.hex(name).alias("hex_name"),
        slug(name).alias("slug"),
    )


def image_url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's image URL into segments, host, query string, file name and extension."""
    url = col("image_url")
    return read_table(spark, data_dir, "products").select(
        "product_id",
        split(url, "/").alias("pieces"),
        url_host(url).alias("host"),
        instr(url, "?").alias("query_position"),
        url_query(url).alias("query_text"),
        locate("/", url, _HOST_START_POSITION).alias("path_position"),
        url_file_name(url).alias("file_name"),
        file_extension(url_file_name(url)).alias("extension"),
    )
