"""String UDFs for use from both the DataFrame API and Spark SQL."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, char_length
from pyspark.sql.types import StringType

from tillworks.functions import ColumnOrName


def _title_case_udf():
    # Nested functions are pickled by value, so executors do not need this package installed.
    @arrow_udf(StringType())
    def title_case(texts: pa.Array) -> pa.Array:
        # Arrow lacks one-to-many case mappings, so fall back to Python for non-ASCII strings.
        is_non_ascii = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
        replacements = pa.array(
            [text.title() for text in texts.filter(is_non_ascii).to_pylist()],
            texts.type,
        )
        return pc.replace_with_mask(pc.ascii_title(texts), is_non_ascii, replacements)

    return title_case


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of letters: "o'bel-VEK 3rd" gives "O'Bel-Vek 3Rd".

    Spark's `initcap` starts a word only after a space, so this runs outside the JVM, on Arrow batches.
    """
    return _title_case_udf()(text)


def text_length(text: ColumnOrName) -> Column:
    """Return the string length in Unicode code points."""
    return char_length(text)


def register_functions(spark: SparkSession) -> None:
    """Register `title_case(text)` and `text_length(text)` as SQL functions in this session."""
    spark.udf.register("title_case", _title_case_udf())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION text_length(text STRING) RETURNS INT RETURN char_length(text)"
    )
