"""Shared column expressions. All run in the JVM except `udfs.title_case` and the handling of oversized JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions accept."""
    return col(column) if isinstance(column, str) else column
