"""Strictly parse raw CSV lines against an explicit schema.

Spark's CSV reader is permissive: it repairs malformed quotes, drops some control characters and accepts
'1e3' or 'NaN' as numbers. That suits trusted files, which `formats.CSV` reads. For untrusted
input, these expressions flag malformed records instead of loading incorrect values.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def parse_records(
    lines: DataFrame,
    schema: str,
    converters: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Parse each `line` as one RFC 4180 record, adding the `schema` fields and a `problem` column.

    Empty, missing and unparseable fields are null; malformed quoting makes every field null.
    `problem` is null for a valid line, otherwise the first of 'broken quoting', 'wrong field count'
    and 'bad <field>' that applies. `converters` maps field names to custom conversion functions,
    which must return null for invalid input.
    """
    fields = StructType.fromDDL(schema)
    raw_cols = {name: col(f"_{name}") for name in fields.names}
    typed_cols = {
        field.name: _convert(raw_cols[field.name], field.dataType) for field in fields
    }
    typed_cols |= {
        name: convert(raw_cols[name]) for name, convert in (converters or {}).items()
    }

    parse_error = coalesce(
        when(col("_fields").isNull(), "broken quoting"),
        when(array_size("_fields") != len(fields), "wrong field count"),
        *(
            when(raw_col.isNotNull() & col(name).isNull(), f"bad {name}")
            for name, raw_col in raw_cols.items()
        ),
    )
    return (
        # The generator blocks predicate pushdown, so downstream filters do not split each line again.
        lines.withColumn("_fields", explode(array(_split_fields(col("line")))))
        .withColumns(
            {
                f"_{name}": _unquote(get("_fields", i))
                for i, name in enumerate(fields.names)
            }
        )
        .withColumns(typed_cols)
        .select(*lines.columns, *fields.names, parse_error.alias("problem"))
    )


def has_valid_quoting(line: Column) -> Column:
    """Check whether a line is a complete record in which every quote delimits a field or is escaped by doubling."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes; return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting(line), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _convert(raw_col: Column, data_type: DataType) -> Column:
    typed_col = raw_col.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(raw_col.rlike(_INTEGER_PATTERN), typed_col)
    if isinstance(data_type, FractionalType):
        return when(
            raw_col.rlike(_DECIMAL_PATTERN) & (F.abs(typed_col) < float("inf")),
            typed_col,
        )
    return typed_col
