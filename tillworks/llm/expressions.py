"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    from_json,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from tillworks.functions import ColumnOrName

# Non-alphanumeric ASCII characters are word separators; all other characters are part of a word.
# They are listed individually because Java matches such a character class 8x faster than one with ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())


def normalized_words(text: ColumnOrName) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null text yields an empty array."""
    text = coalesce(text, lit(""))
    # `lower` is much faster but also changes non-ASCII letters, so use it only for pure ASCII text.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(f"[^{SEPARATORS}]+"), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of once per element when used inside a lambda."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a small nested Python value to a single literal column."""
    return from_json(lit(json.dumps(value)), data_type)


def merge_spans(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Aggregate half-open spans into a sorted array of (start, end), merging adjacent and overlapping spans."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda lo, hi: struct(lo.alias("start"), hi.alias("end")),
        )

    starts, ends = (sort_array(collect_list(bound)) for bound in (start, end))
    return let(struct(starts.alias("starts"), ends.alias("ends")), merge)
