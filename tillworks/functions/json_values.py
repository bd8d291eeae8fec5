"""Strictly typed accessors for JSON with schema drift, built on Spark's variant type.

`from_json` coerces JSON types (e.g. a number to a string if the schema requires it) and accepts
trailing content after the closing brace. These functions do neither.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    create_map,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_like,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillworks.functions import ColumnOrName

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = re.compile(
    r'(?P<string>"[^"\\]*(?:\\.[^"\\]*)*")(?P<colon>[ \t\r\n]*:)?'
    r"|(?P<number>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)|.",
    re.DOTALL,
)
_MIN_REJECTED_LENGTH = 1000
_MAX_NESTING_DEPTH = 100

# Maps variant types to JSON types. Integers wider than 64 bits parse as decimals; see `shorten_numbers`.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "DECIMAL": "fraction",
    "DOUBLE": "fraction",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def parse_object(text: ColumnOrName, schema: str = "map<string,variant>") -> Column:
    """Parse a string containing exactly one well-formed JSON object, or return null.

    `schema` is a map or struct type with variant leaves, which the `as_` functions can read.
    Fields that are missing or do not match the schema are null.
    """
    return _parse(fit_to_parser_limits(text), schema)


def fit_to_parser_limits(text: ColumnOrName) -> Column:
    """Shrink JSON objects that exceed Spark's parser limits, keeping their fields. Other input passes through.

    The parser rejects numbers over 1,000 digits, 1,000 levels of nesting, keys over 50,000 characters
    and strings over 20 million. Oversized numbers are rounded to the nearest double, arrays and objects
    deeper than 100 levels are validated and emptied, and oversized keys and strings are truncated.
    Only input that fails to parse and is long enough to hit a limit is sent to Python.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def shrink_json(raw_json: str) -> str | None:
        stack = [[]]
        try:
            for match in _TOKEN_PATTERN.finditer(raw_json):
                token = match[0]
                if match["number"] and len(token) >= _MIN_REJECTED_LENGTH:
                    token = f" {float(token)!r} ".replace("inf", "1e999")
                elif match["string"] and len(token) > (
                    max_length := 50_000 if match["colon"] else 20_000_000
                ):
                    token = json.dumps(
                        json.loads(match["string"])[: max_length // 2]
                    ) + (match["colon"] or "")
                elif token == '"':
                    return None
                elif token in ("[", "{"):
                    stack.append([])
                elif token in ("]", "}"):
                    token = "".join(stack.pop()) + token
                    if len(stack) > _MAX_NESTING_DEPTH:
                        token = json.dumps(
                            type(json.loads(token, parse_constant=reject_constant))()
                        )
                stack[-1].append(token)
        except (ValueError, IndexError):
            return None
        return "".join(stack[0]) if len(stack) == 1 else None

    def shrink_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(
            [raw_json and shrink_json(raw_json) for raw_json in texts.to_pylist()],
            texts.type,
        )

    may_exceed_limits = (octet_length(text) >= _MIN_REJECTED_LENGTH) & _parse(
        text, "variant"
    ).isNull()
    return coalesce(
        arrow_udf(shrink_batch, "string")(
            when(may_exceed_limits, make_valid_utf8(text))
        ),
        text,
    )


def shorten_numbers(text: ColumnOrName) -> Column:
    """Truncate digit sequences outside strings to two digits. Use when only value types matter.

    This does not affect JSON validity, and lets integers of any size parse as integers.
    """
    return regexp_replace(text, rf"({_STRING_PATTERN})|([0-9]{{2}})[0-9]+", "$1$2")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: 'string', 'integer', 'fraction', 'boolean', 'array', 'object' or 'null'."""
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return type_map[
        substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)
    ]


def as_string(value: ColumnOrName) -> Column:
    """Extract a JSON string, or null for any other type."""
    return _cast_if(schema_of_variant(value) == "STRING", value, "string")


def as_boolean(value: ColumnOrName) -> Column:
    """Extract a JSON boolean, or null for any other type, including quoted booleans."""
    return _cast_if(schema_of_variant(value) == "BOOLEAN", value, "boolean")


def as_integer(value: ColumnOrName) -> Column:
    """Extract a JSON integer (no fraction or exponent) that fits in 64 bits, or null otherwise."""
    return _cast_if(schema_of_variant(value) == "BIGINT", value, "bigint")


def as_number(value: ColumnOrName) -> Column:
    """Extract a JSON number as a double, or null for any other type, including numeric strings."""
    return _cast_if(json_type(value).isin("integer", "fraction"), value, "double")


def _parse(text: ColumnOrName, schema: str) -> Column:
    # The parser stops after the first value. To detect trailing content, wrap the input in an array
    # followed by its hash as a sentinel. The hash is at index 1 only if there is nothing in between.
    sentinel = xxhash64(text)
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    candidate = array(struct(parsed.alias("pair"), sentinel.alias("seal")))
    validated = F.filter(
        candidate, lambda x: try_variant_get(x["pair"], "$[1]", "bigint") == x["seal"]
    )
    starts_with_brace = regexp_like(text, lit(r"\A\s*\{"))
    return when(
        starts_with_brace, try_variant_get(get(validated, 0)["pair"], "$[0]", schema)
    )


def _cast_if(condition: Column, value: ColumnOrName, target_type: str) -> Column:
    return when(condition, try_variant_get(value, "$", target_type))
