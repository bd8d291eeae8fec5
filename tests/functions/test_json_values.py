"""The JSON functions against Python's parser. The damaged texts are made up for the test."""

import json
import random

from pyspark.sql.functions import col

from tests.support import evaluate_column_function
from tests.tables import DETAILS
from tillworks.functions.json_values import (
    as_integer,
    as_number,
    json_type,
    parse_object,
    shorten_numbers,
)

JSON_NUMBERS = [
    "0",
    "-0",
    "7",
    "1.0",
    "10e0",
    "1E+2",
    "-2.50",
    "1e-400",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
]
JSON_NUMBERS += ["9" * 50, "1" + "0" * 25 + ".0"]
NON_NUMERIC_VALUES = ['"7"', '"a 123456 \\" 7"', "true", "null", "[1]", '{"v":1}']
TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "fraction",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def is_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_parses_only_complete_well_formed_objects(spark):
    rng = random.Random(9)
    texts = [text for text in DETAILS if text] + [
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"\t"}',
        "{}\f",
        "\n{}\r\n",
        "{}//",
    ]
    for _ in range(3000):
        chars = list(DETAILS[0])
        pos = rng.choice([rng.randrange(len(chars)), len(chars)])
        chars[pos : pos + rng.randrange(2)] = rng.choices(
            '{}[]",:\\ 01.e-', k=rng.randrange(3)
        )
        texts.append("".join(chars))

    assert evaluate_column_function(
        spark, lambda text: parse_object(text).isNotNull(), texts
    ) == list(map(is_object, texts))


def test_types_and_values_match_python_parser(spark):
    texts = [f'{{"v":{value}}}' for value in JSON_NUMBERS + NON_NUMERIC_VALUES]
    values = [json.loads(text)["v"] for text in texts]

    def extract_values(convert, preprocess=col):
        return evaluate_column_function(
            spark, lambda text: convert(parse_object(preprocess(text))["v"]), texts
        )

    assert extract_values(json_type, shorten_numbers) == [
        TYPE_NAMES.get(type(value), "null") for value in values
    ]
    assert extract_values(as_integer) == [
        v if type(v) is int and -(2**63) <= v < 2**63 else None for v in values
    ]
    assert extract_values(as_number) == [
        float(v) if type(v) in (int, float) else None for v in values
    ]
