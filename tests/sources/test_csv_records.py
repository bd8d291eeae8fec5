"""Strict CSV typing against a reader that goes character by character. The lines are made up for the test."""

import random
from itertools import product

from tests.support import assert_same_rows, create_df
from tillworks.sources.csv_records import parse_records


def parse_rfc4180_record(line):
    """Return the fields of an RFC 4180 record, or None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


def expected_record(line):
    fields = parse_rfc4180_record(line)
    if fields is None:
        return line, None, None, "broken quoting"
    first, second = [*fields, ""][:2]
    return (
        line,
        first or None,
        second or None,
        None if len(fields) == 2 else "wrong field count",
    )


def assert_parsed_records(spark, lines):
    parsed_df = parse_records(
        create_df(spark, [(line,) for line in lines], "line string"),
        "a string, b string",
    )
    assert_same_rows(parsed_df.collect(), map(expected_record, lines))


def test_every_short_line_of_quotes_commas_spaces_and_backslashes(spark):
    assert_parsed_records(
        spark,
        [
            "".join(chars)
            for size in range(7)
            for chars in product('", x\\', repeat=size)
        ],
    )


def test_special_characters_match_reference_parser(spark):
    rng = random.Random(10)
    special_chars = '"",,#\t\0﻿￿ \x1a\x85\'é🏕 '

    def generate_field():
        text = "".join(rng.choices(special_chars, k=rng.randrange(4)))
        return rng.choice([text, '"' + text.replace('"', '""') + '"'])

    assert_parsed_records(
        spark,
        [
            ",".join(generate_field() for _ in range(rng.choice([1, 2, 2, 2, 3])))
            for _ in range(3000)
        ],
    )


def test_very_long_and_very_wide_lines(spark):
    assert_parsed_records(spark, ['"' + 'a"",' * 200_000 + '",b', "x," * 50_000])


def test_problem_column_reports_first_field_that_fails_to_cast(spark):
    lines_df = create_df(
        spark, [("1,2.5",), ("x,y",), ("1,1e3",), ("2147483648,",)], "line string"
    )
    assert_same_rows(
        parse_records(lines_df, "units int, amount float").drop("line").collect(),
        [
            (1, 2.5, None),
            (None, None, "bad units"),
            (1, None, "bad amount"),
            (None, None, "bad units"),
        ],
    )
