import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from tests.support import evaluate_column_function
from tillworks.functions.money import parse_price, to_money


def test_float_rounding_matches_exact_decimal_rounding(spark):
    rng = random.Random(8)
    amounts = [0.0, -0.0, 0.125, -0.125, 0.005, -0.004, 131072.125, 999999.99]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 100
        for digits in range(1, 9)
        for _ in range(200)
    ]
    float32_amounts = [float(np.float32(amount)) for amount in amounts]

    expected = [
        Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in float32_amounts
    ]
    assert evaluate_column_function(
        spark, to_money, [*float32_amounts, None], "float"
    ) == [*expected, None]


def test_parse_price_accepts_only_plain_decimal_amounts(spark):
    valid = ["24.50", " 7 ", "0.5", "007", "999999999.99"]
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "9,99",
        "-1",
        "+1",
        ".5",
        "5.",
        "5.123",
        "1e2",
        "1234567890",
        "5\n",
        "\t5",
        "٥",
    ]
    assert evaluate_column_function(spark, parse_price, valid) == [
        Decimal(text) for text in valid
    ]
    assert evaluate_column_function(spark, parse_price, invalid) == [None] * len(
        invalid
    )
