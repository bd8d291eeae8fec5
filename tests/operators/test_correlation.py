import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, floor

from tests.support import create_df
from tillworks.operators.correlation import pair_moments, pooled_correlation


def reference_correlation_stats(pairs):
    def covariance(i, j):
        means = [
            sum(Fraction(pair[axis]) for pair in pairs) / len(pairs) for axis in (0, 1)
        ]
        deviations = (
            (Fraction(pair[i]) - means[i], Fraction(pair[j]) - means[j])
            for pair in pairs
        )
        return float(sum(map(math.prod, deviations)) / len(pairs))

    count = len(pairs)
    covar_pop = covariance(0, 1)
    stddev_product = math.sqrt(covariance(0, 0) * covariance(1, 1))
    return (
        count,
        covar_pop,
        covar_pop * count / (count - 1) if count > 1 else None,
        covar_pop / stddev_product if stddev_product else None,
    )


def test_pooled_statistics_match_exact_arithmetic(spark):
    rng = random.Random(4)
    groups = [
        [(rng.randrange(-5, 200), rng.random() * 900) for _ in range(300)],
        [
            (10**6 + n % 3, 999_999 + (n % 3 + rng.randrange(2)) / 16)
            for n in range(300)
        ],
        [(n % 10, 0.1 * (n % 10)) for n in range(300)],
        [(n, 0.1) for n in range(300)],
        [(7, 2.5)],
    ]
    rows = [
        (10 * group + n % 10, *pair)
        for group, pairs in enumerate(groups)
        for n, pair in enumerate(pairs)
    ]
    rows += [(0, None, 1.0), (0, 1, None), (99, None, None)]

    moments_df = pair_moments(
        create_df(spark, rows, "key int, units int, price double"),
        "key",
        "units",
        "price",
    )
    pooled_df = pooled_correlation(
        moments_df.withColumn("group", floor(col("key") / 10)), "group"
    )
    for row, pairs in zip(sorted(pooled_df.collect()), groups, strict=True):
        assert list(row[1:]) == [
            stat and pytest.approx(stat, rel=1e-7)
            for stat in reference_correlation_stats(pairs)
        ]
