import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import assert_same_rows, create_df
from tillworks.operators.baskets import count_cooccurrences


def brute_force_pair_counts(baskets):
    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    return [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]


@pytest.mark.parametrize("small", [1, 4, 1000])
def test_cooccurrence_counts_match_brute_force(spark, small):
    rng = random.Random(5)
    sizes = [*rng.choices(range(1, 7), k=150), 15, 20, 40, 40, 90, 200]
    baskets = [[int(rng.random() ** 3 * 150) for _ in range(size)] for size in sizes]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    rows += [(None, 1), (None, 2), (0, None), (1, None)]

    pairs_df = count_cooccurrences(
        create_df(spark, rows, "cart int, good int"), "cart", "good", small
    )
    assert_same_rows(pairs_df.collect(), brute_force_pair_counts(baskets))


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark, cluster_plans):
    """The two large baskets would generate ten billion pairs but share only items 99,998 and 99,999."""
    first_large_df = spark.range(100_000).selectExpr("-1L AS cart", "id AS good")
    second_large_df = spark.range(99_998, 200_000).selectExpr(
        "-2L AS cart", "id AS good"
    )
    small_df = create_df(
        spark,
        [(1, 5), (1, 6), (1, 150_000), (2, 5), (2, 6)],
        "cart bigint, good bigint",
    )

    pairs_df = count_cooccurrences(
        first_large_df.union(second_large_df).union(small_df), "cart", "good"
    )
    assert_same_rows(pairs_df.collect(), [(5, 6, 3, 3, 3), (99_998, 99_999, 2, 2, 2)])
