import random

import pytest

from tests.support import assert_same_rows, create_df
from tillworks.operators.ranges import aggregate_below, add_range_sums


def test_aggregate_below_matches_brute_force(spark, cluster_plans):
    rng = random.Random(2)
    facts = [
        (rng.choice(["a", "a", None]), rng.randrange(30), rng.randrange(100))
        for _ in range(200)
    ]
    probes = [
        (rng.choice(["a", None, "no facts"]), rng.randrange(-2, 33)) for _ in range(120)
    ]

    result = aggregate_below(
        create_df(spark, probes, "team string, level int"),
        create_df(spark, facts, "team string, level int, amount int"),
        ["team"],
        "level",
        total=("sum", "amount"),
        most=("max", "amount"),
    )

    def compute_expected_row(team, level):
        amounts = [
            amount
            for fact_team, fact_level, amount in facts
            if fact_team == team and fact_level < level
        ]
        return (
            team,
            level,
            sum(amounts) if amounts else None,
            max(amounts, default=None),
        )

    assert_same_rows(
        result.collect(), [compute_expected_row(*probe) for probe in probes]
    )


@pytest.mark.parametrize(("start", "end"), [(0, 0), (0, 5), (-6, 0), (-3, 40)])
def test_range_sums_match_brute_force(spark, start, end):
    rng = random.Random(3)
    levels = [
        *rng.sample(range(-1100, 1100), 900),
        -(2**63),
        2**63 - 2,
        2**63 - 1,
        None,
    ]
    rows = [
        (team, level, rng.randrange(100)) for team in ("a", None) for level in levels
    ]

    df = create_df(spark, rows, "team string, level bigint, amount int")
    result = add_range_sums(df, ["team"], "level", start, end, total="amount")

    def compute_expected_sum(team, level):
        if level is None:
            return None
        candidates = (row for row in rows if row[0] == team and row[1] is not None)
        return sum(
            amount
            for _, other_level, amount in candidates
            if start <= other_level - level <= end
        )

    assert_same_rows(
        result.collect(), [(*row, compute_expected_sum(*row[:2])) for row in rows]
    )


def test_range_frame_must_include_current_row(spark):
    with pytest.raises(ValueError, match="own level"):
        add_range_sums(spark.range(3), [], "id", 1, 2, total="id")
