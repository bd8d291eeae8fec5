from collections import Counter

import pytest

from tests.support import assert_same_frames
from tillworks.operators.sampling import draw_with_replacement, draw_without_replacement


def test_sampling_without_replacement_returns_all_rows_of_small_table(spark):
    sampled_rows = draw_without_replacement(spark.range(7), "id", 500, seed=1).collect()
    assert sorted(row.id for row in sampled_rows) == list(range(7))
    assert sorted(row.draw_no for row in sampled_rows) == list(range(1, 8))


def test_sampling_with_replacement_is_uniform(spark):
    counts = Counter(
        row.id
        for row in draw_with_replacement(spark.range(10), "id", 5000, seed=1).collect()
    )
    assert sorted(counts) == list(range(10))
    assert all(400 < count < 600 for count in counts.values())


def test_sampling_with_replacement_matches_duplicate_rate_of_independent_draws(spark):
    sampled_ids = [
        row.id
        for row in draw_with_replacement(
            spark.range(1000), "id", 1000, seed=1
        ).collect()
    ]
    assert len(sampled_ids) == 1000
    assert len(set(sampled_ids)) == pytest.approx(632, abs=50)


@pytest.mark.parametrize("draw", [draw_with_replacement, draw_without_replacement])
def test_sample_depends_on_seed_but_not_partitioning(spark, draw):
    df = spark.range(1000)
    assert_same_frames(draw(df, "id", 20, 1), draw(df.repartition(3), "id", 20, 1))
    assert set(draw(df, "id", 20, 1).collect()) != set(draw(df, "id", 20, 2).collect())
