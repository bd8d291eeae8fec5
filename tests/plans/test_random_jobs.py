"""Statistical tests for jobs with randomized output."""

from collections import Counter
from statistics import NormalDist, correlation

import pytest

from tests.support import assert_same_frames
from tests.tables import ORDERS, PROFILES
from tillworks.plans.orders.samples import (
    order_fixed_size_sample,
    order_sample_with_replacement,
    order_sample_without_replacement,
)
from tillworks.plans.staff.pay import employee_stratified_sample
from tillworks.plans.students.profiles import profile_random_draws
from tillworks.sources.tables import read_table

SEEDED_JOBS = [
    order_sample_with_replacement,
    order_sample_without_replacement,
    order_fixed_size_sample,
    employee_stratified_sample,
    profile_random_draws,
]


@pytest.fixture(scope="module")
def orders(spark, sample_dir):
    return Counter(map(tuple, read_table(spark, sample_dir, "retail_orders").collect()))


@pytest.mark.parametrize("job", SEEDED_JOBS)
def test_seed_determines_output(spark, sample_dir, job):
    assert_same_frames(job(spark, sample_dir), job(spark, sample_dir))
    assert (
        not job(spark, sample_dir).exceptAll(job(spark, sample_dir, seed=99)).isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "repeats"),
    [(order_sample_with_replacement, True), (order_sample_without_replacement, False)],
)
def test_fraction_sample_selects_ten_percent_of_each_status(
    spark, sample_dir, orders, job, repeats
):
    sample_counts = Counter(map(tuple, job(spark, sample_dir).collect()))
    assert set(sample_counts) <= set(orders)
    assert (
        any(count > orders[order] for order, count in sample_counts.items()) == repeats
    )

    status_counts = Counter(order[3] for order in sample_counts.elements())
    for status, size in Counter(order[3] for order in orders.elements()).items():
        assert status_counts[status] == pytest.approx(
            0.1 * size, abs=5 * (0.1 * size) ** 0.5 + 3
        )


@pytest.mark.parametrize("replaces", [False, True])
def test_fixed_size_sample_draws_500_rows_across_id_range(
    spark, sample_dir, orders, replaces
):
    sample = [
        row
        for row in order_fixed_size_sample(spark, sample_dir).collect()
        if row[0] == replaces
    ]
    median_id = sorted(orders)[len(orders) // 2][0]
    assert sorted(row.draw_no for row in sample) == list(range(1, 501))
    assert all(row[2:] in orders for row in sample)
    assert 190 <= sum(row.order_id < median_id for row in sample) <= 310
    assert (len({row.order_id for row in sample}) < 500) == replaces


def test_duplicates_do_not_bias_fixed_size_sample(spark, tables):
    sample = order_fixed_size_sample(
        spark, tables(retail_orders=[ORDERS[0]] * 99 + [ORDERS[-1]])
    ).collect()
    sample_counts = Counter((row.with_replacement, row.order_id) for row in sample)
    assert sample_counts[False, 1] == 1 and len(sample) == 502
    assert 190 <= sample_counts[True, 1] <= 310


def test_stratified_sample_selects_half_of_listed_states_only(spark, tables):
    states = ["NY", "NY", "AZ", "CA", "ny", "CA ", "TX", None]
    employees = [
        (n, f"name {n}", None, None, states[n % 8], n, None) for n in range(4000)
    ]
    sample = employee_stratified_sample(spark, tables(employees=employees)).collect()

    assert len(set(sample)) == len(sample)
    assert set(sample) <= {(*row[:2], *row[3:]) for row in employees}
    state_counts = Counter(row.state for row in sample)
    assert state_counts == pytest.approx({"NY": 500, "AZ": 250, "CA": 250}, abs=55)


def test_random_draws_follow_expected_distributions(spark, tables):
    bilingual = [
        (100 + n, None, None, ["a", "b"], None, None, None, None, None)
        for n in range(3000)
    ]
    rows = (
        profile_random_draws(spark, tables(student_profiles=PROFILES + bilingual))
        .orderBy("student_id")
        .collect()
    )

    uniform = [row.uniform_draw for row in rows]
    normal = [row.normal_draw for row in rows]
    for cdf_values in (uniform, map(NormalDist().cdf, normal)):
        assert (
            max(
                abs(value - n / len(rows)) for n, value in enumerate(sorted(cdf_values))
            )
            < 3 / len(rows) ** 0.5
        )
    assert 0 <= min(uniform) and max(uniform) < 1
    assert abs(correlation(uniform, normal)) < 0.08

    for row, profile in zip(rows, PROFILES + bilingual, strict=True):
        assert (row.mixed_languages is None) == (profile[3] is None)
        assert Counter(row.mixed_languages) == Counter(profile[3])
    assert sum(row.mixed_languages == ["b", "a"] for row in rows) == pytest.approx(
        1500, abs=2.5 * 3000**0.5
    )
