"""Tests for jobs with no SQL equivalent: estimates, hashes, generated IDs, current time and recommendations."""

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest

from tests.support import assert_same_rows, run_sql
from tests.tables import EMPLOYEES, ORDERS, SCORES
from tillworks.plans.orders.dates import pending_order_age
from tillworks.plans.sales.affinity import (
    product_customer_estimates,
    product_recommendations,
)
from tillworks.plans.sales.statistics import item_summary
from tillworks.plans.staff.names import employee_name_digests
from tillworks.plans.students.scores import score_row_ids
from tillworks.session import session_settings
from tillworks.sources.tables import read_table

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id FROM order_items JOIN retail_orders USING (order_id)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "skewed_dir"])
def data_dir(request):
    if request.param == "skewed_dir":
        request.getfixturevalue("cluster_plans")
    return request.getfixturevalue(request.param)


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_item_summary_is_exact_except_for_quartile_rank_error(spark, data_dir):
    items = run_sql("FROM order_items", data_dir)
    profiles = item_summary(spark, data_dir).collect()
    assert [profile.column_name for profile in profiles] == items.column_names

    for profile in profiles:
        values = sorted(map(float, items[profile.column_name].drop_null().to_pylist()))
        exact_stats = (
            len(values),
            statistics.fmean(values),
            statistics.stdev(values),
            values[0],
            values[-1],
        )
        assert (*profile[1:5], profile.max_value) == pytest.approx(
            exact_stats, rel=1e-9
        )
        tolerance = 0.001 * len(values) + 1
        for fraction, quartile in (
            (0.25, profile.p25),
            (0.5, profile.p50),
            (0.75, profile.p75),
        ):
            min_rank = bisect_left(values, quartile) + 1
            max_rank = bisect_right(values, quartile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= fraction * len(values)
                <= max_rank + tolerance
            )


def test_customer_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts = Counter(
        product for _, product in fetch_sql_rows(PURCHASES_SQL, data_dir)
    )
    assert dict(product_customer_estimates(spark, data_dir).collect()) == pytest.approx(
        exact_counts, rel=0.05
    )


def test_recommendations_are_unpurchased_catalog_products(spark, data_dir):
    purchases = set(fetch_sql_rows(PURCHASES_SQL, data_dir))
    category_by_product = dict(
        fetch_sql_rows("SELECT product_id, category_id FROM products", data_dir)
    )
    recommendations = defaultdict(list)
    for row in (
        product_recommendations(spark, data_dir).orderBy("suggestion_no").collect()
    ):
        assert (row.customer_id, row.product_id) not in purchases
        assert category_by_product[row.product_id] == row.category_id
        recommendations[row.customer_id].append(row)

    customers = (
        run_sql("FROM retail_orders", data_dir)["customer_id"].drop_null().to_pylist()
    )
    assert set(recommendations) == set(customers)
    for rows in recommendations.values():
        assert [row.suggestion_no for row in rows] == list(
            range(1, len({row.product_id for row in rows}) + 1)
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data_root, tables):
    data_dir = str(data_root / "sf0.1")
    training_orders_df = read_table(spark, data_dir, "retail_orders").filter(
        "order_date < '2025-06'"
    )
    training_dir = tables(
        retail_orders=training_orders_df.collect(),
        order_items=fetch_sql_rows("FROM order_items", data_dir),
        products=fetch_sql_rows("FROM products", data_dir),
    )
    training_pairs = set(fetch_sql_rows(PURCHASES_SQL, training_dir))
    holdout_pairs = set(fetch_sql_rows(PURCHASES_SQL, data_dir)) - training_pairs

    recommendations = set(
        product_recommendations(spark, training_dir)
        .select("customer_id", "product_id")
        .collect()
    )
    best_sellers = [
        product
        for product, _ in Counter(product for _, product in training_pairs).most_common(
            100
        )
    ]
    baseline = {
        pair
        for customer in {customer for customer, _ in recommendations}
        for pair in [
            (customer, product)
            for product in best_sellers
            if (customer, product) not in training_pairs
        ][:5]
    }
    assert len(recommendations & holdout_pairs) > 1.2 * len(baseline & holdout_pairs)


def murmur3(data: bytes, seed: int) -> int:
    """Compute MurmurHash3 x86 32-bit, mixing each byte after the last full block as a separate block."""

    def rotate_left(value, bits):
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    aligned_len = len(data) // 4 * 4
    blocks = [data[i : i + 4] for i in range(0, aligned_len, 4)] + [
        bytes([byte]) for byte in data[aligned_len:]
    ]
    for block in blocks:
        mixed = (
            rotate_left(int.from_bytes(block, "little", signed=True) * 0xCC9E2D51, 15)
            * 0x1B873593
        )
        seed = (rotate_left(seed ^ mixed, 13) * 5 + 0xE6546B64) % 2**32
    seed ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        seed = (seed ^ seed >> shift) * factor % 2**32
    return seed


def test_digests_and_hashes_match_reference_implementations(spark, awkward_dir):
    digests = fetch_sql_rows(
        "SELECT sha1(emp_name), sha256(emp_name) FROM employees ORDER BY emp_id",
        awkward_dir,
    )
    expected = []
    for (emp_id, name, *_, age), digest in zip(EMPLOYEES, digests, strict=True):
        hash_value = 42 if name is None else murmur3(name.encode(), 42)
        hash_value = (
            hash_value
            if age is None
            else murmur3(age.to_bytes(8, "little"), hash_value)
        )
        expected.append((emp_id, *digest, (hash_value + 2**31) % 2**32 - 2**31))
    assert_same_rows(employee_name_digests(spark, awkward_dir).collect(), expected)


def test_row_ids_are_unique_and_increasing_within_a_file(spark, awkward_dir):
    rows = score_row_ids(spark, awkward_dir).orderBy("row_id").collect()
    assert [row[:5] for row in rows] == SCORES
    assert rows[0].row_id >= 0 and len({row.row_id for row in rows}) == len(SCORES)


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_pending_order_age_uses_current_utc_time(spark, tables, zone):
    data_dir = tables(
        retail_orders=[*ORDERS, *[(90, "9999-01-01", None, "PENDING")] * 2]
    )
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        rows = pending_order_age(spark, data_dir).collect()

    (run_time,) = {row.run_time for row in rows}
    assert start_time <= run_time <= datetime.now(timezone.utc).replace(tzinfo=None)
    order_dates = {12: None, 20: date(2025, 1, 1), 90: date(9999, 1, 1)}
    today = run_time.date()
    assert_same_rows(
        rows,
        [
            (key, day, run_time, today, day and (today - day).days)
            for key, day in order_dates.items()
        ],
    )
