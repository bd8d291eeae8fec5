"""Tests that the number of items and orders each task deduplicates stays bounded as the table grows."""

import pytest

from tests.support import assert_matches_sql
from tillworks.jobs import equivalent_sql
from tillworks.operators.joins import ROWS_PER_TASK_SETTING
from tillworks.operators.layout import partition_sizes
from tillworks.plans.orders import customers
from tillworks.plans.sales import fact_table, trends
from tillworks.session import session_settings

ROWS_PER_TASK = 1000


@pytest.fixture(params=[6_000, 24_000])
def shop_dir(request, spark, tables):
    """Yield a data directory with four items per order and every tenth item duplicated."""
    orders = [
        (n, f"2024-03-{n % 28 + 1:02}", n % 50, "COMPLETE")
        for n in range(request.param // 4)
    ]
    items = [(n, n // 4, n % 97, 1, 1.25, 1.25) for n in range(request.param)]
    products = [(n, n % 5, "Ball", None, "1.25", None) for n in range(97)]
    with session_settings(
        spark,
        {
            ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK),
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        yield tables(
            retail_orders=orders, order_items=items + items[::10], products=products
        )


@pytest.fixture
def busiest_task(spark, shop_dir, monkeypatch):
    """Provide a function that checks a job against its SQL and returns the named step's max partition row count."""

    def get_max_partition_size(module, job, step_name):
        step, results = getattr(module, step_name), []

        def step_spy(*args, **kwargs):
            results.append(step(*args, **kwargs))
            return results[-1]

        monkeypatch.setattr(module, step_name, step_spy)
        assert_matches_sql(job(spark, shop_dir), equivalent_sql(job), shop_dir)
        return max(size.row_count for size in partition_sizes(results[0]).collect())

    return get_max_partition_size


def test_customer_history_bounds_items_per_task(busiest_task):
    assert (
        busiest_task(customers, customers.customer_order_history, "items_of_orders")
        < 1.25 * ROWS_PER_TASK
    )


def test_sales_fact_table_bounds_items_per_task(busiest_task):
    assert (
        busiest_task(fact_table, fact_table.sales_fact_table, "lookup_join")
        < 1.25 * ROWS_PER_TASK
    )


def test_daily_trend_bounds_items_per_task(busiest_task):
    assert (
        busiest_task(trends, trends.daily_revenue_trend, "items_of_orders")
        < 1.25 * ROWS_PER_TASK
    )


def test_category_revenue_bounds_items_per_task(busiest_task):
    assert (
        busiest_task(trends, trends.category_month_revenue, "items_of_orders")
        < 1.25 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    "job", [trends.daily_revenue_trend, trends.category_month_revenue]
)
def test_trends_bound_orders_per_task(busiest_task, job):
    assert busiest_task(trends, job, "_order_days") < 1.25 * ROWS_PER_TASK
