"""Test the physical plans that jobs produce when every table is treated as large."""

import re

import pytest

from tests.support import execute_and_get_plan
from tillworks.jobs import discover_jobs
from tillworks.session import session_settings

JOBS = discover_jobs()

EXPECTED_SHUFFLES = {
    "order_calendar": 0,
    "load_orders_csv": 0,
    "update_details_fields": 0,
    "orders_union_updates": 0,
    "top_priced_products": 0,
    "first_orders_by_customer": 0,
    "revenue_by_product": 1,
    "top_products_per_category": 1,
    "orders_common_rows": 1,
    "order_item_cogroup": 1,
    "score_pivot": 1,
    "language_property_counts": 1,
    "order_json_documents": 2,
}


@pytest.fixture
def plan_of(spark, cluster_plans, skewed_dir):
    return lambda name: execute_and_get_plan(JOBS[name](spark, skewed_dir))


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_number_of_shuffles(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("completed_orders_per_year")
    assert "EqualTo(order_status,COMPLETE)" in plan
    assert "ReadSchema: struct<order_date:string,order_status:string>" in plan
    assert "EqualTo(folder,orders)" in plan_of("load_orders_csv")
    assert "description" not in plan_of("items_with_products")


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        plan_of("top_products_per_category"),
    )


@pytest.mark.parametrize(
    "name",
    ["orders_confirmed_copies", "orders_unconfirmed_copies", "orders_never_confirmed"],
)
def test_rows_with_few_duplicates_are_shuffled_once(plan_of, name):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == 1


@pytest.mark.parametrize(
    ("limit", "node"), [("10MB", "ShuffledHashJoin"), ("100", "SortMergeJoin")]
)
def test_falls_back_to_sort_merge_join_when_build_side_is_too_large(
    spark, sample_dir, limit, node
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert node in execute_and_get_plan(
            JOBS["order_change_activity"](spark, sample_dir)
        )
