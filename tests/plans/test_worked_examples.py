"""Tests that run jobs on small synthetic inputs and check against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, execute_and_get_plan
from tillworks.plans.changes import details
from tillworks.plans.changes.times import hourly_update_backlog
from tillworks.plans.orders.customers import monthly_customer_retention
from tillworks.plans.orders.items import order_item_join
from tillworks.plans.sales import revenue
from tillworks.plans.students.gradebook import gradebook_export
from tillworks.plans.students.scores import score_pivot

SCHEMA_DRIFT_DETAILS = [
    '{"channel":"web","gift":true,"ship":{"carrier":"X","boxes":2}}',
    '{"channel":"web","gift":"true","ship":{"carrier":"X","boxes":"2"}}',
    '{"channel":5,"ship":"{\\"carrier\\":\\"X\\"}"}',
    '{"gift":true,"ship":{"carrier":{"a":1},"boxes":3}}',
    '{"channel":"we',
]
SCORES = [
    ("Ann", "Art", 1, 0, 0),
    ("Ann", "Art", 4, 0, 0),
    ("Ann", "art", 9, 0, 0),
    (None, None, 7, 0, 0),
]


def make_updates_with_details(payloads):
    return [
        (n, None, None, 1, None, None, datetime(2024, 1, 1), payload)
        for n, payload in enumerate(payloads)
    ]


def test_retention_includes_months_without_customers(spark, tables):
    visits = [
        ("2024-01-05", 1),
        ("2024-01-09", 2),
        ("2024-04-01", 1),
        ("2024-05-01", 1),
        ("2024-05-31", 3),
    ]
    data_dir = tables(
        retail_orders=[
            (n, day, customer, "OPEN") for n, (day, customer) in enumerate(visits)
        ]
    )
    monthly_metrics = [
        (2, 0, 2, 0),
        (0, 0, 0, 2),
        (0, 0, 0, 0),
        (1, 0, 1, 0),
        (2, 1, 1, 0),
    ]
    expected = [
        (date(2024, month, 1), *metrics)
        for month, metrics in enumerate(monthly_metrics, 1)
    ]
    assert_same_rows(monthly_customer_retention(spark, data_dir).collect(), expected)


def test_revenue_by_status_deduplicates_items(spark, tables):
    items = [(1, 1, 1, 1, 300.0, 300.0)] * 2 + [(2, 1, 1, 1, 100.0, 100.0)]
    data_dir = tables(retail_orders=[(1, None, 1, "OPEN")] * 2, order_items=items)
    assert revenue.revenue_by_status(spark, data_dir).collect() == [
        ("OPEN", 1, 0, Decimal("400.00"))
    ]


def test_shipping_summary_ignores_values_with_mismatched_types(spark, tables):
    summary_df = details.update_shipping_summary(
        spark, tables(order_updates=make_updates_with_details(SCHEMA_DRIFT_DETAILS) * 2)
    )
    assert_same_rows(
        summary_df.collect(), [("web", "X", 2, 1, 2), (None, None, 2, 1, 3)]
    )


def test_lenient_views_expose_schema_drift(spark, tables):
    data_dir = tables(order_updates=make_updates_with_details(SCHEMA_DRIFT_DETAILS))
    strings_df = details.update_details_texts(
        spark, data_dir, ["channel", "gift"]
    ).drop("update_id")
    assert_same_rows(
        strings_df.collect(),
        [("web", "true")] * 2 + [("5", None), (None, "true"), (None, None)],
    )
    assert dict(
        details.update_value_counts(spark, data_dir, "$.ship.boxes").collect()
    ) == {"2": 2, "3": 1, None: 2}
    typed_df = details.update_details_by_example(spark, data_dir, '{"gift": false}')
    assert dict(typed_df.collect()) == {0: True, 1: None, 2: None, 3: True, 4: None}


def test_json_objects_exceeding_parser_limits_keep_their_fields(spark, tables):
    nested = "[" * 5000 + "1" + "]" * 5000
    extras = [
        f'"x":{"9" * 1200}',
        f'"x":{nested}',
        f'"refund":0.5{"0" * 1200}',
        f'"x":{nested.replace("1", "1,")}',
    ]
    data_dir = tables(
        order_updates=make_updates_with_details(
            f'{{{extra},"channel":"web"}}' for extra in extras
        )
    )

    fields_df = details.update_details_fields(spark, data_dir).select(
        "is_object", "channel", "refund"
    )
    assert_same_rows(
        fields_df.collect(),
        [(True, "web", None)] * 2 + [(True, "web", 0.5), (False, None, None)],
    )
    expected_types = [
        ("channel", "string", 3),
        ("x", "integer", 1),
        ("x", "array", 1),
        ("refund", "fraction", 1),
    ]
    assert_same_rows(
        details.update_details_schema(spark, data_dir).collect(), expected_types
    )


def test_backlog_with_custom_time_zone_and_format(spark, tables):
    changed = datetime(1969, 12, 31, 23, 59)
    arrived = datetime(1970, 1, 1, 2)
    data_dir = tables(
        order_updates=[(1, None, None, 1, None, changed, arrived, None)] * 2
    )
    expected = [
        (-3600, datetime(1969, 12, 31, 23), "04:30 +05:30", 1, 0, 1),
        (7200, arrived, "07:30 +05:30", 0, 1, 0),
    ]
    assert_same_rows(
        hourly_update_backlog(spark, data_dir, "Asia/Kolkata", "HH:mm xxx").collect(),
        expected,
    )


def test_order_bounds_are_inclusive_and_pushed_down(spark, tables):
    order_amounts = [(1, 9.0), (2, 5.0), (10, -1.0), (11, 9.0)]
    items = [
        (n, order_id, 1, n, amount, 1.0)
        for n, (order_id, amount) in enumerate(order_amounts)
    ]
    data_dir = tables(
        order_items=items, retail_orders=[(2, None, 1, None), (11, None, 1, None)]
    )
    metrics_df = revenue.order_range_figures(spark, data_dir, 2, 10)
    assert_same_rows(metrics_df.collect(), [(2, 1, 5.0, 1, 5.0), (10, 2, -1.0, 3, 5.0)])
    for job in (revenue.order_revenue_totals, revenue.order_top_item, order_item_join):
        result_df = job(spark, data_dir, highest_order=10)
        assert "LessThanOrEqual(order_id,10)" in execute_and_get_plan(result_df)
        assert 11 not in {row.order_id for row in result_df.collect()}


def test_pivot_and_gradebook_accept_explicit_class_lists(spark, tables, tmp_path):
    data_dir = tables(test_scores=SCORES)
    assert_same_rows(
        score_pivot(spark, data_dir, ["Art"]).collect(), [("Ann", 2.5), (None, None)]
    )
    with pytest.raises(ValueError, match="case"):
        score_pivot(spark, data_dir, ["Art", "art"])

    long_df = gradebook_export(
        spark, data_dir, str(tmp_path), ["art", None, "Law", "Art"]
    ).filter("student_name = 'Ann'")
    expected = [(1, "art", 9.0), (2, None, None), (3, "Law", None), (4, "Art", 2.5)]
    assert_same_rows(long_df.drop("student_name").collect(), expected)
    wide_df = spark.read.parquet(str(tmp_path / "marks"))
    assert_same_rows(
        wide_df.collect(),
        [("Ann", 9.0, None, None, 2.5), (None, None, 7.0, None, None)],
    )
