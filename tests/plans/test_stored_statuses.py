"""Tests that output partitioned by status is readable using only plain Spark and gzip."""

import gzip
from datetime import datetime

import pytest

from tests.support import list_data_files, create_df
from tillworks.plans.exports.extraction import extract_orders
from tillworks.plans.exports.publishing import orders_catalog_table
from tillworks.sources.formats import CSV
from tillworks.sources.tables import ORDER_COLUMNS, SCHEMAS
from tillworks.streaming.order_changes import stream_update_archive

STATUSES_WITHIN_LIMIT = [
    "a" * 81,
    "b" * 200,
    "c" * 242,
    "é" * 121,
    "/" * 80,
    "HOLD\\STOCK",
    "HOLD\\nSTOCK\tescaped",
    "two\nlines",
]
STATUSES_OVER_LIMIT = ["d" * 243, "/" * 81]
ORDERS = [
    (order_id, "2024", 1, status)
    for order_id, status in enumerate(STATUSES_WITHIN_LIMIT + STATUSES_OVER_LIMIT)
]


def assert_statuses(spark, df, placeholders_dir):
    stored_statuses = [
        status for _, status in sorted(df.select("order_id", "order_status").collect())
    ]
    status_by_placeholder = dict(spark.read.parquet(str(placeholders_dir)).collect())
    assert stored_statuses[: len(STATUSES_WITHIN_LIMIT)] == STATUSES_WITHIN_LIMIT
    assert [
        status_by_placeholder[key]
        for key in stored_statuses[len(STATUSES_WITHIN_LIMIT) :]
    ] == STATUSES_OVER_LIMIT


def test_extraction_preserves_statuses(spark, tmp_path):
    CSV.write(create_df(spark, ORDERS, SCHEMAS["retail_orders"]), str(tmp_path / "in"))
    extract_orders(spark, str(tmp_path / "in"), str(tmp_path))

    orders_df = spark.read.parquet(str(tmp_path / "orders_parquet"))
    assert orders_df.columns == ORDER_COLUMNS
    assert_statuses(spark, orders_df, tmp_path / "status_stand_ins")
    (file,) = list_data_files(tmp_path / "counts_text")
    expected = {
        f"{status}\t1" for status in STATUSES_WITHIN_LIMIT[:-1] + STATUSES_OVER_LIMIT
    } | {"two\\nlines\t1\tescaped"}
    assert set(gzip.decompress(file.read_bytes()).decode().splitlines()) == expected


def test_catalog_table_preserves_statuses(spark, tables, tmp_path):
    orders_catalog_table(
        spark, tables(retail_orders=ORDERS), str(tmp_path), "plain_statuses"
    )
    assert spark.table("plain_statuses").columns == ORDER_COLUMNS
    assert_statuses(spark, spark.table("plain_statuses"), *tmp_path.glob("*-stand-ins"))


def test_archive_preserves_statuses_and_rejects_glob_paths(spark, tables, tmp_path):
    updates = [
        (n, status, 1, n, None, None, datetime(2024, 1, 1), None)
        for n, _, _, status in ORDERS
    ]
    data_dir = tables(order_updates=updates)
    stream_update_archive(spark, data_dir, str(tmp_path))
    archive_df = spark.read.parquet(str(tmp_path / "table"))
    assert len(archive_df.columns) == 8
    assert_statuses(spark, archive_df, tmp_path / "status_stand_ins")
    with pytest.raises(ValueError, match="glob"):
        stream_update_archive(spark, data_dir, str(tmp_path / "archive[1]"))
