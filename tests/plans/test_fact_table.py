import pytest

from tests.support import list_data_files, write_tables
from tillworks.plans.sales.fact_table import reload_sales_months, sales_fact_table
from tillworks.session import session_settings

ORDERS = [
    (1, "2024-01-31", 1, "A"),
    (2, "2024-02-01 x", 1, "A"),
    (3, "2024-03-31", 1, "A"),
    (4, "2024-02-30", 1, "A"),
]


def write_shop_tables(folder, item_order_pairs):
    items = [
        (item_id, order_id, 1, 1, 1.0, 1.0) for item_id, order_id in item_order_pairs
    ] * 2
    return write_tables(
        folder, {"retail_orders": ORDERS, "order_items": items, "products": []}
    )


def test_reload_overwrites_only_requested_month_partitions(spark, tmp_path):
    initial_dir = write_shop_tables(
        tmp_path / "first", [(1, 1), (2, 2), (3, 3), (4, 4), (5, None), (6, 99)]
    )
    assert (
        sales_fact_table(spark, initial_dir, str(tmp_path / "out"), "sales").count()
        == 3
    )
    (output_dir,) = (tmp_path / "out").iterdir()
    assert sorted(
        row.item_id
        for row in spark.read.parquet(str(output_dir / "quarantine")).collect()
    ) == [4, 5, 6]
    january_files = list_data_files(output_dir / "sales/order_month=2024-01")

    reload_dir = write_shop_tables(tmp_path / "second", [(7, 1), (8, 3), (9, 3)])
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        sales_df = reload_sales_months(
            spark, ["2024-02", "2024-03"], reload_dir, "sales"
        )
    assert dict(sales_df.select("item_id", "order_month").collect()) == {
        1: "2024-01",
        8: "2024-03",
        9: "2024-03",
    }
    assert (
        january_files
        and list_data_files(output_dir / "sales/order_month=2024-01") == january_files
    )
    with pytest.raises(ValueError, match="2024-3"):
        reload_sales_months(spark, ["2024-3"], reload_dir, "sales")
