"""The import of raw CSV lines. The damaged lines here are made up for the tests."""

from tests.support import (
    assert_same_frames,
    assert_same_rows,
    run_sql,
    write_line_files,
)
from tests.tables import CSV_LINES
from tillworks.plans.ingest.shop_import import (
    FOLDER_TO_TABLE,
    import_shop_folders,
    import_shop_lines,
)
from tillworks.plans.sales.revenue import best_selling_products
from tillworks.sources.tables import read_table

INPUT_LINES = {
    "orders": [
        *["1,2024-07-01,7,CLOSED"] * 2,
        "2,,8,NEW",
        "2,,9,NEW",
        ",,9,NEW",
        "1,,x,NEW",
        " ",
        "3,,,",
    ],
    "order_items": ["1,1,5,2,19.98,9.99", '2,1,"5,1,1.00,1.00'],
    "products": [*['5,1,"Tent, 2"" pole",,n/a,'] * 2, "6,1,Pot"],
}


def test_raw_folders_import_as_tables_readable_by_downstream_jobs(spark, tmp_path):
    lines = [
        (0, folder, "a.csv", line)
        for folder, lines in INPUT_LINES.items()
        for line in lines
    ]
    tables_dir = str(tmp_path / "tables")
    report_df = import_shop_folders(
        spark, write_line_files(tmp_path / "raw", lines), tables_dir
    )

    expected = [
        ("retail_orders", "loaded", 3),
        ("retail_orders", "conflicting id", 2),
        ("retail_orders", "missing id", 1),
        ("retail_orders", "bad customer_id", 1),
        ("order_items", "loaded", 1),
        ("order_items", "broken quoting", 1),
        ("products", "loaded", 1),
        ("products", "wrong field count", 1),
    ]
    assert_same_rows(report_df.collect(), expected)
    expected_orders = [*[(1, "2024-07-01", 7, "CLOSED")] * 2, (3, None, None, None)]
    assert_same_rows(
        read_table(spark, tables_dir, "retail_orders").collect(), expected_orders
    )
    rejected_df = spark.read.parquet(f"{tables_dir}/rejected/products")
    assert rejected_df.collect() == [("a.csv", "6,1,Pot", "wrong field count")]
    assert (
        best_selling_products(spark, tables_dir).first().product_name == 'Tent, 2" pole'
    )


def test_import_from_files_matches_import_from_lines_table(
    spark, awkward_dir, tmp_path
):
    from_files_df = import_shop_folders(
        spark, write_line_files(tmp_path, CSV_LINES), str(tmp_path / "tables")
    )
    assert_same_frames(from_files_df, import_shop_lines(spark, awkward_dir))


def test_line_counts_reconcile_and_rows_sharing_an_id_are_exact_duplicates(
    spark, cluster_plans, sample_dir, tmp_path
):
    report_df = import_shop_lines(spark, sample_dir, str(tmp_path))
    reported_counts = dict(report_df.groupBy("table_name").sum("row_count").collect())

    for folder, table in FOLDER_TO_TABLE.items():
        line_count = run_sql(
            f"FROM csv_lines WHERE folder = '{folder}' AND trim(line) <> ''", sample_dir
        ).num_rows
        rows = read_table(spark, str(tmp_path), table).collect()
        assert (
            len({row[0] for row in rows} - {None}) == len(set(rows)) > 0.8 * line_count
        )
        if table == "products":
            assert len(set(rows)) == len(rows) and reported_counts[table] <= line_count
        else:
            assert reported_counts[table] == line_count
