import gzip
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, list_data_files, create_df, run_sql
from tests.tables import ITEMS, ORDERS, PROFILES
from tillworks.plans.exports import interchange
from tillworks.plans.exports.extraction import extract_orders, read_extracted_orders
from tillworks.plans.exports.file_layout import (
    closed_orders_compaction,
    item_partition_balance,
    items_clustered_export,
)
from tillworks.plans.exports.publishing import order_write_modes, orders_catalog_table
from tillworks.plans.exports.summer_customers import july_august_export
from tillworks.session import session_settings
from tillworks.sources.csv_folders import CsvQuotingError
from tillworks.sources.formats import CSV, FileFormat
from tillworks.sources.tables import ORDER_COLUMNS, SCHEMAS, read_table


def run_extract(spark, tmp_path, orders):
    CSV.write(
        create_df(spark, orders, SCHEMAS["retail_orders"]),
        str(tmp_path / "in"),
        "overwrite",
    )
    return extract_orders(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()


def expected_output_counts(orders):
    counts = Counter(status or None for *_, status in orders)
    return [
        (file_format, *count)
        for file_format in ("csv", "text", "parquet")
        for count in counts.items()
    ]


def test_extraction_preserves_all_statuses_and_orders(spark, tmp_path):
    assert_same_rows(
        run_extract(spark, tmp_path, ORDERS), expected_output_counts(ORDERS)
    )
    extracted_df = read_extracted_orders(spark, str(tmp_path / "out"))
    expected = [
        tuple(None if value == "" else value for value in order) for order in ORDERS
    ]
    assert_same_rows(extracted_df.select(ORDER_COLUMNS).collect(), expected)


def test_extraction_writes_expected_file_layout(spark, tmp_path):
    run_extract(
        spark,
        tmp_path,
        [(n, "day", n, status) for n, status in enumerate([*"ABCDEFG", "A", None, ""])],
    )

    csv_files = list_data_files(tmp_path / "out/counts_csv")
    assert 1 <= len(csv_files) <= 4
    assert all(
        file.read_text().startswith("order_status,count\n") for file in csv_files
    )
    (text_file,) = list_data_files(tmp_path / "out/counts_text")
    assert sorted(gzip.decompress(text_file.read_bytes()).decode().splitlines())[
        :3
    ] == ["2", "A\t2", "B\t1"]
    assert len(list((tmp_path / "out/orders_parquet").glob("order_status=*"))) == 8


def test_extraction_overwrites_existing_and_partial_output(spark, tmp_path):
    run_extract(spark, tmp_path, ORDERS)
    for folder in (tmp_path / "out").iterdir():
        (folder / "part-99999-unfinished").write_text(
            "made-up remains of a stopped run"
        )
    assert_same_rows(
        run_extract(spark, tmp_path, ORDERS[:4]), expected_output_counts(ORDERS[:4])
    )
    assert run_extract(spark, tmp_path, []) == []


def test_quoting_error_preserves_existing_output(spark, tmp_path):
    run_extract(spark, tmp_path, ORDERS[:4])
    files_before = list_data_files(tmp_path / "out")
    (tmp_path / "in/made-up-damage.csv").write_text('7,day,7,"OPEN\n8,day,8,OPEN\n')
    with pytest.raises(CsvQuotingError):
        extract_orders(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert list_data_files(tmp_path / "out") == files_before


def test_july_august_export_writes_five_files_per_format(spark, sample_dir, tmp_path):
    july_august_export(
        spark, sample_dir, str(tmp_path / "text"), str(tmp_path / "sequence")
    )
    assert (
        len(list_data_files(tmp_path / "text"))
        == len(list_data_files(tmp_path / "sequence"))
        == 5
    )


def test_catalog_table_rebuild_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        orders_catalog_table(spark, awkward_dir, str(tmp_path), "all_orders").collect()
        for _ in "12"
    )
    assert_same_rows(first, second)
    assert spark.table("all_orders").count() == len(set(ORDERS))


def test_multi_write_jobs_reject_non_empty_directory_before_writing(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        order_write_modes(spark, awkward_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        july_august_export(spark, awkward_dir, str(tmp_path / "text"), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_orc_export_raises_on_control_totals_mismatch(spark, awkward_dir, monkeypatch):
    class RowDroppingFormat(FileFormat):
        def read(self, *args):
            return super().read(*args).filter("item_id <> 2")

    monkeypatch.setattr(interchange, "ORC", RowDroppingFormat("orc"))
    with pytest.raises(interchange.ControlTotalsMismatchError):
        interchange.items_orc_export(spark, awkward_dir)


@pytest.mark.parametrize("mode", ["append", "ignore"])
def test_export_rejects_save_modes_that_keep_existing_rows(
    spark, awkward_dir, tmp_path, mode
):
    with pytest.raises(ValueError, match=mode):
        interchange.items_orc_export(spark, awkward_dir, str(tmp_path), mode)


def test_updates_export_writes_gzip_csv_with_header_and_custom_timestamp_format(
    spark, awkward_dir, tmp_path
):
    interchange.updates_csv_export(spark, awkward_dir, str(tmp_path / "out"))
    (text,) = (
        gzip.decompress(file.read_bytes()).decode()
        for file in list_data_files(tmp_path / "out")
    )
    assert re.match(r"update_id,order_status,.*,details\n", text)
    assert ",2024/03/10 02:30:00.000000," in text


def test_profiles_export_writes_json_lines(spark, awkward_dir, tmp_path):
    interchange.profiles_json_export(spark, awkward_dir, str(tmp_path / "out"))
    (file,) = list_data_files(tmp_path / "out")
    students = [json.loads(line) for line in file.read_bytes().splitlines()]
    assert len(students) == len(PROFILES)
    assert students[2]["properties"] == dict(PROFILES[2][4])


@pytest.mark.parametrize("tables_dir", ["sample_dir", "awkward_dir"])
def test_clustered_export_colocates_and_sorts_items_by_order(
    request, spark, tmp_path, tables_dir
):
    data_dir = request.getfixturevalue(tables_dir)
    row_locations = items_clustered_export(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    written_rows = [
        row
        for file in list_data_files(tmp_path / "out")
        for row in pq.read_table(file).to_pylist()
    ]
    assert_same_rows(written_rows, run_sql("FROM order_items", data_dir).to_pylist())

    rows_by_file = defaultdict(list)
    for row in sorted(row_locations, key=lambda row: row.row_no):
        rows_by_file[row.file_no].append(row)
    order_ids_per_file = [
        {row.order_id for row in rows} for rows in rows_by_file.values()
    ]
    distinct_order_count = len(set().union(*order_ids_per_file))
    assert len(row_locations) == len(written_rows) and len(rows_by_file) <= 8
    assert sum(map(len, order_ids_per_file)) == distinct_order_count
    assert max(map(len, order_ids_per_file)) <= 2 * distinct_order_count / 8 + 20
    for rows in rows_by_file.values():
        sort_keys = [
            (row.order_id is not None, row.order_id, row.item_id) for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("files", [1, 4])
def test_compaction_report_matches_written_files(spark, sample_dir, tmp_path, files):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        report = closed_orders_compaction(
            spark, sample_dir, str(tmp_path / "out"), files
        ).first()

    rows_per_file = [
        pq.read_table(file).to_pylist() for file in list_data_files(tmp_path / "out")
    ]
    closed_rows = run_sql(
        "FROM retail_orders WHERE order_status = 'CLOSED'", sample_dir
    ).to_pylist()
    assert_same_rows([row for rows in rows_per_file for row in rows], closed_rows)
    sizes = [len(rows) for rows in rows_per_file]
    assert report == (
        len(closed_rows),
        len({row["order_id"] for row in closed_rows}),
        files,
        min(sizes),
        max(sizes),
    )


def test_compaction_without_closed_orders_reports_zeros(spark, tables):
    assert closed_orders_compaction(
        spark, tables(retail_orders=ORDERS[:1])
    ).collect() == [(0, 0, 0, 0, 0)]


def test_every_layout_accounts_for_all_items(spark, awkward_dir):
    totals = (
        item_partition_balance(spark, awkward_dir)
        .groupBy("layout")
        .sum("row_count")
        .collect()
    )
    assert dict(totals) == dict.fromkeys(
        ["as stored", "by item_id", "by order_id", "by product_id"], len(ITEMS)
    )


def test_predicted_partition_sizes_match_actual_shuffle(spark, sample_dir):
    predicted = (
        item_partition_balance(spark, sample_dir)
        .filter("layout = 'by product_id'")
        .drop("layout")
    )
    shuffled = read_table(spark, sample_dir, "order_items").repartition(8, "product_id")
    assert dict(predicted.collect()) == Counter(
        row[0] for row in shuffled.selectExpr("spark_partition_id()").collect()
    )
