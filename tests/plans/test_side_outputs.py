"""Tests for the side outputs that jobs produce in addition to their returned rows."""

import json

import pytest

from tests.support import (
    assert_same_frames,
    assert_same_rows,
    list_data_files,
    fail_first_attempt,
    write_line_files,
)
from tests.tables import EDGE_CASE_TABLES, CSV_LINES
from tillworks.plans.deliveries.parcels import add_weekday_names, weekday_lookup
from tillworks.plans.ingest.csv_loads import load_products_csv
from tillworks.plans.ingest.text_report import report_text_folders, retail_text_report
from tillworks.plans.sales.trends import daily_revenue_trend
from tillworks.plans.students.scores import final_test_model
from tillworks.sources.tables import read_table

CHECKS = EDGE_CASE_TABLES["parcel_checks"]
EXPECTED_COUNTERS = {
    "rows_read": len(CHECKS),
    "rows_unmatched": sum(check[1] not in ("sun", "sat") for check in CHECKS),
    "check_id_sum": sum(check[0] for check in CHECKS),
}


def test_weekday_lookup_writes_counters(spark, awkward_dir, tmp_path):
    weekday_lookup(spark, awkward_dir, str(tmp_path))
    (file,) = list_data_files(tmp_path / "counters")
    assert json.loads(file.read_text()) == EXPECTED_COUNTERS


def test_weekday_counters_count_a_retried_task_once(spark, awkward_dir, tmp_path):
    df, counters = add_weekday_names(
        *(
            read_table(spark, awkward_dir, name)
            for name in ("parcel_checks", "day_names")
        )
    )
    fail_first_attempt(df).write.parquet(str(tmp_path / "out"))
    assert counters.get == EXPECTED_COUNTERS


def test_every_product_line_is_either_loaded_or_quarantined(
    spark, awkward_dir, tmp_path
):
    loaded_ids = {
        row.line_id
        for row in load_products_csv(
            spark, awkward_dir, str(tmp_path / "out")
        ).collect()
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "out"))

    lines = [
        (line_id, file, line)
        for line_id, folder, file, line in CSV_LINES
        if folder == "products"
    ]
    assert_same_rows(
        quarantine_df.drop("problem").collect(),
        [line for line in lines if line[0] not in loaded_ids],
    )
    assert {row.problem for row in quarantine_df.collect()} == {
        "broken quoting",
        "wrong field count",
        "missing product_id",
        "bad category_id",
        "bad price",
    }


def test_report_from_text_folders_matches_report_from_lines_table(
    spark, awkward_dir, tmp_path
):
    from_files_df = report_text_folders(spark, write_line_files(tmp_path, CSV_LINES))
    assert_same_frames(from_files_df, retail_text_report(spark, awkward_dir))


def test_daily_trend_can_be_queried_by_name(spark, awkward_dir):
    trend_df = daily_revenue_trend(spark, awkward_dir)
    assert_same_frames(spark.sql("SELECT * FROM daily_revenue_trend"), trend_df)


def test_missing_scores_are_predicted_only_for_classes_with_a_model(
    spark, awkward_dir, tmp_path
):
    model = (
        final_test_model(spark, awkward_dir, str(tmp_path))
        .filter("class_name = 'Algebra'")
        .first()
    )
    expected_score = model.intercept + model.test1_weight * 40 + model.test2_weight * 50
    predictions = spark.read.parquet(str(tmp_path / "predictions")).collect()
    assert predictions == [("Bo", "Algebra", 40, 50, pytest.approx(expected_score))]
