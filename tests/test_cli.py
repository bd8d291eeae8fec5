import re
from pathlib import Path

import pytest

from tillworks.cli import build_parser, run
from tillworks.jobs import discover_jobs


def run_cli(spark, *args):
    run(spark, build_parser().parse_args([str(arg) for arg in args]))


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in [*discover_jobs(), "extract_orders"])


def test_documentation_lists_every_job():
    page = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert set(discover_jobs()) <= set(re.findall(r"^\| `(\w+)`", page, re.MULTILINE))


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, tmp_path):
    save_options = ["--save-to", tmp_path / "out", "--save-format", "json"]
    run_cli(
        spark,
        "top_priced_products",
        "--data-dir",
        awkward_dir,
        "--count",
        2,
        *save_options
    )
    assert sorted(
        row.product_id for row in spark.read.json(str(tmp_path / "out")).collect()
    ) == [6, 12]


def test_mapping_option_is_parsed_as_json(spark, awkward_dir, capsys):
    run_cli(
        spark,
        "employee_stratified_sample",
        "--data-dir",
        awkward_dir,
        "--fractions",
        '{"TX": 1.0}',
    )
    assert "Under Ring" in capsys.readouterr().out


def test_sql_resolves_tables_functions_parameters_and_job_results(
    spark, awkward_dir, capsys
):
    query = """
        SELECT title_case(emp_name), (SELECT max(order_count) FROM daily_revenue_trend) FROM employees
        WHERE emp_id = :wanted
    """
    options = [
        "--query",
        query,
        "--parameters",
        '{"wanted": 1}',
        "--jobs",
        "daily_revenue_trend",
    ]
    run_cli(spark.newSession(), "sql", "--data-dir", awkward_dir, *options)
    assert "|O'Bel-Vek3Rd|3|" in capsys.readouterr().out.replace(" ", "")


def test_extract_orders_reads_raw_csv_directory(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/orders.csv").write_bytes(
        b"1,2024-07-01,7,CLOSED\n2,2024-07-02,8,CLOSED\n"
    )
    (tmp_path / "in/windows.csv").write_bytes(b"3,2024-07-01,7,CLOSED\r\n")
    run_cli(
        spark,
        "extract_orders",
        "--input-dir",
        tmp_path / "in",
        "--output-dir",
        tmp_path / "out",
    )
    assert capsys.readouterr().out.replace(" ", "").count("|CLOSED|3|") == 3


def test_data_dir_option_is_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["salary_ranks"])
    assert "--data-dir" in capsys.readouterr().err
