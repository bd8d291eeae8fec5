"""Helpers for building test tables and comparing results against DuckDB or plain Python rows."""

import math
import os
import time
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.operators.layout import partition_sizes
from tillworks.operators.windows import SLICE_ROWS_SETTING
from tillworks.sources.tables import SCHEMAS

# Disable auto-broadcast and partition coalescing and force window slicing, so small tables get large-table plans.
CLUSTER_PLAN_SETTINGS = {
    SLICE_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def evaluate_column_function(
    spark: SparkSession, function: Callable, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    return [
        result for _, result in sorted(df.select("place", function("value")).collect())
    ]


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Fail each task's first attempt after it consumes its input, letting the retry succeed."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_line_files(root: Path, lines: Iterable[tuple]) -> str:
    """Append the line in each `csv_lines` row to its `<folder>/<file_name>` under `root`."""
    for _, folder, file_name, line in lines:
        (root / folder).mkdir(parents=True, exist_ok=True)
        with (root / folder / file_name).open("a", encoding="utf-8") as file:
            print(line, file=file)
    return str(root)


def append_table_file(
    data_dir: Path, name: str, rows: Iterable[tuple], days_old: int = 0
) -> None:
    """Add a Parquet file to a table directory, backdating its modification time by `days_old` days."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores the underscore-prefixed file until it is renamed, so a running stream never reads a partial file.
    staging_path = table_dir / "_arriving"
    pq.write_table(create_arrow_table(rows, SCHEMAS[name]), staging_path)
    mtime = time.time() - days_old * 86400
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [_type_name(data_type) for data_type in actual.schema.types] == [
        _type_name(data_type) for data_type in expected.schema.types
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.collect())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point rounding."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def execute_and_get_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return physical_plan(df)


def physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [partition.row_count for partition in partition_sizes(df).collect()]
    return max(sizes) / sum(sizes)


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return (
            "struct<"
            + ",".join(f"{field.name}:{_type_name(field.type)}" for field in data_type)
            + ">"
        )
    return str(data_type)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_approx_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
