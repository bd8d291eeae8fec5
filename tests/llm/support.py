"""Synthetic test corpora and helpers for writing them as tables."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_arrow_table, create_df, physical_plan
from tillworks.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "words",
    "start",
    "window",
    "rank",
    "digest",
    "fingerprint",
    "score",
    "point",
    "count",
    "cut",
]


def prose(seed: int, words: int) -> str:
    """Generate a deterministic sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sä",
        "vo",
        "né",
        "the",
        "ing",
        "or",
        "est",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    "One",
    "ÄÖÜ İstanbul STRASSE K 漢字かな 🙂 x y\x00z\x1f\x85",
    "line one\r\nline two\n\n\n  indented   wide\x0bend\x0c ",
    "<|endoftext|> it's 12345 o'clock we'll\n\n see ▁ <s>",
    "spam " * 3000,
    "x" * 20_000,
    prose(0, 70_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, None),
    (4, "One"),
    (4, "same id, other text"),
    (-5, "One"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string").coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(output_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all corpus tables to Parquet. Omitted tables are written empty, and short rows are padded with nulls."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        num_columns = schema.count(",") + 1
        rows = [
            (*row, *[None] * (num_columns - len(row))) for row in tables.get(name, [])
        ]
        pq.write_table(create_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_corpus_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(df))
