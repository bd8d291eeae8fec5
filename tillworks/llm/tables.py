"""Corpus table schemas and helpers for locating corpus tables and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str) -> Path:
    """Return `name` if it is an absolute path; otherwise resolve it against the TOKENIZER_DIR environment variable."""
    if Path(name).is_absolute():
        return Path(name)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give {name} as an absolute path, or set TOKENIZER_DIR to its folder"
        )
    return Path(os.environ["TOKENIZER_DIR"], name)
