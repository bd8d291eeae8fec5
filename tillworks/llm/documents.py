"""Build document join keys and join per-document findings back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from tillworks.operators.joins import lookup_join


def document_key() -> Column:
    """Build a compact struct key that identifies a document even if `doc_id` is null or duplicated.

    Rows with the same `doc_id` and `text` share a key. Keys sort by `doc_id`, nulls last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "left", rare: bool = False
) -> DataFrame:
    """Join materialized `findings` (one row per `key`) to `docs`, nesting each document in a `row` struct.

    By default, findings are assumed to grow with the corpus and are never broadcast, so the text is
    shuffled once. Set `rare` to broadcast them and avoid the shuffle if they pass the size check.
    """
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return lookup_join(keyed_docs, findings, "key", how, may_broadcast=rare)
