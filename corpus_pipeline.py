"""Pipeline that cleans a training corpus and tokenizes it, with stages listed in execution order.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other tables. All stages but the last preserve the input columns. Handling of nulls, empty and long
texts, ties and duplicate rows is defined by each stage's operator. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillworks.llm.decontamination import drop_contaminated, find_contamination
from tillworks.llm.jobs import TOXICITY_THRESHOLD, is_held_out, run_bpe_round_trip
from tillworks.llm.repeats import deduplicate_substrings
from tillworks.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tillworks.llm.tables import read_corpus_table
from tillworks.llm.toxicity import train_toxicity
from tillworks.scratch import materialize_to_parquet


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Texts with no toxic window are kept, including null and empty ones. If either class has no labels, all are kept.
    """
    model = train_toxicity(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return docs.filter(~model.rejects(TOXICITY_THRESHOLD))


def keep_one_of_each_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest ID per SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(
        docs, find_near_duplicate_groups(docs, shingle_words=4, radius=4)
    )


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and update `n_chars` for modified rows.

    Documents left empty by deduplication are dropped; those that were already null or empty are kept.
    """
    deduplicated_df = deduplicate_substrings(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = size("removed") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    return (
        deduplicated_df.filter(is_unchanged | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words.

    All other documents, including null and empty texts, are unchanged. An empty benchmark drops nothing.
    """
    return drop_contaminated(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, its token count, and digests of the IDs and the decoded text.

    Null and empty texts produce no tokens.
    """
    return run_bpe_round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", keep_one_of_each_near_copy),
    ("substring_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, encode) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return encode(spark, docs, sf_dir)
