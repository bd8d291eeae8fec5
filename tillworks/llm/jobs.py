"""Jobs that run the corpus operators on a directory of tables. Each processes all rows without truncating text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from tillworks.llm.byte_bpe import ByteBpe
from tillworks.llm.capture_index import build_capture_index
from tillworks.llm.decontamination import find_contamination, is_contaminated
from tillworks.llm.license_templates import BASE_PHRASES
from tillworks.llm.licenses import scan_licenses
from tillworks.llm.pivot_search import PivotIndex, quantize
from tillworks.llm.repeats import DedupUnits, deduplicate_substrings
from tillworks.llm.sharding import assign_shards
from tillworks.llm.simhash import find_near_duplicate_groups
from tillworks.llm.tables import read_corpus_table, resolve_tokenizer_path
from tillworks.llm.token_counts import UnigramVocabulary, token_count
from tillworks.llm.toxicity import train_toxicity
from tillworks.llm.warc import read_archives, write_archives
from tillworks.scratch import new_scratch_path

BPE_RANKS = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of ids whose labels are reserved for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot using consistent hashing with bounded loads.

    The balancing guarantee (`law`) is 'rows': shard row counts differ by at most one. A document's
    shard therefore depends on the other documents, and `grown_shard` (its id-only assignment after
    adding a shard) is null. `size` is the text's byte length plus a newline; null text counts as empty.
    """
    text = coalesce("text", lit(""))
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(entries, shards).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def repeated_text_removal(
    spark: SparkSession, data_dir: str, line_bytes: int = DedupUnits.line_bytes
) -> DataFrame:
    """Deduplicate lines and passages across the corpus, returning each document's text and removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicate_substrings(docs, DedupUnits(line_bytes)).select(
        "doc_id",
        (size("removed") > 0).alias("has_repeats"),
        removed_chars.alias("removed_chars"),
        "removed",
        "text",
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 13, percent: int = 5
) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and a contamination flag."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        is_contaminated(percent).alias("contaminated"),
    )


def document_licenses(
    spark: SparkSession, data_dir: str, min_score: float = 0.6
) -> DataFrame:
    """Return the licenses that each document names or quotes, along with its best match score.

    The `base` columns cover only the plain names of the four most common licenses: the number of
    occurrences and the word offsets at which the first and last occurrences start.
    """
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), min_score=min_score
    )
    matches = col("licenses.matches")
    base_matches = F.filter(
        matches,
        lambda match: match["template"].isin(
            [template.name for template in BASE_PHRASES]
        ),
    )

    def format_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array["label"])), ",")

    return scanned.select(
        "doc_id",
        "licenses.n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        zeroifnull(array_max(matches["score"])).alias("score"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, count: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `count` neighbors by inner product for each embedding whose id is a multiple of `query_every`.

    Components are quantized to floor(256 * x) so that scores and ties are exact.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), count
    )


def page_archive_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crawled_at: str = "1970-01-01 00:00:00",
) -> DataFrame:
    """Write the pages to WARC files, read them back and index the captures by URL key and timestamp.

    The pages have no timestamps, so every capture uses `crawled_at` (UTC).
    """
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, lit(crawled_at)
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return build_capture_index(read_archives(spark, archive_dir)).select(
        *record_cols, "url_key", "captured_at", "position"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, toxic_from: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels outside the holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity(docs, labels.filter(~is_held_out()))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= toxic_from).cast("int"))


def near_copy_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, radius
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_file: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Count each document's bytes and unigram tokens, using the vocabulary of a SentencePiece model."""
    vocabulary = UnigramVocabulary.load(resolve_tokenizer_path(model_file))
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        token_count(vocabulary).alias("n_tokens"),
    )


def document_token_digests(
    spark: SparkSession, data_dir: str, ranks_file: str = BPE_RANKS
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning its token count and digests of both results."""
    return run_bpe_round_trip(
        read_corpus_table(spark, data_dir, "documents"), ranks_file
    ).drop("token_ids")


def run_bpe_round_trip(docs: DataFrame, ranks_file: str = BPE_RANKS) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256 digests of the ids (as decimal text) and decoded bytes, and `token_ids`."""
    tokenizer = ByteBpe.load(resolve_tokenizer_path(ranks_file))
    return docs.select("doc_id", tokenizer.encode_and_decode().alias("tokens")).select(
        "doc_id",
        size("tokens.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
        col("tokens.ids").alias("token_ids"),
    )
