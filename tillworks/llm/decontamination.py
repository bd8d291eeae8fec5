"""Detect benchmark contamination in training documents and remove the affected spans or documents.

The set of benchmark word n-gram hashes is broadcast, and every document n-gram is checked against
it map-side. Only candidate matches leave the scan, to be verified by exact comparison. The
implementation uses only built-in DataFrame functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillworks.llm.documents import document_key, join_findings
from tillworks.llm.expressions import SEPARATORS, let, merge_spans, normalized_words
from tillworks.operators.joins import lookup_join
from tillworks.operators.multisets import append
from tillworks.scratch import materialize_to_parquet


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_broadcast_hashes: int = 4_000_000,
) -> DataFrame:
    """Return `key`, `doc_id`, `n_words`, `n_hit`, `word_spans` and `item_ids` for each row of `docs`.

    `benchmark` must have `item_id` and `text` columns. Each item is split into n-grams of
    `window_words` words; a shorter item forms a single n-gram. `word_spans` holds the (start, end)
    word ranges covered by matching n-grams, `n_hit` counts those words, and `item_ids` lists the
    distinct matching items. Items with a null id are matched but not listed.

    Null or empty text in either input has no words, and long text is never truncated. Duplicate
    rows each get a result, null `doc_id` values are preserved, and either input may be empty.

    Each broadcast holds up to roughly `max_broadcast_hashes` hashes of about 50 bytes each. Larger
    benchmarks take multiple scans of the documents, with the same result.
    """
    ngrams = materialize_to_parquet(
        _build_benchmark_ngrams(benchmark, window_words), "benchmark-windows"
    )
    counts_by_length = dict(ngrams.groupBy(size("window")).count().collect())
    num_shards = max(
        math.ceil(sum(counts_by_length.values()) / max_broadcast_hashes), 1
    )
    hashes = ngrams.select(xxhash64("window").alias("hash")).distinct()
    hash_shards = (
        hashes.filter(pmod("hash", lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    scan_results = [
        materialize_to_parquet(
            _find_candidate_ngrams(
                docs, shard, sorted(counts_by_length) or [window_words]
            ),
            "benchmark-hits",
        )
        for shard in hash_shards
    ]

    candidates = append(*scan_results).filter(col("window").isNotNull())
    item_ids = array_compact(array_distinct(flatten(collect_set("item_ids"))))
    findings = (
        lookup_join(candidates, ngrams, "window", "inner")
        .groupBy("key")
        .agg(
            merge_spans("start", col("start") + size("window")).alias("word_spans"),
            sort_array(item_ids).alias("item_ids"),
        )
    )

    word_counts = scan_results[0].filter("opens_row").select("key", "n_words")
    spans = coalesce("word_spans", array())
    return lookup_join(
        word_counts, materialize_to_parquet(findings, "contamination"), "key"
    ).select(
        "key",
        "key.doc_id",
        "n_words",
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_hit"),
        spans.alias("word_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def is_contaminated(min_percent: int = 5) -> Column:
    """Check whether a `find_contamination` row has matches and they cover at least `min_percent` of its words."""
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def drop_contaminated(
    docs: DataFrame, contamination: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Drop contaminated documents based on `find_contamination` output, leaving other rows unchanged."""
    contaminated_keys = (
        contamination.filter(is_contaminated(min_percent)).select("key").distinct()
    )
    return join_findings(
        docs,
        materialize_to_parquet(contaminated_keys, "contaminated"),
        "left_anti",
        rare=True,
    ).select("row.*")


def remove_contaminated_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping all rows of `docs`."""
    findings = (
        contamination.filter(col("n_hit") > 0).select("key", "word_spans").distinct()
    )
    text = col("row.text")
    spans = col("word_spans")

    def drop_matched_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    clean_words = let(
        regexp_extract_all(text, lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0),
        drop_matched_words,
    )
    clean_text = concat(
        regexp_extract(text, f"^[{SEPARATORS}]*", 0), array_join(clean_words, "")
    )
    row = col("row").withField("text", when(spans.isNull(), text).otherwise(clean_text))
    joined = join_findings(
        docs, materialize_to_parquet(findings, "contaminated-spans"), rare=True
    )
    return joined.select(row.alias("row")).select("row.*")


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        "item_id", explode(array(normalized_words("text"))).alias("words")
    )
    ngrams = _explode_ngrams(items.filter(size("words") > 0), lit(window_words))
    return ngrams.groupBy("window").agg(collect_set("item_id").alias("item_ids"))


def _find_candidate_ngrams(
    docs: DataFrame, hashes: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return n-grams whose hash is in `hashes`, plus each document's first n-gram to carry its word count."""
    # A generator evaluates the key and words once per document; a projection may re-evaluate them per n-gram.
    tokenized = docs.select(
        inline(
            array(
                struct(
                    document_key().alias("key"), normalized_words("text").alias("words")
                )
            )
        )
    )
    ngrams = _explode_ngrams(
        tokenized.withColumn("length", explode(lit(lengths))), col("length")
    )
    is_candidate = col("hash").isNotNull()
    is_first_ngram = (col("start") == 0) & (col("length") == lengths[0])
    return (
        ngrams.join(broadcast(hashes), xxhash64("window") == col("hash"), "left")
        .filter(is_candidate | is_first_ngram)
        .select(
            "key",
            is_first_ngram.alias("opens_row"),
            size("words").cast("long").alias("n_words"),
            "start",
            when(is_candidate, col("window")).alias("window"),
        )
    )


def _explode_ngrams(df: DataFrame, length: Column) -> DataFrame:
    """Explode `words` into n-grams (`window`) with `start` offsets. Arrays shorter than `length` yield one."""
    starts = sequence(lit(0), greatest(size("words") - length, lit(0)))
    return df.withColumn("start", explode(starts)).withColumn(
        "window", F.slice("words", col("start") + 1, length)
    )
