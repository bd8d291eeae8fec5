"""Toxicity classification based on compression distance.

Two zstandard dictionaries are trained, one on toxic and one on non-toxic text. Each window of a text
is compressed with both, and is flagged if the bytes saved by the toxic dictionary reach a tuned
threshold. The savings in the flagged windows are calibrated into a probability.

Most words in a toxic document are non-toxic, so zstandard's built-in, frequency-based trainer
learns nearly the same dictionary for both classes. Training here is therefore contrastive: each
dictionary holds the discriminative terms for its class, plus the vocabulary both classes share.
Terms are hashed to eight-byte codes before compression, because matching a short word saves nothing.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tillworks.functions import ColumnOrName
from tillworks.llm.batches import map_text_batches, splitmix64_mix
from tillworks.operators.multisets import append
from tillworks.scratch import materialize_to_parquet

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_STEM_BYTES = (4, 6)
_WINDOW_WORDS = 64
_MAX_BYTES_SAVED = 63
# zstandard stores a window uncompressed unless the gain is large enough. This padding ensures it gets compressed.
_PADDING = bytes(128)
# zstandard's fast strategy silently ignores the start of any dictionary larger than this.
_DICTIONARY_BYTES = (1 << 24) - 16

# Minimum between-class frequency ratio and log-likelihood ratio for a term to be discriminative.
_MIN_FREQUENCY_RATIO = 15
_MIN_EVIDENCE = 7
_SHARED_TERMS = 256

_NUM_FOLDS = 4
_SKETCH_SIZE = 16
_THRESHOLDS = range(2, 13)
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the non-toxic (`ordinary`) and toxic zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: Sequence[str]) -> np.ndarray:
        """Return a histogram for each text of the bytes saved per window by the toxic dictionary."""
        compress_ordinary, compress_toxic = (
            _build_compressor(content).compress
            for content in (self.ordinary, self.toxic)
        )
        histograms = np.zeros((len(texts), _MAX_BYTES_SAVED + 1), np.int32)
        for histogram, codes in zip(histograms, map(term_codes, texts)):
            for start in range(0, len(codes), _WINDOW_WORDS):
                window = codes[start : start + _WINDOW_WORDS].tobytes() + _PADDING
                bytes_saved = len(compress_ordinary(window)) - len(
                    compress_toxic(window)
                )
                histogram[min(max(bytes_saved, 0), _MAX_BYTES_SAVED)] += 1
        return histograms


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the bytes-saved threshold for flagging a window, and calibration weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: np.ndarray | None

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is toxic, using all of its windows and no other input.

        Null and empty texts get the same score as any text with no flagged windows. A model that was
        not trained on both classes always returns 0.
        """
        if self.weights is None:
            return lit(0.0)
        return map_text_batches(self._scores, "double", text)

    def rejects(self, min_score: float, text: ColumnOrName = "text") -> Column:
        """Return whether the score reaches `min_score` and exceeds the baseline, so a high prior alone never rejects."""
        baseline_score = (
            0.0 if self.weights is None else float(_sigmoid(self.weights[0]))
        )
        return self.score(text) >= max(min_score, baseline_score + 1e-9)

    def _scores(self, texts: list[str]) -> pa.Array:
        return pa.array(
            _sigmoid(
                _extract_features(self.dictionaries.savings(texts), self.threshold)
                @ self.weights
            )
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 10_000
) -> ToxicityModel:
    """Fit a model on at most `examples_per_class` full documents per class, sampled by a hash of their id.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Invalid or null labels, labels with no
    matching document and documents with no words are ignored. An id with conflicting labels is treated
    as toxic, and if an id has several texts, the one that sorts first is used. Either table may be empty.

    The threshold and calibration are fitted on out-of-fold compression savings, with the classes
    reweighted to match their proportions among all labels.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = materialize_to_parquet(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "toxicity-labels",
    )
    label_counts = dict(valid_labels.groupBy("toxic").count().collect())
    examples = _deduplicate_examples(
        _sample_training_examples(docs, valid_labels, examples_per_class)
    )

    fold_sizes = np.zeros((_NUM_FOLDS, 2))
    for fold, toxic, size in examples.groupBy("fold", "toxic").count().collect():
        fold_sizes[fold, toxic] = size
    codes, fold_counts = _count_terms(examples, fold_sizes)
    counts = fold_counts.sum(axis=0)
    class_sizes = fold_sizes.sum(axis=0)
    dictionaries = _build_dictionaries(codes, counts, class_sizes)
    if not class_sizes.all():
        return ToxicityModel(dictionaries, _THRESHOLDS[0], None)

    fold_dictionaries = [
        _build_dictionaries(
            codes, counts - fold_counts[fold], class_sizes - fold_sizes[fold]
        )
        for fold in range(_NUM_FOLDS)
    ]
    savings, toxic = _compute_held_out_savings(examples, fold_dictionaries)
    class_priors = np.array([label_counts[0], label_counts[1]]) / sum(
        label_counts.values()
    )
    sample_weights = (class_priors * class_sizes.sum() / class_sizes)[toxic]
    fits = {
        threshold: _fit_logistic_regression(
            _extract_features(savings, threshold), toxic, sample_weights
        )
        for threshold in _THRESHOLDS
    }
    threshold = min(fits, key=lambda candidate: fits[candidate][1])
    return ToxicityModel(dictionaries, threshold, fits[threshold][0])


def term_codes(text: str) -> np.ndarray:
    """Return a row of 64-bit hash codes per word: one for the word and one for each of its prefix stems."""
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    prefixes = np.array(words, "S8").view("<u8")
    stems = (
        splitmix64_mix(prefixes & (256**size - 1) | size << 56) for size in _STEM_BYTES
    )
    return np.column_stack(
        [np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), *stems]
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    class_dfs = (labels.filter(col("toxic") == toxic) for toxic in (0, 1))
    sampled_labels = append(
        *(
            class_df.orderBy(xxhash64("doc_id")).limit(examples_per_class)
            for class_df in class_dfs
        )
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return materialize_to_parquet(
        examples.withColumn("fold", pmod(F.hash("doc_id"), lit(_NUM_FOLDS))),
        "toxicity-sample",
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep examples with mostly unseen word trigrams. Heavy duplication would make a text's words look discriminative."""

    def compute_sketches(texts: list[str]) -> pa.Array:
        word_codes = (term_codes(text)[:, 0] for text in texts)
        trigram_hashes = (
            splitmix64_mix(codes + 3 * np.roll(codes, 1) + 5 * np.roll(codes, 2))
            for codes in word_codes
        )
        return pa.array(
            [
                np.unique(hashes.view(np.int64))[:_SKETCH_SIZE]
                for hashes in trigram_hashes
            ],
            pa.list_(pa.int64()),
        )

    trigrams = examples.withColumn(
        "triple", explode(map_text_batches(compute_sketches, "array<bigint>", "text"))
    ).drop("text")
    is_new = col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("toxic", "triple")
    )
    novelty_df = (
        trigrams.withColumn("is_new", is_new.cast("int"))
        .groupBy("doc_id")
        .agg(avg("is_new").alias("share"))
    )
    # Safe to broadcast: these ids come from the sample, whose size is bounded.
    retained_ids = broadcast(
        materialize_to_parquet(
            novelty_df.filter("share >= 0.5").select("doc_id"), "toxicity-originals"
        )
    )
    return examples.join(retained_ids, "doc_id", "left_semi")


def _count_terms(
    examples: DataFrame, fold_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate term codes, most frequent first, and their document frequencies by fold and class.

    Candidates are all terms that are discriminative in the full sample or with any one fold held out,
    plus the most frequent remaining terms.
    """

    def extract_distinct_codes(texts: list[str]) -> pa.Array:
        return pa.array(
            [np.unique(term_codes(text)).view(np.int64) for text in texts],
            pa.list_(pa.int64()),
        )

    code = explode(map_text_batches(extract_distinct_codes, "array<bigint>", "text"))
    terms = examples.select(
        (2 * col("fold") + col("toxic")).alias("cell"), code.alias("code")
    )
    count_exprs = (
        count_if(col("cell") == cell).alias(f"cell{cell}")
        for cell in range(2 * _NUM_FOLDS)
    )
    counts = (
        terms.groupBy("code")
        .agg(F.count("*").alias("examples"), *count_exprs)
        .filter("examples > 2")
    )
    counts = materialize_to_parquet(counts, "toxicity-terms")

    fold_counts = [
        [col(f"cell{2 * fold + toxic}") for toxic in (0, 1)]
        for fold in range(_NUM_FOLDS)
    ]
    totals = [sum(class_counts) for class_counts in zip(*fold_counts)]
    class_sizes = fold_sizes.sum(axis=0)
    is_discriminative = _may_be_discriminative(totals, class_sizes)
    for held_out_counts, held_out_sizes in zip(fold_counts, fold_sizes):
        is_discriminative |= _may_be_discriminative(
            [total - count for total, count in zip(totals, held_out_counts)],
            class_sizes - held_out_sizes,
        )
    shared_terms = (
        counts.filter(~is_discriminative)
        .orderBy(desc("examples"), "code")
        .limit(_SHARED_TERMS)
    )
    candidates = append(counts.filter(is_discriminative), shared_terms).toArrow()
    candidates = candidates.sort_by([("examples", "descending"), ("code", "ascending")])
    codes, _, *cell_counts = (column.to_numpy() for column in candidates.columns)
    return codes, np.stack(cell_counts).reshape(_NUM_FOLDS, 2, len(codes))


def _may_be_discriminative(counts: Sequence[Column], class_sizes: np.ndarray) -> Column:
    """Apply the `_build_dictionaries` term filter for either class, with a tolerance for JVM logarithm rounding."""
    class_sizes = np.maximum(class_sizes, 1).tolist()
    rates = [count / size for count, size in zip(counts, class_sizes)]
    pooled_rate = greatest(sum(counts), lit(1)) / sum(class_sizes)
    log_likelihood_ratio = sum(
        count * log(greatest(count, lit(1)) / size / pooled_rate)
        for count, size in zip(counts, class_sizes)
    )
    return (log_likelihood_ratio >= _MIN_EVIDENCE - 1e-6) & (
        greatest(*rates) >= _MIN_FREQUENCY_RATIO * least(*rates)
    )


def _build_dictionaries(
    codes: np.ndarray, counts: np.ndarray, class_sizes: np.ndarray
) -> CompressionDictionaries:
    """Build both dictionaries from per-class document frequencies (`counts`) and example totals (`class_sizes`)."""
    class_sizes = np.maximum(class_sizes, 1)[:, None]
    rates = counts / class_sizes
    pooled_rate = np.maximum(counts.sum(axis=0), 1) / class_sizes.sum()
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / class_sizes / pooled_rate)
    ).sum(axis=0)
    is_discriminative = (log_likelihood_ratio >= _MIN_EVIDENCE) & (
        rates >= _MIN_FREQUENCY_RATIO * rates[::-1]
    )
    # Put shared terms last in both dictionaries so their match offsets, and hence encoding costs, are equal.
    shared_codes = codes[~is_discriminative.any(axis=0)][:_SHARED_TERMS]
    return CompressionDictionaries(
        *(
            codes[class_mask].tobytes() + shared_codes.tobytes()
            for class_mask in is_discriminative
        )
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a match-only compressor. Codes are random, so entropy coding would add noise without saving space."""
    if len(content) > _DICTIONARY_BYTES:
        raise ValueError(
            f"{len(content) // 8} terms do not fit a zstandard dictionary; lower examples_per_class"
        )
    # zstandard sizes its hash table from the dictionary. Padding keeps it sparse so terms are not lost to collisions.
    bits = max(17, len(content).bit_length() + 1)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=6,
        hash_log=bits + 1,
        window_log=max(20, bits + 1),
    )
    dictionary = zstandard.ZstdCompressionDict(
        bytes(1 << bits) + content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compute_held_out_savings(
    examples: DataFrame, fold_dictionaries: Sequence[CompressionDictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    def score_fold(fold: int) -> DataFrame:
        def compute_savings(texts: list[str]) -> pa.Array:
            return pa.array(
                list(fold_dictionaries[fold].savings(texts)), pa.list_(pa.int32())
            )

        held_out_df = examples.filter(col("fold") == fold)
        return held_out_df.select(
            "doc_id",
            "toxic",
            map_text_batches(compute_savings, "array<int>", "text").alias("savings"),
        )

    scored = append(*map(score_fold, range(_NUM_FOLDS))).toArrow().sort_by("doc_id")
    return np.stack(scored["savings"].to_numpy()), scored["toxic"].to_numpy()


def _extract_features(savings: np.ndarray, threshold: int) -> np.ndarray:
    """Build the features: intercept, any-window-flagged indicator, and log-scaled length, total and maximum saving.

    All features except the intercept are zero for a text with no flagged windows.
    """
    flagged_counts = savings[:, threshold:]
    bin_values = np.arange(threshold, _MAX_BYTES_SAVED + 1)
    total_saved = flagged_counts @ bin_values
    max_saved = ((flagged_counts > 0) * bin_values).max(axis=1)
    log_features = np.log(
        np.maximum(
            np.column_stack(
                [savings.sum(axis=1), total_saved / threshold, max_saved / threshold]
            ),
            1,
        )
    )
    return np.column_stack(
        [
            np.ones(len(total_saved)),
            total_saved > 0,
            log_features * (total_saved > 0)[:, None],
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with damped Newton steps and return its weights and loss."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (labels - probs)) - _RIDGE_PENALTY * weights
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return weights, sample_weights @ np.logaddexp(
        0, (1 - 2 * labels) * (features @ weights)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
