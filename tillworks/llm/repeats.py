"""Deduplicate text across a corpus by hashing lines and passages.

Each text is split into units, which are compared after normalizing case and whitespace. Units are
grouped by digest across the corpus; the first occurrence is kept and the rest are removed.

Every line is a unit, regardless of length. A passage that was pasted mid-line or rewrapped shares
no line with its source, so every fixed-size sliding window of words is compared as well. One digest
per window would be larger than the text itself. Instead, each passage has an anchor, its shingle
with the minimum hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), and consecutive passages
with the same anchor form a single unit, called a chunk. Identical passages have identical anchors,
so per-passage digests are needed only where different chunks share an anchor, which happens at the
boundaries of a duplicate span.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    dense_rank,
    first,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillworks.functions import ColumnOrName, as_column
from tillworks.llm.batches import sanitize_text, splitmix64_mix, use_small_batches
from tillworks.llm.documents import document_key, join_findings
from tillworks.llm.expressions import merge_spans
from tillworks.operators.joins import lookup_join
from tillworks.scratch import materialize_to_parquet

# Half-open range of word offsets: [start, end).
Span = tuple[int, int]

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_DOCUMENT_ORDER = ["unranked", "rank", "unnamed", "doc_id", "text_hash"]
_UNIT_FIELDS = "start int, end int, anchor bigint, digest bigint, beaten boolean, leads boolean, varied boolean, scarce boolean"
_REMOVAL_RESULT_TYPE = (
    "struct<text: string, removed: array<struct<start: int, end: int>>>"
)
_REMOVAL_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


@dataclass(frozen=True)
class DedupUnits:
    """The units of deduplication: lines, and passages of `passage_words` words.

    All lines are compared, and a text shorter than a passage also counts as one line. Short phrases
    such as headings and replies recur in clean text too, so a line under `line_bytes` bytes is a
    duplicate only if it occurs at least `boilerplate_copies` times in the corpus.

    `stretch_words`, the anchor shingle size, affects only performance: shorter anchors produce fewer
    chunks, but more of them need a second pass.
    """

    line_bytes: int = 16
    stretch_words: int = 32
    passage_words: int = 50
    boilerplate_copies: int = 5

    def __post_init__(self):
        if self.line_bytes < 1 or not 2 <= self.stretch_words <= self.passage_words:
            raise ValueError(
                "line_bytes must be positive, and stretch_words between 2 and passage_words"
            )

    def of(self, text: str) -> tuple[list[Span], np.ndarray, list[bool]]:
        """Return the line and chunk spans, with a pair of 64-bit hashes and a short-line flag for each.

        The first hash of a chunk is its anchor.
        """
        words, lines = [], []
        for line in text.lower().encode().splitlines():
            if line_words := line.split():
                lines.append((len(words), len(words) + len(line_words)))
                words += line_words
        if len(words) < self.passage_words and len(lines) > 1:
            lines.append((0, len(words)))
        is_short = [
            len(b" ".join(words[start:end])) < self.line_bytes for start, end in lines
        ]
        if len(words) < self.passage_words:
            return lines, _hash_spans(words, lines), is_short
        chunks, anchors = self._chunks(words)
        digests = _hash_spans(words, lines + chunks)
        digests[len(lines) :, 0] = anchors
        return lines + chunks, digests, is_short + [False] * len(chunks)

    def passages(
        self, text: str, within: list[dict]
    ) -> tuple[list[Span], np.ndarray, list[bool]]:
        """Return every passage contained in one of the given spans, in the same format as `of`."""
        size = self.passage_words
        spans = [
            (start, start + size)
            for span in within
            for start in range(span["start"], span["end"] - size + 1)
        ]
        return (
            spans,
            _hash_spans(text.lower().encode().split(), spans),
            [False] * len(spans),
        )

    def _chunks(self, words: list[bytes]) -> tuple[list[Span], np.ndarray]:
        """Return the span and anchor hash of each run of passages that share a minimum-hash shingle."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        prefix_sums = np.cumsum(
            splitmix64_mix(word_hashes + 3 * np.roll(word_hashes, 1))
        )
        rolling_hashes = (
            prefix_sums[self.stretch_words - 1 :]
            - prefix_sums[: 1 - self.stretch_words]
        )
        anchor_idx = sliding_window_view(
            rolling_hashes, self.passage_words - self.stretch_words + 1
        ).argmin(axis=1)
        anchor_idx += np.arange(len(anchor_idx))
        starts = [0, *(np.flatnonzero(anchor_idx[1:] != anchor_idx[:-1]) + 1).tolist()]
        ends = [start + self.passage_words - 1 for start in starts[1:]] + [len(words)]
        return list(zip(starts, ends)), rolling_hashes[anchor_idx[starts]].view(
            np.int64
        )


def deduplicate_substrings(
    docs: DataFrame, units: DedupUnits = DedupUnits(), rank: ColumnOrName | None = None
) -> DataFrame:
    """Remove duplicate lines and passages from `text`, and add or replace `removed` with their (start, end) spans.

    A word is removed if and only if it is in a previously seen line or passage and outside that first
    occurrence. Duplicates of at least passage length are thus removed in full, while shorter ones inside
    a line are kept. Very short lines count only if they are boilerplate, as defined by `units`.

    Offsets are zero-based character positions in the original text, and `end` is exclusive. The kept
    occurrence has the lowest `rank`, then the lowest `doc_id` (both nulls last), then the earliest
    position in its text. Different texts with the same id are ordered by hash; rows with the same
    id and text are treated as one document and get the same result.

    Every row is returned, even if all its text is removed. Null and empty texts are unchanged, and
    texts of any length are compared in full. Empty input yields empty output.
    """
    use_small_batches()
    duplicate_spans = materialize_to_parquet(
        _find_duplicate_spans(docs, units, lit(0) if rank is None else as_column(rank)),
        "repeats",
    )
    has_duplicates = col("word_spans").isNotNull()
    removal = arrow_udf(_remove_spans_batch, _REMOVAL_RESULT_TYPE)(
        sanitize_text(when(has_duplicates, col("row.text"))), "word_spans"
    )
    text = when(has_duplicates, col("cut.text")).otherwise(col("row.text"))
    row = col("row").withField("text", text).withField("removed", col("cut.removed"))
    return (
        join_findings(docs, duplicate_spans)
        .withColumn("cut", removal)
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_duplicate_spans(
    docs: DataFrame, units: DedupUnits, rank: Column
) -> DataFrame:
    """Return the `key` and duplicate `word_spans` of each document that contains duplicates."""

    def merge_spans_where(condition: Column) -> Column:
        return merge_spans(when(condition, col("start")), when(condition, col("end")))

    texts = docs.select(
        rank.alias("rank"),
        document_key().alias("key"),
        sanitize_text("text").alias("text"),
    )
    flagged = (
        _flag_duplicate_units(texts, units.of, units)
        .filter("(repeated OR doubtful) AND NOT spared")
        .groupBy("key")
    )
    flagged = flagged.agg(
        merge_spans_where(col("repeated")).alias("sure"),
        merge_spans_where(~col("repeated")).alias("within"),
    )
    flagged = materialize_to_parquet(flagged, "repeated-units")

    candidates = flagged.filter(F.size("within") > 0).select("key", "within")
    candidates = lookup_join(texts, candidates, "key", "inner", may_broadcast=False)
    duplicate_passages = _flag_duplicate_units(
        candidates, units.passages, units
    ).filter("repeated")
    spans = flagged.select("key", inline("sure")).unionByName(
        duplicate_passages.select("key", "start", "end")
    )
    return spans.groupBy("key").agg(merge_spans("start", "end").alias("word_spans"))


def _flag_duplicate_units(
    texts: DataFrame, units_of: Callable, units: DedupUnits
) -> DataFrame:
    """Return the `key`, `start`, `end` and duplicate flags of each unit.

    `units_of` extracts the units from the columns other than `key` and `rank`.

    A unit is `repeated` if it is a confirmed duplicate of an earlier one. A unit that is neither
    `repeated` nor `doubtful` shares no passage with any earlier unit or any later non-repeated one.
    A short line is `spared` if its corpus-wide count is below the boilerplate threshold.
    """
    order_cols = [isnull("rank").alias("unranked"), "rank", "key.*"]
    hashed_units = texts.select(
        *order_cols, *texts.drop("rank", "key").columns
    ).mapInArrow(
        partial(_hash_units, units_of=units_of, units=units),
        f"{texts.select(*order_cols).schema.toDDL()}, {_UNIT_FIELDS}",
    )

    # Only the first unit per anchor in each batch is compared across batches. The rest are salted
    # to avoid skew, so a line that occurs in every document does not send all its copies to one task.
    # The few copies of a `scarce` line stay unsalted and are counted by distinct location,
    # because duplicate rows may be in different batches.
    location_cols = ["doc_id", "text_hash", "start"]
    salt = when(~col("leads") & ~col("scarce"), F.hash(*location_cols))
    window = Window.partitionBy("anchor", "salt")
    hashed_units = hashed_units.withColumn("salt", salt).withColumn(
        "copy", dense_rank().over(window.orderBy(*location_cols))
    )
    window = window.orderBy(*_DOCUMENT_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_first = {
        name: col(name).eqNullSafe(first(name).over(window))
        for name in ("digest", "doc_id", "text_hash")
    }
    is_cross_doc_duplicate = matches_first["digest"] & ~(
        matches_first["doc_id"] & matches_first["text_hash"]
    )
    needs_recheck = F.max("varied").over(window) | (
        F.min("digest").over(window) != F.max("digest").over(window)
    )
    is_exempt = F.min("scarce").over(window) & (
        F.max("copy").over(window) < units.boilerplate_copies
    )
    return hashed_units.select(
        struct("unnamed", "doc_id", "text_hash").alias("key"),
        "start",
        "end",
        (col("beaten") | is_cross_doc_duplicate).alias("repeated"),
        needs_recheck.alias("doubtful"),
        is_exempt.alias("spared"),
    )


def _hash_units(
    batches: Iterator[pa.RecordBatch], units_of: Callable, units: DedupUnits
) -> Iterator[pa.RecordBatch]:
    """Emit one row per unit, with its hashes and batch-local duplicate flags.

    `beaten` marks a duplicate of an earlier unit, `leads` marks the first unit with its anchor, and
    `varied` marks an anchor shared by different units. `scarce` marks a short line whose count within
    the batch is below the boilerplate threshold.
    """
    for batch in batches:
        batch = batch.sort_by([(name, "ascending") for name in _DOCUMENT_ORDER])
        keys = list(zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist()))
        distinct_rows = sorted(
            dict(zip(reversed(keys), reversed(range(len(keys))))).values()
        )

        input_cols, spans, digests, is_short = (
            batch.drop_columns(_DOCUMENT_ORDER).columns,
            [],
            [],
            [],
        )
        for row in distinct_rows:
            doc_spans, doc_digests, short_flags = units_of(
                *(column[row].as_py() for column in input_cols)
            )
            spans.append(np.array(doc_spans, np.int32).reshape(-1, 2))
            digests.append(doc_digests)
            is_short += short_flags
        doc_idx = np.repeat(distinct_rows, [len(row_spans) for row_spans in spans])
        (start, end), digests = np.concatenate(spans).T.copy(), np.concatenate(digests)

        first_idx = _first_occurrence_indices(digests)
        first_anchor_idx = _first_occurrence_indices(digests[:, :1])
        is_duplicate = first_idx != np.arange(len(doc_idx))
        is_first_for_anchor = first_anchor_idx == np.arange(len(doc_idx))
        has_mixed_digests = np.isin(
            first_anchor_idx, first_anchor_idx[first_idx != first_anchor_idx]
        )
        is_rare_short_line = np.array(is_short, bool) & (
            np.bincount(first_idx)[first_idx] < units.boilerplate_copies
        )
        # In periodic text, a duplicate overlaps the kept passage, so clip it to leave that passage intact.
        retained_end = np.minimum(end, start + units.passage_words)[first_idx]
        start = np.where(
            is_duplicate & (doc_idx[first_idx] == doc_idx),
            np.maximum(start, retained_end),
            start,
        )

        doc_cols = {name: batch[name].take(doc_idx) for name in _DOCUMENT_ORDER}
        unit_cols = {
            "start": start,
            "end": end,
            "anchor": digests[:, 0],
            "digest": digests[:, 1],
        }
        yield pa.record_batch(
            doc_cols
            | unit_cols
            | {
                "beaten": is_duplicate,
                "leads": is_first_for_anchor,
                "varied": has_mixed_digests,
                "scarce": is_rare_short_line,
            }
        )


def _hash_spans(words: list[bytes], spans: list[Span]) -> np.ndarray:
    """Return the 128-bit digest of the words in each span, as a row of two int64 values."""
    padded_text = b" %b " % b" ".join(words)
    space_offsets = np.flatnonzero(
        np.frombuffer(padded_text, np.uint8) == ord(" ")
    ).tolist()
    digests = bytearray().join(
        [
            xxh3_128_digest(padded_text[space_offsets[start] : space_offsets[end]])
            for start, end in spans
        ]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _first_occurrence_indices(matrix: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row in the matrix."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    values = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    group_ids = values.dictionary_encode().indices.to_numpy()
    return np.unique(group_ids, return_index=True)[1][group_ids]


def _remove_spans_batch(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
    results = (
        _remove_spans(text.as_py(), spans.as_py() or [])
        for text, spans in zip(texts, word_spans)
    )
    return pa.array(results, _REMOVAL_RESULT_ARROW_TYPE)


def _remove_spans(
    text: str, word_spans: list[dict]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove each span and the whitespace on one side of it, keeping the side with more line breaks."""
    word_offsets = [match.span() for match in _WORD_PATTERN.finditer(text)]
    removed = []
    for span in word_spans:
        start_word, end_word = span["start"], span["end"]
        start, end = word_offsets[start_word][0], word_offsets[end_word - 1][1]
        gap_start = word_offsets[start_word - 1][1] if start_word else 0
        gap_end = (
            word_offsets[end_word][0] if end_word < len(word_offsets) else len(text)
        )
        if end_word == len(word_offsets):
            removed.append((gap_start, gap_end))
        elif start_word and text.count("\n", gap_start, start) < text.count(
            "\n", end, gap_end
        ):
            removed.append((gap_start, end))
        else:
            removed.append((start, gap_end))
    bounds = [0, *(bound for span in removed for bound in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        removed,
    )
