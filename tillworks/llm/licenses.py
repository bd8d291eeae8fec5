"""Detect license names and notices using a positional inverted index of their rarest words.

Template words are weighted by their inverse document frequency (IDF) in the corpus. The
highest-weighted words in a text are looked up in the index, whose postings yield candidate
templates and start positions. Each candidate is scored by the template words found at their
expected offsets from that start, then verified against the template's key phrases.

The index is as small as the templates and is embedded in the query plan, so no text is shuffled.
Documents are processed with built-in DataFrame functions only.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    concat,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillworks.llm.expressions import SEPARATORS, nested_literal, let, normalized_words
from tillworks.llm.license_templates import TEMPLATES, LicenseTemplate

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = (
    "array<struct<name: string, label: string, key_phrases: array<string>, drift: int, weight: double, "
    "words: array<struct<word: string, offset: int, weight: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Add or replace `licenses`: a struct of the text's `n_words` and its `matches`, in text order.

    Each match has the template's `start` (a zero-based word offset), `template` name, `label` and
    `score`. The score is the fraction of the template's weight matched at the expected offsets, and
    is at least `min_score`. Exact matches are always found and score 1. `start` is negative if the
    text begins in the middle of a notice.

    Null and empty texts have no words or matches; texts of any length are scanned in full. Only
    `text` is read, so duplicate rows each get a result. Empty input yields empty output.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    idf = compute_idf(
        docs,
        sorted({word for template in templates for word in _tokenize(template.text)}),
    )
    weighted_templates = [
        _build_weighted_template(template, idf) for template in templates
    ]
    postings = _build_rare_word_index(weighted_templates, min_score)

    def scan(words: Column) -> Column:
        candidates = _find_candidates(words, postings, len(templates))
        matches = transform(
            candidates,
            lambda candidate: _match_candidate(
                words, candidate, weighted_templates, min_score
            ),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            array_compact(matches).alias("matches"),
        )

    return docs.withColumn("licenses", let(normalized_words("text"), scan))


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents. Values are always positive."""
    doc_terms = array_distinct(
        F.filter(normalized_words("text"), lambda word: word.isin(*vocabulary))
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    doc_freq = dict(
        docs.select(explode(array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log(1 + (doc_freq.get("", 0) + 1) / (doc_freq.get(word, 0) + 1))
        for word in vocabulary
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(f"[^{SEPARATORS}]+", text.encode().lower().decode())


def _build_weighted_template(
    template: LicenseTemplate, idf: Mapping[str, float]
) -> dict:
    words = _tokenize(template.text)
    phrases = [_tokenize(phrase) for phrase in template.key_phrases]
    return {
        "name": template.name,
        "label": template.label,
        "key_phrases": [f" {' '.join(phrase)} " for phrase in phrases],
        # How many positions the key phrases may shift due to words inserted or deleted between them.
        "drift": max(len(words) - sum(map(len, phrases)), 0) // 2,
        "weight": sum(idf[word] for word in words),
        "words": [
            {"word": word, "offset": offset, "weight": idf[word]}
            for offset, word in enumerate(words)
        ],
    }


def _build_rare_word_index(
    templates: Sequence[dict], min_score: float
) -> dict[str, list[dict]]:
    """Index each template's rarest words until the remaining words cannot reach `min_score`, so no match is missed."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        remaining_weight = template["weight"]
        for entry in sorted(template["words"], key=lambda entry: -entry["weight"]):
            if round(remaining_weight / template["weight"], 9) < min_score:
                break
            postings[entry["word"]].append(
                {"template": template_id, "offset": entry["offset"]}
            )
            remaining_weight -= entry["weight"]
    return postings


def _find_candidates(
    words: Column, postings: dict[str, list[dict]], templates: int
) -> Column:
    """Return the distinct (template, start) candidates for the text's indexed words, in text order."""
    index = nested_literal(postings, _POSTINGS_TYPE)
    positions = array_compact(
        transform(words, lambda word, position: when(word.isin(*postings), position))
    )

    # Pack each (template, start) into a long for deduplication; Spark would compare structs pairwise.
    def pack_candidates(position: Column) -> Column:
        return transform(
            index[words[position]],
            lambda posting: (position - posting["offset"]).cast("long") * templates
            + posting["template"],
        )

    def unpack_candidate(packed: Column) -> Column:
        template_id = pmod(packed, lit(templates))
        start = floor(packed / templates)
        return struct(
            template_id.cast("int").alias("template"), start.cast("int").alias("start")
        )

    return transform(
        sort_array(array_distinct(flatten(transform(positions, pack_candidates)))),
        unpack_candidate,
    )


def _match_candidate(
    words: Column, candidate: Column, templates: list[dict], min_score: float
) -> Column:
    """Return the candidate's match struct, or null if it scores below `min_score` or lacks a key phrase."""
    template = nested_literal(templates, _TEMPLATES_TYPE)[candidate["template"]]
    start = candidate["start"]
    matched_words = F.filter(
        template["words"],
        lambda entry: get(words, start + entry["offset"]) == entry["word"],
    )
    matched_weight = aggregate(
        matched_words, lit(0.0), lambda acc, entry: acc + entry["weight"]
    )

    window_start = greatest(start - template["drift"], lit(0))
    window_words = F.slice(
        words,
        window_start + 1,
        start + size(template["words"]) + template["drift"] - window_start,
    )
    passage = concat(lit(" "), array_join(window_words, " "), lit(" "))
    has_key_phrases = forall(
        template["key_phrases"], lambda phrase: passage.contains(phrase)
    )

    match_fields = (
        start.alias("start"),
        template["name"].alias("template"),
        template["label"].alias("label"),
    )
    return let(
        F.round(matched_weight / template["weight"], 9),
        lambda score: when(
            (score >= min_score) & has_key_phrases,
            struct(*match_fields, score.alias("score")),
        ),
    )
