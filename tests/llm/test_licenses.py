import random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    reference_tokenize,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan
from tillworks.llm.jobs import document_licenses
from tillworks.llm.license_templates import NOTICES, LicenseTemplate
from tillworks.llm.licenses import compute_idf, scan_licenses

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICE_TEXTS = {template.name: template.text for template in NOTICES}


def expected_license_summary(doc_id, text):
    words = reference_tokenize(text)
    hits = [
        (start, label)
        for name, label in LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + name.count(" ") + 1] == name.split()
    ]
    starts = [start for start, _ in hits]
    labels = sorted({label for _, label in hits})
    return (
        doc_id,
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def matches(spark, texts, **options):
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), **options)
    return [row.licenses.matches for row in sorted(scanned_df.collect())]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_finds_all_exact_license_names(spark, corpus, sample_dir, tables):
    rng = random.Random(3)
    words = [
        "CC",
        "by",
        "MIT",
        "License",
        "apache",
        "GNU general",
        "public",
        "licensé",
        "-",
    ]
    synthetic_rows = [
        (100 + n, " ".join(rng.choices(words, k=n))) for n in range(120)
    ] + [(99, "cc by " * 20_000)]
    data_dir = (
        sample_dir
        if tables == "sample"
        else corpus(
            documents=EDGE_CASE_ROWS + synthetic_rows if tables == "odd" else []
        )
    )
    result = document_licenses(spark, data_dir).collect()
    expected = [
        expected_license_summary(*row)
        for row in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:6] for row in result], expected)
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == 1 if row.n_base else 0 <= row.score <= 1


def test_finds_every_notice_at_correct_offset(spark):
    matches_by_doc = matches(
        spark, [f"{prose(1, 7)}\n# {template.text.upper()}" for template in NOTICES]
    )
    for template, doc_matches in zip(NOTICES, matches_by_doc):
        assert (7, template.name, template.label, 1.0) in doc_matches


def test_fuzzy_match_allows_edits_outside_key_phrases(spark):
    grant = NOTICE_TEXTS["mit grant"]
    texts = [
        grant.replace("person", "party"),
        grant.replace("to deal in", "to deal as they like in"),
        grant.removeprefix("Permission is hereby "),
        grant.replace("free of charge", "for a fee"),
        " ".join(sorted(grant.split())) + " free of charge without restriction",
    ]
    *edited, missing_key_phrase, reordered = matches(spark, texts)
    assert all(
        len(doc_matches) == 1
        and doc_matches[0].label == "mit"
        and 0.6 <= doc_matches[0].score < 1
        for doc_matches in edited
    )
    assert edited[2][0].start == -3
    assert missing_key_phrase == reordered == []


def test_key_phrase_distinguishes_license_versions(spark):
    (doc_matches,) = matches(spark, [NOTICE_TEXTS["gpl 3 notice"]])
    assert {match.label for match in doc_matches} == {"gpl", "gpl-3.0"}


def test_rare_word_lookup_finds_all_alignments(spark):
    rng, template = random.Random(4), "a b c d e a"
    texts = [" ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=12)) for _ in range(200)]
    idf = compute_idf(documents(spark, enumerate(texts)), "abcde")
    assert idf["e"] > idf["c"] > idf["a"] > 0

    def score_alignment(words_by_pos, start):
        aligned_words = (
            word
            for pos, word in enumerate(template.split(), start)
            if words_by_pos.get(pos) == word
        )
        return sum(map(idf.get, aligned_words)) / sum(map(idf.get, template.split()))

    expected = [
        [
            pos
            for pos in range(-6, 12)
            if score_alignment(dict(enumerate(text.split())), pos) >= 0.55
        ]
        for text in texts
    ]
    matches_by_doc = matches(
        spark,
        texts,
        templates=[LicenseTemplate("t", "t", template, ())],
        min_score=0.55,
    )
    assert (
        any(expected)
        and [[match.start for match in doc_matches] for doc_matches in matches_by_doc]
        == expected
    )


def test_scan_preserves_other_columns_without_shuffle(spark):
    docs = with_conflicting_columns(documents(spark, [(None, "MIT License")]))
    result = scan_licenses(docs)
    assert result.collect() == [(*docs.first(), (2, [(0, "mit license", "mit", 1.0)]))]
    assert "Exchange" not in physical_plan(result)
    assert_native_plan(result)
