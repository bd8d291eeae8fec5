import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tillworks.llm.jobs import repeated_text_removal
from tillworks.llm.repeats import DedupUnits, deduplicate_substrings
from tillworks.session import session_settings

ALL_LINES_CONFIG = DedupUnits(line_bytes=1)


def deduplicate_texts(spark, texts, units=DedupUnits(), partitions=3):
    rows = deduplicate_substrings(
        documents(spark, enumerate(texts), partitions), units
    ).collect()
    for row in rows:
        assert row.text == without(texts[row.doc_id], row.removed)
    return [row.text for row in sorted(rows)]


def without(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def word_ngrams(text, n):
    words = text.lower().split()
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def tokenize_lines(text, units=DedupUnits()):
    """Return each line's words and starting word offset. A text shorter than a passage also counts as a single line."""
    lines, start = set(), 0
    for words in filter(None, map(str.split, re.split("[\r\n]", text.lower()))):
        lines.add((tuple(words), start))
        start += len(words)
    if 0 < start < units.passage_words:
        lines.add((tuple(text.lower().split()), 0))
    return sorted(lines)


def expected_remaining_words(texts, units):
    """Yield each text's remaining words, using a sequential scan that tracks the first occurrence of each line and passage."""
    first_seen = {}
    line_counts = Counter(
        words for text in texts for words, _ in tokenize_lines(text, units)
    )
    for doc_id, text in enumerate(texts):
        candidates = [
            ("passage", ngram, start)
            for start, ngram in enumerate(word_ngrams(text, units.passage_words))
        ]
        removed_positions = set()
        for words, start in tokenize_lines(text, units):
            if (
                len(" ".join(words).encode()) >= units.line_bytes
                or line_counts[words] >= units.boilerplate_copies
            ):
                candidates.append(("line", words, start))
        for kind, words, start in candidates:
            first_doc_id, first_start = first_seen.setdefault(
                (kind, words), (doc_id, start)
            )
            protected_end = first_start + len(words) if first_doc_id == doc_id else 0
            removed_positions.update(
                range(max(start, protected_end), start + len(words))
            )
        yield [
            word
            for pos, word in enumerate(text.split())
            if pos not in removed_positions
        ]


@pytest.mark.parametrize(
    ("units", "partitions"), [(DedupUnits(14, 4, 11), 1), (DedupUnits(14, 9, 13), 5)]
)
def test_line_and_passage_dedup_matches_sequential_reference(
    spark, cluster_plans, units, partitions
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "B ", "b\n"], [9, 8, 1], k=rng.randint(0, 70)))
        for _ in range(120)
    ]
    texts += ["c d e " * 30, "f " * 40, f"{prose(1, 5)} {'c d e ' * 9}", *texts[::17]]
    source_words = prose(2, 300).split()
    texts += [
        " ".join(source_words[start : start + rng.randint(5, 30)])
        for start in rng.choices(range(300), k=60)
    ]
    rng.shuffle(texts)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        results = deduplicate_texts(spark, texts, units, partitions)
    assert [text.split() for text in results] == list(
        expected_remaining_words(texts, units)
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_line_dedup_matches_set_based_reference(spark, cluster_plans, partitions):
    rng = random.Random(1)
    lines = [prose(seed, 3) for seed in range(60)]
    formatters = [str, str.upper, lambda line: line.replace(" ", " \t")]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=5))
        for _ in range(40)
    ]

    seen, expected = set(), []
    for text in texts:
        unique_lines = []
        for line in text.split("\n"):
            if tuple(line.lower().split()) not in seen:
                unique_lines.append(line)
            seen.add(tuple(line.lower().split()))
        expected.append("\n".join(unique_lines))
    assert deduplicate_texts(spark, texts, ALL_LINES_CONFIG, partitions) == expected


def test_removes_inline_or_rewrapped_passage_and_preserves_surrounding_text(spark):
    passage = prose(1, 120)
    variants = [passage, passage, passage.upper().replace(" ", "\n")]
    texts = [
        f"{prose(10 + n, 40)} {variant} {prose(20 + n, 40)}"
        for n, variant in enumerate(variants)
    ]
    first, *rest = deduplicate_texts(spark, texts)
    assert first == texts[0]
    assert rest == [f"{prose(10 + n, 40)} {prose(20 + n, 40)}" for n in (1, 2)]


def test_detects_all_duplicate_passages_at_minimum_length(spark):
    texts = [
        f"{prose(1000 + n, n % 23)} {prose(n % 100, 50)} {prose(2000 + n, 9)}"
        for n in range(200)
    ]
    results = deduplicate_texts(spark, texts)
    assert [result == text for result, text in zip(results, texts)] == [True] * 100 + [
        False
    ] * 100


def test_keeps_passages_one_word_below_minimum_length(spark):
    texts = [f"before{n} {prose(n % 50, 49)} after{n}" for n in range(100)]
    assert deduplicate_texts(spark, texts) == texts


def test_short_lines_are_deduplicated_only_when_configured(spark):
    texts = ["Thank you.\nfirst", "second\r\nThank you.\r\n\r\nthird 🙂"]
    assert deduplicate_texts(spark, texts) == texts
    assert (
        deduplicate_texts(spark, texts, ALL_LINES_CONFIG)[1] == "second\r\n\r\nthird 🙂"
    )


def test_removes_second_occurrence_of_multiword_line(spark):
    texts = ["first\nAll rights reserved.", "second\nall  rights reserved.\nthird"]
    assert deduplicate_texts(spark, texts) == [texts[0], "second\nthird"]


@pytest.mark.parametrize(("partitions", "batch_rows"), [(1, 100), (1, 6), (4, 2)])
def test_removes_short_lines_at_corpus_wide_boilerplate_threshold(
    spark, partitions, batch_rows
):
    texts = [
        f"page {n}\nMenu" + "\nTop" * (n % 2 == 0) + "\nYes." * (n % 2)
        for n in range(9)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        results = deduplicate_texts(spark, texts, partitions=partitions)
    assert results == [
        texts[0],
        *(f"page {n}" + "\nYes." * (n % 2) for n in range(1, 9)),
    ]


def test_duplicate_rows_count_once_towards_boilerplate_threshold(spark):
    rows = [(1, "one\nYes."), *[(2, "two\nYes.")] * 6]
    docs = create_df(
        spark,
        [(*row, n) for n, row in enumerate(rows)],
        "doc_id long, text string, rank int",
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_same_rows(
            deduplicate_substrings(docs, rank="rank")
            .select("doc_id", "text")
            .collect(),
            rows,
        )


def test_removes_duplicate_short_text_entirely(spark):
    text = "Two eggs\nSome milk\nFlour"
    assert deduplicate_texts(spark, [text, text]) == [text, ""]


def test_keeps_first_passage_of_periodic_text(spark):
    (text,) = deduplicate_texts(spark, ["spam and eggs " * 500])
    assert len(text.split()) == 50


def test_rank_takes_precedence_over_id_with_nulls_last(spark):
    rows = [(1, "line", None), (2, "line", "b"), (None, "line", "a")]
    docs = create_df(spark, rows, "doc_id long, text string, rank string")
    for partitions in (1, 3):
        result = deduplicate_substrings(
            docs.coalesce(partitions), ALL_LINES_CONFIG, "rank"
        ).select("doc_id", "text")
        assert_same_rows(result.collect(), [(1, ""), (2, ""), (None, "line")])


def test_preserves_edge_case_rows_and_extra_columns(spark, cluster_plans):
    rows = [row for row in EDGE_CASE_ROWS if not (row[1] or "").startswith("spam")] + [
        (9, prose(9, 80))
    ] * 2
    result = deduplicate_substrings(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(
        result, [(*row, *["mine"] * len(CONFLICTING_COLUMNS), []) for row in rows]
    )


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert repeated_text_removal(spark, corpus()).collect() == []


def test_removes_only_duplicate_text_from_sample_corpus(spark, sample_dir):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    result = {
        row.doc_id: row for row in repeated_text_removal(spark, sample_dir).collect()
    }
    seen, doc_ids_by_ngram = set(), defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        row = result[doc_id]
        assert (row.text, row.removed_chars) == (
            without(text, row.removed),
            len(text) - len(row.text),
        )
        ngrams = word_ngrams(text, 8) + [
            words for words, _ in tokenize_lines(text) if len(words) < 8
        ]
        if len(set(ngrams) - seen) == len(ngrams):
            assert not row.has_repeats
        seen.update(ngrams)
        for ngram in set(word_ngrams(row.text, 50)) & set(word_ngrams(text, 50)):
            doc_ids_by_ngram[ngram].add(doc_id)
    assert any(row.has_repeats for row in result.values())
    assert max(map(len, doc_ids_by_ngram.values())) == 1
    expected = expected_remaining_words(
        [text for _, text in sorted(texts.items())], DedupUnits()
    )
    assert [row.text.split() for _, row in sorted(result.items())] == list(expected)
