import random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    reference_tokenize,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_frames, assert_same_rows, create_df
from tillworks.jobs import equivalent_sql
from tillworks.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tillworks.llm.jobs import benchmark_contamination


def items(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string")


def brute_force_contamination(text, benchmark, window_words):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = reference_tokenize(item)
        ngram_size = min(window_words, len(item))
        ngrams = {
            tuple(item[i : i + ngram_size])
            for i in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_hashes", [1000, 12])
def test_matches_brute_force_with_single_or_multiple_scans(
    spark, cluster_plans, broadcast_hashes
):
    rng = random.Random(2)

    def random_text(max_words):
        return ", ".join(
            rng.choices(["a", "B", "c", "é", "É", "7"], k=rng.randint(0, max_words))
        )

    benchmark = [(i % 9, random_text(8)) for i in range(12)] + [
        (None, "a a"),
        (20, None),
        (21, "one"),
    ]
    rows = [(doc_id, random_text(40)) for doc_id in range(80)] + EDGE_CASE_ROWS
    result = find_contamination(
        documents(spark, rows), items(spark, benchmark), 4, broadcast_hashes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, benchmark, 4))
        for doc_id, text in rows
    ]
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids").collect(), expected
    )
    assert_native_plan(result)


def test_drops_documents_at_five_percent_contamination(spark, cluster_plans):
    item = prose(1, 13)
    rows = [
        (1, f"{item} {prose(2, 247)}"),
        (2, f"{item} {prose(3, 248)}"),
        (None, item),
        (None, None),
        (1, ""),
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(
        docs,
        find_contamination(docs, with_conflicting_columns(items(spark, [(1, item)]))),
    )
    assert_same_frames(clean_df, docs.filter("doc_id = 2 OR coalesce(text, '') = ''"))


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    docs = documents(
        spark,
        enumerate(
            ["- Keep, RED-fox jumps!\nAlso Kept. red fox", "Clean.", None, "red fox"], 1
        ),
    )
    contamination_df = find_contamination(
        docs, items(spark, [(1, "red fox jumps")]), window_words=2
    )
    expected = [(1, "- Keep, Also Kept. "), (2, "Clean."), (3, None), (4, "")]
    assert_same_rows(
        remove_contaminated_spans(docs, contamination_df).collect(), expected
    )


def test_fully_contaminated_long_text_yields_single_span(spark):
    (row,) = find_contamination(
        documents(spark, [(1, "ha " * 100_000)]), items(spark, [(1, "ha " * 20)])
    ).collect()
    assert (row.n_hit, row.word_spans) == (100_000, [(0, 100_000)])


@pytest.mark.parametrize("tables", ["sample", "odd", "no benchmark", "no documents"])
def test_job_matches_equivalent_sql(spark, corpus, sample_dir, tables):
    rows = [] if tables == "no documents" else EDGE_CASE_ROWS[:9] + EDGE_CASE_ROWS[11:]
    edge_case_items = [
        (2, "ONE"),
        (10, "one"),
        (3, "spam " * 14),
        (4, None),
        (None, "id"),
    ]
    benchmark = [] if tables == "no benchmark" else edge_case_items
    data_dir = (
        sample_dir
        if tables == "sample"
        else corpus(documents=rows, benchmark=benchmark)
    )
    expected = run_corpus_sql(equivalent_sql(benchmark_contamination), data_dir)
    assert_same_rows(benchmark_contamination(spark, data_dir).collect(), expected)
