import hashlib

import pytest

from corpus_pipeline import STAGES, cut_repeated_text, run
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import LABELS, TRAINING_DOCS, rude
from tests.support import assert_same_rows
from tillworks.llm.tables import read_corpus_table
from tillworks.scratch import materialize_to_parquet


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, corpus
):
    original = prose(1, 3000)
    passage = prose(2, 150)
    question = prose(3, 30)
    texts_by_id = {
        1: rude(4, 100),
        2: original,
        3: f"{original} again",
        4: f"{prose(5, 300)} {passage}",
        5: f"{passage} {prose(6, 300)}",
        6: f"{prose(7, 100)} {question}",
        7: f"{prose(8, 2000)} {question}",
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in [*texts_by_id.items(), *TRAINING_DOCS]
    ]
    data_dir = corpus(documents=rows, labels=LABELS, benchmark=[(1, question)])

    docs, before = read_corpus_table(spark, data_dir, "documents"), {
        row[0]: row for row in rows
    }
    toxic_ids = {1, *(doc_id for doc_id, _, label in LABELS if label)}
    for (name, stage), dropped_ids, changed_ids in zip(
        STAGES, [toxic_ids, {3}, set(), {6}], [set(), set(), {5}, set()]
    ):
        result = materialize_to_parquet(stage(spark, docs, data_dir), name)
        after = {row.doc_id: tuple(row) for row in result.collect()}
        assert result.dtypes == docs.dtypes
        assert (
            before.keys() - after.keys(),
            {doc_id for doc_id in after if after[doc_id] != before[doc_id]},
        ) == (dropped_ids, changed_ids)
        assert all(len(text) == n_chars for _, text, _, _, n_chars in after.values())
        docs, before = result, after

    digests = [
        (doc_id, hashlib.sha256(row[1].encode()).hexdigest())
        for doc_id, row in before.items()
    ]
    assert_same_rows(
        run(spark, data_dir).select("doc_id", "decoded_sha256").collect(), digests
    )


def test_removes_short_duplicate_lines(spark, corpus):
    footer = "\nAll rights reserved.\nMenu"
    data_dir = corpus(
        documents=[(doc_id, prose(doc_id, 60) + footer) for doc_id in range(5)]
    )
    result = cut_repeated_text(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    expected = [
        (doc_id, prose(doc_id, 60) + footer * (doc_id == 0)) for doc_id in range(5)
    ]
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


@pytest.mark.parametrize(("number", "rows_kept"), list(enumerate([16, 11, 16, 15, 16])))
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, corpus, number, rows_kept
):
    labels = [(0, None, 1), (6, None, 0), (None,)]
    data_dir = corpus(
        documents=EDGE_CASE_ROWS, labels=labels, benchmark=[(None,), (1, "spam")]
    )
    docs = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr("*", "'mine' AS removed")
    result = STAGES[number][1](spark, docs, data_dir)
    rows = result.collect()
    assert len(rows) == rows_kept
    if number < len(STAGES) - 1:
        assert result.dtypes == docs.dtypes
        assert {
            row[name] for row in rows for name in [*CONFLICTING_COLUMNS, "removed"]
        } == {"mine"}


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert run(spark, corpus()).collect() == []
