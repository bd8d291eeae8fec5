import random
import string
import zlib

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tillworks.llm.jobs import toxicity_scores
from tillworks.llm.toxicity import CompressionDictionaries, term_codes, train_toxicity

# Synthetic placeholders for insults, used only for testing.
TOXIC_WORDS = ["grobnik", "zwerb", "plonkus", "fyx"]


def rude(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 50):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS).title() + "!")
    return " ".join(tokens)


TRAINING_DOCS = [
    (n, (rude if n % 5 == 0 else prose)(n, 20 + n % 200)) for n in range(100, 500)
]
LABELS = [(n, None, int(n % 5 == 0)) for n, _ in TRAINING_DOCS]


def scores(spark, model, texts):
    return [
        score
        for _, score in sorted(
            documents(spark, enumerate(texts)).select("doc_id", model.score()).collect()
        )
    ]


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, quality int, toxic int")


def test_holdout_precision_and_recall_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) > 0.85
    assert true_positives / (true_positives + false_positives) > 0.9


def test_holdout_labels_do_not_leak_into_training(spark, corpus):
    flipped = [
        (n, None, 1 - toxic if zlib.crc32(str(n).encode()) % 4 == 2 else toxic)
        for n, _, toxic in LABELS
    ]
    results = [
        toxicity_scores(spark, corpus(documents=TRAINING_DOCS, labels=rows)).collect()
        for rows in (LABELS, flipped)
    ]
    assert_same_rows(*results)


def test_scores_full_text_and_near_duplicates_do_not_bias_benign_terms(spark):
    benign_text = " ".join(f"rare{n}word" for n in range(200))
    near_duplicates = [(1000 + n, f"{benign_text} zwerb fyx {n}") for n in range(60)]
    labels = LABELS + [(n, None, 1) for n, _ in near_duplicates]
    model = train_toxicity(
        documents(spark, TRAINING_DOCS + near_duplicates),
        create_labels_df(spark, labels),
        examples_per_class=200,
    )
    texts = [
        benign_text,
        prose(1, 5000),
        None,
        "",
        rude(2, 30),
        f"{prose(3, 5000)} {rude(4, 300)}",
    ]
    assert [score >= 0.3 for score in scores(spark, model, texts)] == [False] * 4 + [
        True
    ] * 2


def test_learns_rare_toxic_term_with_large_vocabulary(spark):
    rng = random.Random(1)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(80_000)
    ]
    large_vocab_docs = [
        (1000 + n, " ".join(rng.sample(vocabulary, len(vocabulary)))) for n in range(7)
    ]
    # This insult is also a synthetic placeholder.
    rare_term_docs = [
        (2000 + n, f"{prose(2000 + n, 30)} snarglewump") for n in range(6)
    ]
    labels = (
        LABELS
        + [(n, None, 0) for n, _ in large_vocab_docs]
        + [(n, None, 1) for n, _ in rare_term_docs]
    )
    model = train_toxicity(
        documents(spark, TRAINING_DOCS + large_vocab_docs + rare_term_docs),
        create_labels_df(spark, labels),
    )
    assert term_codes("snarglewump")[0, 0].tobytes() in model.dictionaries.toxic
    texts = [prose(1, 30), f"{prose(1, 30)} snarglewump"]
    assert [score >= 0.3 for score in scores(spark, model, texts)] == [False, True]


def test_compression_matches_terms_at_start_of_large_dictionary():
    text, rng = prose(1, 64), random.Random(1)
    dictionaries = CompressionDictionaries(
        rng.randbytes(5_000_000),
        term_codes(text).T.tobytes() + rng.randbytes(5_000_000),
    )
    assert dictionaries.savings([text])[0, -1] == 1


def test_model_trained_on_uninformative_labels_rejects_no_documents(spark):
    docs_df = documents(spark, TRAINING_DOCS[:8])
    model = train_toxicity(
        docs_df, create_labels_df(spark, [(n, None, n % 2) for n, _ in TRAINING_DOCS])
    )
    assert min(scores(spark, model, ["any text"])) > 0.3
    assert docs_df.filter(model.rejects(0.3)).isEmpty()


def test_handles_edge_case_rows_and_labels(spark, cluster_plans):
    labels = LABELS * 2 + [
        (None, None, 1),
        (0, None, 1),
        (1, None, 0),
        (4, None, None),
        (5, None, 7),
        (9999, None, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, TRAINING_DOCS + EDGE_CASE_ROWS)
    ).selectExpr("*", "1 AS toxic", "9 AS fold")
    model = train_toxicity(
        docs_df, with_conflicting_columns(create_labels_df(spark, labels))
    )
    assert max(scores(spark, model, [text for _, text in EDGE_CASE_ROWS])) < 0.3


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        ([], LABELS),
        (EDGE_CASE_ROWS, []),
        (EDGE_CASE_ROWS, [(4, None, 1), (6, None, 1)]),
    ],
)
def test_scores_are_zero_when_a_training_class_is_missing(spark, corpus, rows, labels):
    result = toxicity_scores(spark, corpus(documents=rows, labels=labels)).select(
        "doc_id", "score", "predicted"
    )
    assert_same_rows(result.collect(), [(doc_id, 0.0, 0) for doc_id, _ in rows])
