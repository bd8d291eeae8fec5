import base64
import hashlib
import random

import pytest
import tiktoken
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate_column_function, physical_plan
from tillworks.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tillworks.llm.jobs import BPE_RANKS, document_token_digests, run_bpe_round_trip
from tillworks.llm.tables import resolve_tokenizer_path


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def load_reference_ranks(filename):
    lines = map(bytes.split, resolve_tokenizer_path(filename).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.load(resolve_tokenizer_path(BPE_RANKS))


@pytest.fixture(scope="module")
def encode():
    return build_tiktoken_encoder(load_reference_ranks(BPE_RANKS))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["sample", "odd", "empty"]
)
def test_job_matches_tiktoken_and_round_trips(spark, corpus, sample_dir, encode, rows):
    data_dir = sample_dir if rows is None else corpus(documents=rows)
    texts = (
        (doc_id, text or "")
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in texts
    ]
    assert_same_rows(document_token_digests(spark, data_dir).collect(), expected)


@settings(database=None, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.text() | st.text(" \n\t'sdl1é-")))
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, encode, texts):
    assert tokenizer.encode_texts(texts).to_pylist() == list(map(encode, texts))


def test_splitting_matches_tiktoken_across_code_points(tokenizer, encode):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    assert tokenizer.encode_texts(texts).to_pylist() == list(map(encode, texts))


def test_encoding_matches_tiktoken_across_pretoken_lengths(tokenizer, encode):
    rng = random.Random(7)
    texts = [
        char * length
        for char in ("a", "=", " ", "é")
        for length in [*range(70), 255, 511, 512, 513, 3000]
    ]
    texts += ["".join(rng.choices("ethan", k=length)) for length in range(1, 700, 7)]
    assert tokenizer.encode_texts(texts).to_pylist() == list(map(encode, texts))


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)}
    )
    tokens += [bytes([byte]) for byte in range(256)]
    rng.shuffle(tokens)
    texts = ["".join(rng.choices("abc", k=length)) for length in [*range(40), 600] * 5]
    encode = build_tiktoken_encoder({token: rank for rank, token in enumerate(tokens)})
    assert ByteBpe(tokens).encode_texts(texts).to_pylist() == list(map(encode, texts))


def test_encoding_matches_tiktoken_with_multilingual_vocabulary():
    filename = "byte_bpe_multi_50k.tiktoken"
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    expected = list(map(build_tiktoken_encoder(load_reference_ranks(filename)), texts))
    assert (
        ByteBpe.load(resolve_tokenizer_path(filename)).encode_texts(texts).to_pylist()
        == expected
    )


def test_decode_handles_null_and_unknown_ids(spark, tokenizer, encode):
    token_id_lists = [
        encode("Hi there"),
        [],
        None,
        [1, None],
        [-1],
        [50_256],
        encode("🙂")[:1],
    ]
    expected = [b"Hi there", b"", None, None, None, None, "🙂".encode()[:2]]
    assert (
        evaluate_column_function(spark, tokenizer.decode, token_id_lists, "array<int>")
        == expected
    )


def test_round_trip_encodes_once_without_shuffle(spark, encode):
    result = run_bpe_round_trip(
        with_conflicting_columns(documents(spark, [(1, "Hi")])).selectExpr(
            "*", "0 AS token_ids"
        )
    )
    assert result.first().token_ids == encode("Hi")
    assert physical_plan(result).count(
        "apply("
    ) == 1 and "Exchange" not in physical_plan(result)
