import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillworks.llm.jobs import document_token_counts
from tillworks.llm.tables import resolve_tokenizer_path
from tillworks.llm.token_counts import UnigramVocabulary, ViterbiCounter, token_count

MODEL_FILE = "piece_bpe_32k.model"


def build_unigram_model(scores, byte_fallback):
    """Serialize a SentencePiece unigram model with the given piece scores, encoding the protobuf fields manually."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(text, score, normal_type) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{value:02X}>", 0, byte_type)
        for value in range(256)
        if byte_fallback
    ]
    unigram_type = b"\x18\x01"
    keep_extra_spaces = b"\x20\x00"
    trainer_spec = encode_field(2, unigram_type + b"\x98\x02" + bytes([byte_fallback]))
    return (
        b"".join(pieces)
        + trainer_spec
        + encode_field(3, encode_field(1, b"identity") + keep_extra_spaces)
    )


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["sample", "odd", "empty"]
)
def test_job_matches_sentencepiece_with_same_scores(spark, corpus, sample_dir, rows):
    data_dir = sample_dir if rows is None else corpus(documents=rows)
    vocabulary = UnigramVocabulary.load(resolve_tokenizer_path(MODEL_FILE))
    tokenizer = SentencePieceProcessor(
        model_proto=build_unigram_model(vocabulary.scores, True)
    )
    texts = (
        (doc_id, text or "")
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert_same_rows(document_token_counts(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("seed", range(40))
def test_tie_breaking_and_unknown_characters_match_sentencepiece(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = "ab▁" if seed % 4 < 2 else "ab"
    pieces = {"a", "b", "▁", "▁▁", "▁a"}
    pieces |= {"".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(12)}
    model = build_unigram_model(
        {piece: -rng.randint(1, 4) / 2 for piece in sorted(pieces)} | {"c": -0.5},
        seed % 2,
    )
    (tmp_path / "made_up.model").write_bytes(model)
    texts = [
        "".join(rng.choices("aaabbb é漢", k=rng.randint(0, 90))) for _ in range(200)
    ]
    counts = ViterbiCounter(
        UnigramVocabulary.load(tmp_path / "made_up.model")
    ).count_texts(texts)
    assert counts.to_pylist() == list(
        map(len, SentencePieceProcessor(model_proto=model).encode(texts))
    )


def test_viterbi_counts_approximate_bpe_token_counts(sample_dir):
    texts = [text for (text,) in read_rows(sample_dir, "documents", "text")]
    counts = ViterbiCounter(
        UnigramVocabulary.load(resolve_tokenizer_path(MODEL_FILE))
    ).count_texts(texts)
    bpe_token_ids = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(MODEL_FILE))
    ).encode(texts)
    assert sum(counts.to_pylist()) == pytest.approx(
        sum(map(len, bpe_token_ids)), rel=0.05
    )


def test_token_count_ignores_extra_columns(spark):
    count_col = token_count(UnigramVocabulary.load(resolve_tokenizer_path(MODEL_FILE)))
    assert with_conflicting_columns(documents(spark, [(1, "the end")])).select(
        count_col
    ).collect() == [(2,)]
