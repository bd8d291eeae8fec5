"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in the text. The Viterbi algorithm (Kudo,
2018) then tracks the best score at each position and the number of pieces on that path, so no
lattice or backpointers are stored.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from heapq import merge
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tillworks.functions import ColumnOrName
from tillworks.llm.batches import map_text_batches

# SentencePiece's whitespace marker, and its penalty for an unknown character relative to the lowest piece score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10

_WORD_PATTERN = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Per-piece `scores` and the serialized SentencePiece `model` used to normalize text.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte; otherwise,
    consecutive unknown characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool
    model: bytes

    @classmethod
    def load(cls, path: str | Path) -> "UnigramVocabulary":
        """Load a SentencePiece model file. A unigram model's log-probabilities are used unchanged.

        A BPE model stores integer merge ranks instead. Its pieces are scored by rank using Zipf's
        law, so the resulting counts closely approximate those of the BPE tokenizer.
        """
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = processor.get_score(ids)
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
            # Multiples of 1/16 sum exactly, so equally scored paths tie at any floating-point precision.
            scores = [
                round(-16 * math.log(rank * harmonic_sum)) / 16
                for rank in range(1, len(ids) + 1)
            ]
        return cls(
            dict(zip(processor.id_to_piece(ids), scores)),
            any(map(processor.is_byte, range(len(processor)))),
            model,
        )


def token_count(vocabulary: UnigramVocabulary, text: ColumnOrName = "text") -> Column:
    """Count the pieces in the highest-scoring segmentation of the text, without truncation.

    Ties are broken as in SentencePiece: among paths that reach a position with the same score, the one
    with the longest final piece is kept. Null and empty texts have zero tokens, and no special tokens
    are added. The count depends only on the text.
    """
    return map_text_batches(ViterbiCounter(vocabulary).count_texts, "bigint", text)


class ViterbiCounter:
    """In-process token counter. Only the vocabulary is pickled; each task rebuilds the automaton and word cache."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        # If no piece spans a word boundary, every segmentation splits there, so words can be counted independently.
        crosses_words = any(
            _SPACE in piece.lstrip(_SPACE) for piece in vocabulary.scores
        )
        self._by_words = _SPACE in self._alphabet and not crosses_words
        self._normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
        self._remembered_count = lru_cache(_WORD_CACHE_SIZE)(self.count)
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def __reduce__(self) -> tuple:
        return type(self), (self._vocabulary,)

    def count_texts(self, texts: list[str]) -> pa.Array:
        """Return the token count of each text."""
        counts, cached_count = [], self._remembered_count
        for text in map(self._normalize, texts):
            words = _WORD_PATTERN.findall(text) if self._by_words else [text]
            if max(map(len, words), default=0) <= _MAX_CACHED_WORD_LENGTH:
                counts.append(sum(map(cached_count, words)))
            else:
                counts.append(
                    sum(
                        (
                            cached_count
                            if len(w) <= _MAX_CACHED_WORD_LENGTH
                            else self.count
                        )(w)
                        for w in words
                    )
                )
        return pa.array(counts, pa.int64())

    def count(self, normalized: str) -> int:
        """Return the number of pieces on the Viterbi path through normalized text."""
        # Matches are ordered by end position, longest first, so a tie must not replace the current best path.
        matches = self._automaton.iter(normalized)
        if not self._alphabet.issuperset(normalized):
            matches = merge(
                matches, self._unknown_matches(normalized), key=itemgetter(0)
            )
        # Entry n describes the best path ending at character n; the sentinel at index -1 is the empty path.
        scores = [-math.inf] * len(normalized) + [0.0]
        counts = [0] * (len(normalized) + 1)
        for end, (length, score, num_tokens) in matches:
            score += scores[end - length]
            if score > scores[end]:
                scores[end] = score
                counts[end] = counts[end - length] + num_tokens
        return counts[len(normalized) - 1]

    def _unknown_matches(self, normalized: str) -> Iterator[tuple[int, tuple]]:
        for position, character in enumerate(normalized):
            if character not in self._alphabet:
                is_run_start = (
                    position == 0 or normalized[position - 1] in self._alphabet
                )
                num_tokens = (
                    len(character.encode())
                    if self._vocabulary.byte_fallback
                    else int(is_run_start)
                )
                yield position, (1, self._unknown_score, num_tokens)
