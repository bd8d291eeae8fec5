"""Byte-level BPE encoding and decoding in NumPy, matching tiktoken's output.

Texts are pre-tokenized into pieces, which are deduplicated per batch and bucketed by length into
padded matrices, one piece per row. Each step merges the leftmost lowest-ranked pair in every row,
drops one column, removes finished rows and looks up only the two new pairs in each row.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillworks.functions import ColumnOrName
from tillworks.llm.batches import map_text_batches, use_small_batches

# Pre-tokenization pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, which tiktoken treats as punctuation when splitting.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
    1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)

# Sentinel for both padding and the rank of an unmergeable pair.
_NO_RANK = np.iinfo(np.int32).max
# Merge steps scale with row length, so pieces longer than the largest width use a heap instead.
_MATRIX_WIDTHS = (6, 9, 12, 16, 24, 32, 64, 128, 256, 512)


class MergeRankTable:
    """Hash table mapping token id pairs to merge ranks, with vectorized lookups."""

    def __init__(self, pair_ranks: dict[tuple[int, int], int]):
        self._bits = max(4 * len(pair_ranks), 2).bit_length()
        keys = np.array([left << 32 | right for left, right in pair_ranks], np.int64)
        # Linear probing continues into overflow slots at the end instead of wrapping around.
        self._keys = np.full(2**self._bits + len(keys), -1, np.int64)
        self._ranks = np.full(len(self._keys), _NO_RANK, np.int32)
        for key, slot, rank in zip(
            keys.tolist(), self._home(keys).tolist(), pair_ranks.values()
        ):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._ranks[slot] = key, rank

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. The result has the same shape as the inputs."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] += 1
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._bits).view(
            np.int64
        )


class ByteBpe:
    """Byte-level BPE tokenizer built from token bytes in rank order. A token's rank is its id."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(tokens, pa.binary())
        self._ids = {token: rank for rank, token in enumerate(tokens)}
        self._byte_ids = np.array(
            [self._ids[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:]) for token in tokens for i in range(1, len(token))
        )
        ids = self._ids
        self._pairs = MergeRankTable(
            {(ids[a], ids[b]): ids[a + b] for a, b in splits if a in ids and b in ids}
        )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a .tiktoken file, which has one base64-encoded token and its rank per line."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, entries)
        }
        return cls([tokens[rank] for rank in range(len(tokens))], pattern)

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode a text column as token ids without truncation. Each result depends only on its own text.

        Null and empty strings produce no tokens. Special token names are treated as ordinary text.
        """
        return map_text_batches(self.encode_texts, "array<int>", text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        use_small_batches()
        return arrow_udf(lambda id_lists: self.decode_lists(id_lists), "binary")(ids)

    def encode_and_decode(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of token `ids` and their `decoded` bytes, using one Python worker instead of two."""

        def round_trip(texts: list[str]) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_lists(ids)], ["ids", "decoded"]
            )

        return map_text_batches(
            round_trip, "struct<ids: array<int>, decoded: binary>", text
        )

    def encode_texts(self, texts: list[str]) -> pa.Array:
        """Encode each string as a list of token ids."""
        has_newer_unicode = pc.match_substring_regex(
            pa.array(texts, pa.string()), _NEWER_UNICODE_PATTERN
        ).to_pylist()
        pieces = pa.array(
            list(map(self._split, texts, has_newer_unicode)), pa.list_(pa.string())
        )
        dict_array = pieces.flatten().dictionary_encode()
        encoded = self._encode_pieces(dict_array.dictionary.cast(pa.binary())).take(
            dict_array.indices
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(pieces.offsets), encoded.values
        )

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        tokens = self._tokens.take(pc.if_else(in_vocab, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _split(self, text: str, has_newer_unicode: bool) -> list[str]:
        if not has_newer_unicode:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                regex.sub(_NEWER_UNICODE_PATTERN, "\uffff", text)
            )
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. Ids are written at its byte offset, since it never has more tokens than bytes."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = np.cumsum(lengths) - lengths
        ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[: lengths.sum()]
        ]
        merged = np.full(len(ids), _NO_RANK, np.int32)

        exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        )
        merged[starts] = exact_match_ids
        buckets = np.where(
            exact_match_ids == _NO_RANK, np.searchsorted(_MATRIX_WIDTHS, lengths), -1
        )
        for bucket_id, width in enumerate(_MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket_id)
            columns = np.arange(width + 1)
            id_matrix = ids.take(starts[rows, None] + columns, mode="clip")
            for finished, tokens in self._merge_rows(
                np.where(columns < lengths[rows, None], id_matrix, _NO_RANK)
            ):
                row, column = np.nonzero(tokens != _NO_RANK)
                merged[starts[rows[finished]][row] + column] = tokens[row, column]
        for row in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            tokens = self._merge_long_piece(pieces[row].as_py())
            merged[starts[row] : starts[row] + len(tokens)] = tokens

        positions = np.flatnonzero(merged != _NO_RANK)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, np.append(starts, len(ids))), merged[positions]
        )

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges, yielding (row indices, token ids) as rows finish. The last column must be padding."""
        row_indices, ranks = np.arange(len(ids)), self._pairs.ranks(
            ids, np.roll(ids, -1, axis=1)
        )
        while len(row_indices):
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = merged_ids != _NO_RANK
            yield row_indices[~can_merge], ids[~can_merge]

            keep_mask = can_merge[:, None] & (
                np.arange(ids.shape[1]) != merge_pos[:, None] + 1
            )
            row_indices, merge_pos, merged_ids = (
                row_indices[can_merge],
                merge_pos[can_merge],
                merged_ids[can_merge],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(row_indices), matrix.shape[1] - 1)
                for matrix in (ids, ranks)
            )
            # At the start of a row, merge_pos - 1 wraps to the trailing padding, which never merges.
            rows = np.arange(len(row_indices))
            ids[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                ids[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._pairs.ranks(
                merged_ids, ids[rows, merge_pos + 1]
            )

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply BPE merges in O(n log n) using a heap and a doubly linked list of token start offsets."""
        size, heap = len(piece), []
        next_start = array("i", range(1, size + 1))
        prev_start = array("i", range(-1, size))
        ids = array("i", self._byte_ids[list(piece)].tobytes())
        pair_ranks = array("i", [_NO_RANK]) * size

        def enqueue_pair(start: int) -> None:
            right = next_start[start]
            pair_ranks[start] = (
                self._ids.get(piece[start : next_start[right]], _NO_RANK)
                if right < size
                else _NO_RANK
            )
            if pair_ranks[start] != _NO_RANK:
                heapq.heappush(heap, pair_ranks[start] * size + start)

        for start in range(size):
            enqueue_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if pair_ranks[start] == rank:
                right = next_start[start]
                ids[start], ids[right], pair_ranks[right] = rank, _NO_RANK, _NO_RANK
                next_start[start], prev_start[next_start[right]] = (
                    next_start[right],
                    start,
                )
                enqueue_pair(start)
                if start:
                    enqueue_pair(prev_start[start])
        return [token for token in ids if token != _NO_RANK]
