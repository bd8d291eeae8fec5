"""Near-duplicate detection using SimHash (Charikar, 2002) and exact, tiled Hamming distance comparison.

Distinct fingerprints are grouped into tiles by popcount. The popcounts of two fingerprints within
the Hamming radius differ by at most that radius, so only those tile pairs are generated. Each pair
is compared exhaustively with NumPy's XOR and popcount operations.

To avoid work that is quadratic in the corpus size, fingerprints are also bucketed by a subset of
their bits. Several bit masks are used, chosen so that any two fingerprints within the radius agree
on at least one (Manku, Jain and Das Sarma, 2007), so bucketing introduces no false negatives.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillworks.functions import ColumnOrName
from tillworks.llm.batches import map_text_batches
from tillworks.llm.components import find_component_roots, build_star_forest
from tillworks.llm.documents import document_key, join_findings
from tillworks.llm.expressions import nested_literal
from tillworks.operators.joins import lookup_join
from tillworks.scratch import materialize_to_parquet

_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_COMPARISONS_PER_BATCH = 1 << 16
_EDGES_PER_BATCH = 1 << 19


def fingerprint(text: ColumnOrName = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: each bit is 1 if it is set in the XXH64 of more than half of the shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Every occurrence of a shingle
    counts. A text with fewer than `shingle_words` words is one shingle; null or blank text hashes to zero.
    """

    def fingerprint_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_compute_simhash(text, shingle_words) for text in texts), "<i8"
            )
        )

    return map_text_batches(fingerprint_batch, "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, bucket_size: int = 4096
) -> DataFrame:
    """Return `key`, `doc_id`, `fingerprint`, `component_id` and `is_first` for each row of `docs`.

    Fingerprints within Hamming distance `radius` are connected. `component_id` is the smallest
    `doc_id` in the connected component, or null if there is none, and `is_first` marks that document;
    ties between different texts with the same id are broken by hash. Null and empty texts are matched
    like any other, long texts are not truncated, and duplicate rows each get a result row. Empty
    input gives empty output. `bucket_size` affects only how the work is partitioned.
    """
    fingerprints = docs.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize_to_parquet(fingerprints, "fingerprints")
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")
    )
    distinct_df = materialize_to_parquet(distinct_df, "distinct-fingerprints")

    roots = find_component_roots(
        find_near_duplicate_edges(
            distinct_df.select("fingerprint"), radius, bucket_size
        )
    )
    members = roots.unionByName(
        roots.select(col("root").alias("node"), "root").distinct()
    )
    grouped_df = distinct_df.join(
        members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped_df = grouped_df.filter("copies > 1 OR root IS NOT NULL").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    grouped_df = materialize_to_parquet(grouped_df, "grouped-fingerprints")
    canonical_keys = lookup_join(
        grouped_df,
        grouped_df.groupBy("root").agg(F.min("first").alias("leader")),
        "root",
    )

    canonical_key = coalesce("leader", "key")
    return lookup_join(
        fingerprints,
        materialize_to_parquet(
            canonical_keys.select("fingerprint", "leader"), "leaders"
        ),
        "fingerprint",
    ).select(
        "key",
        "key.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("key")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping the unmodified `is_first` row of each group from `find_near_duplicate_groups`.

    If several rows share that document's id and text, keep the one that sorts first as JSON.
    """
    counts = groups.groupBy("key", "is_first").count()
    duplicate_keys = materialize_to_parquet(
        counts.filter("count > 1 OR NOT is_first").drop("count"), "near-copies"
    )
    deduplicated_df = join_findings(docs, duplicate_keys, "left_anti").select("row")
    tied_keys = duplicate_keys.filter("is_first")
    if not tied_keys.isEmpty():
        tied_df = join_findings(
            docs, materialize_to_parquet(tied_keys, "repeated-rows"), "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            tied_df.groupBy("key").agg(min_by("row", to_json("row"))).drop("key")
        )
    return deduplicated_df.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connected components as all pairs within `radius`."""
    masks = nested_literal(
        build_bucket_masks(fingerprints.count() / bucket_size, radius), "array<bigint>"
    )
    mask = col("mask")
    bucketed_df = fingerprints.withColumn("mask", explode(masks)).select(
        "fingerprint",
        struct(mask, mask.bitwiseAND(col("fingerprint")).alias("bits")).alias("lane"),
    )
    # Salt buckets skewed by a large near-duplicate group so their comparisons are spread across tasks.
    salt_counts = bucketed_df.groupBy("lane").agg(
        ceil(F.count("*") / (2 * bucket_size)).alias("pieces")
    )
    bucketed_df = lookup_join(
        bucketed_df,
        materialize_to_parquet(salt_counts.filter("pieces > 1"), "crowded-lanes"),
        "lane",
    ).fillna({"pieces": 1})
    salt = pmod(xxhash64("fingerprint"), "pieces")
    popcount = bit_count("fingerprint")
    tiles = bucketed_df.groupBy(
        "lane", "pieces", salt.alias("piece"), popcount.alias("population")
    )
    tiles = materialize_to_parquet(
        tiles.agg(collect_list("fingerprint").alias("tile")), "tiles"
    )

    tiles = tiles.withColumn("partner", explode(sequence(lit(0), col("pieces") - 1)))
    left_tiles = tiles.withColumn("gap", explode(sequence(lit(0), lit(radius))))
    left_tiles = left_tiles.filter("gap > 0 OR piece <= partner").withColumn(
        "population", col("population") + col("gap")
    )
    right_tiles = tiles.selectExpr(
        "lane",
        "population",
        "partner AS piece",
        "piece AS partner",
        "tile AS other_tile",
    )
    # Force a sort-merge join: the planner's size estimate ignores tile replication and could trigger a broadcast.
    tile_pairs = left_tiles.join(
        right_tiles.hint("merge"), ["lane", "population", "piece", "partner"]
    )
    return tile_pairs.select("tile", "other_tile").mapInArrow(
        partial(_compare_tiles, radius=radius), "a bigint, b bigint"
    )


def build_bucket_masks(num_buckets: float, radius: int) -> list[int]:
    """Build masks that each yield about `num_buckets` buckets, such that any `radius` bit flips miss at least one.

    The 64 bits are split into `radius + intact_blocks` blocks, so at least `intact_blocks` contain no flipped bit.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must be between 0 and 31")
    if num_buckets <= 1:
        return [0]
    mask_width = min(math.ceil(math.log2(num_buckets)), 32)
    intact_blocks = next(
        count
        for count in itertools.count(1)
        if count * (64 // (radius + count)) >= mask_width
    )
    blocks = [
        range(first_bit, 64, radius + intact_blocks)
        for first_bit in range(radius + intact_blocks)
    ]
    bit_subsets = (
        sorted(itertools.chain(*selected))[:mask_width]
        for selected in itertools.combinations(blocks, intact_blocks)
    )
    unsigned_masks = sorted({sum(1 << bit for bit in bits) for bits in bit_subsets})
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _compute_simhash(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs and yield a spanning forest of the matches, to avoid emitting every pair in a dense group."""
    edge_buffer = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for batch in batches:
        for tile, other_tile in zip(*batch.columns):
            for edges in _find_pairs_within_radius(
                tile.values.to_numpy(), other_tile.values.to_numpy(), radius
            ):
                edge_buffer.append(edges)
                num_buffered += edges.shape[1]
                if num_buffered > _EDGES_PER_BATCH:
                    yield _build_forest_batch(edge_buffer)
                    edge_buffer, num_buffered = edge_buffer[:1], 0
    yield _build_forest_batch(edge_buffer)


def _find_pairs_within_radius(
    tile: np.ndarray, other_tile: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs of distinct fingerprints within `radius`, comparing in chunks that fit in the CPU cache."""
    chunk_size = max(_COMPARISONS_PER_BATCH // len(other_tile), 1)
    for start in range(0, len(tile), chunk_size):
        chunk = tile[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ other_tile).view(np.uint64))
        rows, columns = np.divmod(
            np.flatnonzero((distances <= radius) & (distances > 0)), len(other_tile)
        )
        if len(rows):
            yield np.stack([chunk[rows], other_tile[columns]])


def _build_forest_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(build_star_forest(*np.concatenate(edges, axis=1))), ["a", "b"]
    )
